"""Column expressions for the fuel-sales feeds.

Every function returns a native Spark ``Column`` so that the work stays inside the JVM and whole-stage
code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from fuelyard.schemas import DECIMAL_COMMA_PATTERN, MONTH_CODES, MONTH_NOT_RECOGNIZED, STAMP_FORMAT


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(col: Column | str) -> Column:
    """1-12 for an exact Portuguese month code (case-sensitive, untrimmed), else NULL."""
    pairs = []
    for i, code in enumerate(MONTH_CODES, start=1):
        pairs += [F.lit(code), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), _col(col))


def month_code(col: Column | str) -> Column:
    """'01'-'12' for an exact month code; anything else, NULL included, is MONTH-NOT-RECOGNIZED."""
    n = month_number(col)
    return F.coalesce(F.lpad(n.cast("string"), 2, "0"), F.lit(MONTH_NOT_RECOGNIZED))


def is_four_digit_year(col: Column | str) -> Column:
    return F.coalesce(_col(col).rlike(r"^\d{4}\z"), F.lit(False))


def period_key(year: Column | str, month: Column | str) -> Column:
    """year || '-' || month; NULL when either side is NULL (``concat``, not ``concat_ws``)."""
    return F.concat(_col(year), F.lit("-"), _col(month))


def parse_period(year: Column | str, month: Column | str) -> Column:
    """First day of the month for a four-digit year and an exact month code, else NULL."""
    n = month_number(month)
    return F.when(
        is_four_digit_year(year) & n.isNotNull(),
        F.make_date(_col(year).cast("int"), n, F.lit(1)),
    )


def format_period(col: Column | str) -> Column:
    """A month date as the text yyyy-MM."""
    return F.date_format(_col(col), "yyyy-MM")


def is_decimal_comma(col: Column | str) -> Column:
    """Whether the trimmed text is a well-formed Brazilian number."""
    return F.coalesce(F.trim(_col(col)).rlike(DECIMAL_COMMA_PATTERN), F.lit(False))


def decimal_comma_text(col: Column | str) -> Column:
    """The trimmed text rewritten with '.' as decimal point, NULL unless well formed."""
    t = F.trim(_col(col))
    return F.when(is_decimal_comma(col), F.translate(t, ",.", "."))


def volume_decimal_comma(col: Column | str) -> Column:
    """Volume read as a Brazilian number: thousands dots dropped, comma as decimal point."""
    return decimal_comma_text(col).try_cast("double")


def volume_decimal_exact(col: Column | str) -> Column:
    """The same volume as an exact decimal, for sums that must not depend on row order."""
    return decimal_comma_text(col).try_cast("decimal(38,6)")


def volume_digits(col: Column | str) -> Column:
    """The same volume as text without a plus sign and superfluous zeros: equal texts are equal numbers, of any length."""
    whole = F.regexp_replace(decimal_comma_text(col), r"^(-?)\+?0*(?=\d)", "$1")
    short = F.regexp_replace(whole, r"(\.\d*?)0+\z", "$1")
    return F.regexp_replace(F.regexp_replace(short, r"\.\z", ""), r"^-0\z", "0")


def volume_stripped(col: Column | str) -> Column:
    """The original parser: every character outside A-Z, 0-9 and '_' deleted, then read as double."""
    return F.regexp_replace(_col(col), "[^A-Z0-9_]", "").try_cast("double")


def exact_sum(col: Column | str) -> Column:
    """Order-independent sum of a double column, returned as double (NULL if all NULL)."""
    return F.sum(_col(col).try_cast("decimal(38,6)")).cast("double")


def trim_to_null(col: Column | str) -> Column:
    """Trimmed text, with empty text as NULL."""
    t = F.trim(_col(col))
    return F.when(t != "", t)


def unquote(col: Column | str) -> Column:
    """Removes one enclosing pair of double quotes from a field."""
    c = _col(col)
    return F.when(c.rlike(r'(?s)^".*"\z') & (F.length(c) >= 2), c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def utc_date(col: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(col)) / F.lit(86_400_000_000)).cast("int"))


def month_start(col: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(col), "month")


def nfc(col: Column | str) -> Column:
    """Unicode NFC form, computed in the JVM by ICU4J (shipped with Spark); ICU returns text that is
    already in NFC after a quick check, so the common case costs one scan of the characters."""
    c = _col(col)
    return F.when(c.isNotNull(), F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False)))


def nfkd(col: Column | str) -> Column:
    """Unicode NFKD form, computed in the JVM by ICU4J."""
    c = _col(col)
    return F.when(c.isNotNull(), F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), c, F.lit(True)))


def canonical_name(col: Column | str) -> Column:
    """A state or product name up to case, blanks and Unicode form: NFC, trimmed, upper-cased."""
    return F.upper(F.trim(nfc(col)))


def clean_header_name(col: Column | str) -> Column:
    """A header name with spaces turned to '_', then NFKD, then every non-ASCII character removed."""
    return F.regexp_replace(nfkd(F.replace(_col(col), F.lit(" "), F.lit("_"))), r"[^\x00-\x7F]", "")


# A string of code points U+0000-U+00FF that is a well-formed UTF-8 byte sequence.
_UTF8_AS_LATIN1 = (
    r"^(?:[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2})*\z"
)


def is_mojibake(col: Column | str) -> Column:
    """Whether text is UTF-8 bytes mis-read as ISO-8859-1: it encodes to ISO-8859-1, those bytes
    decode as UTF-8, and the result differs (it holds a non-ASCII character)."""
    c = _col(col)
    return F.coalesce(c.rlike(_UTF8_AS_LATIN1) & c.rlike(r"[\x80-\xFF]"), F.lit(False))


def repair_mojibake(col: Column | str) -> Column:
    """Re-decodes mis-read text; only evaluated on values for which ``is_mojibake`` holds."""
    c = _col(col)
    return F.when(is_mojibake(c), F.decode(F.encode(c, "ISO-8859-1"), "UTF-8"))


def as_of_literal(as_of: str | datetime) -> Column:
    """A timestamp literal for a load time given as 'yyyy-MM-dd HH:mm:ss' in UTC or as a datetime."""
    return F.lit(as_of_datetime(as_of))


def as_of_datetime(as_of: str | datetime) -> datetime:
    if isinstance(as_of, datetime):
        return as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    return datetime.fromisoformat(as_of).replace(tzinfo=timezone.utc)


def stamp_text(ts: Column) -> Column:
    """A load time as the bronze created_at text, rendered in UTC whatever the session time zone."""
    utc_wall_clock = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(utc_wall_clock, STAMP_FORMAT)
