"""Parsing raw feed files into lines, fields and staging rows.

A landed file is one row holding the whole file text. The file-level work (byte-order mark, header
cleaning, acceptance) is done once per file row; the lines are then exploded in place, so every later
step is a narrow, per-line projection that Spark runs in whichever task holds the file. Nothing is
parsed on the driver and no row-at-a-time Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelyard.functions.expressions import trim_to_null, unquote
from fuelyard.plans.deliveries import header_names
from fuelyard.schemas import FEED_FIELDS

BOM = "﻿"


def _strip_cr(c: Column) -> Column:
    """Removes one trailing carriage return."""
    return F.regexp_replace(c, "\r\\z", "")


def _separator(files: DataFrame, sep: str) -> Column:
    """The field separator of each file: its own ``separator`` where the files have that column, else ``sep``."""
    return F.coalesce("separator", F.lit(sep)) if "separator" in files.columns else F.lit(sep)


def split_fields(line: Column | str, sep: Column) -> Column:
    """A line's fields; characters with a meaning in patterns are taken literally."""
    return F.split(line, F.regexp_replace(sep, r"([^\w\s;,])", r"\\$1"), -1)


def file_lines(files: DataFrame, keep: list[str] | None = None, sep: str = ";") -> DataFrame:
    """One row per file with its header line, cleaned header names and the lines after the header.

    The leading byte-order mark is dropped, the text is split on line feeds and one trailing
    carriage return is removed from the header. ``keep`` lists the file columns carried along.
    """
    keep = keep or ["file_id"]
    lines = F.split(F.regexp_replace("content", f"^{BOM}", ""), "\n", -1)
    f = files.select(*keep, lines.alias("_lines"), _separator(files, sep).alias("_sep"))
    header = _strip_cr(F.element_at("_lines", 1))
    names = header_names(header, F.col("_sep"))
    upper = F.transform(names, lambda n: F.upper(n))
    expected = F.array(*[F.lit(n) for n in FEED_FIELDS])
    return f.select(
        *keep,
        "_sep",
        header.alias("header_line"),
        names.alias("names"),
        (F.array_sort(upper) == F.array_sort(expected)).alias("accepted"),
        F.struct(*[F.array_position(upper, F.lit(n)).cast("int").alias(n) for n in FEED_FIELDS]).alias("positions"),
        F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(1))).alias("_body"),
        (F.size("_lines") > 1).alias("_has_body"),
    )


def explode_lines(parsed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per non-blank line after the header: its 1-based line_no (blank lines counted), the
    line without its line end, and its fields (split on the file's separator, one enclosing pair of double quotes
    removed, otherwise unchanged)."""
    body = parsed.filter("_has_body").select(*keep, "_sep", F.posexplode("_body").alias("_pos", "_raw"))
    line = _strip_cr(F.col("_raw"))
    rows = body.select(*keep, "_sep", (F.col("_pos") + 1).cast("int").alias("line_no"), line.alias("line"))
    rows = rows.filter(F.trim("line") != "")
    fields = F.transform(split_fields("line", F.col("_sep")), lambda x: unquote(x))
    return rows.withColumn("fields", fields).drop("_sep")


def scan_delimited(files: DataFrame, sep: str = ";") -> DataFrame:
    """Every landed file split into its header and one field list per non-blank data line,
    whatever the column order or count."""
    parsed = file_lines(files, ["file_id"], sep)
    header = split_fields("header_line", F.col("_sep"))
    lines = explode_lines(parsed.withColumn("header", header), ["file_id", "header"])
    return lines.select("file_id", "line_no", "header", "fields")


def every_line(files: DataFrame, keep: list[str] | None = None, sep: str = ";") -> DataFrame:
    """Every non-blank data line of accepted files, and one row with line_no 0 for every rejected file.

    ``reason`` is NULL for a line that staging can use: its fields stand under their header names, trimmed, empty
    text as NULL. Lines without exactly six fields have the reason 'field_count', rejected files 'header'
    with the cleaned ``names`` of their header. One pass over the text serves staging and its reports.
    """
    keep = keep or ["file_id"]
    parsed = file_lines(files, keep, sep)
    body = F.when(F.col("accepted") & F.col("_has_body"), F.col("_body"))
    rows = parsed.select(*keep, "_sep", "accepted", "names", "header_line", "positions", F.posexplode_outer(body).alias("_pos", "_raw"))
    rows = rows.withColumn("line", F.when(F.col("accepted"), _strip_cr(F.col("_raw"))).otherwise(F.col("header_line")))
    rows = rows.filter(~F.col("accepted") | (F.trim("line") != ""))
    rows = rows.withColumn("fields", F.transform(split_fields("line", F.col("_sep")), lambda x: unquote(x)))
    n_fields = F.size(F.when(F.col("accepted"), F.col("fields")).otherwise(F.col("names"))).cast("int")
    reason = F.when(~F.col("accepted"), F.lit("header")).when(F.size("fields") != len(FEED_FIELDS), F.lit("field_count"))
    placed = [F.when(reason.isNull(), trim_to_null(F.try_element_at("fields", F.col(f"positions.{n}")))).alias(n) for n in FEED_FIELDS]
    return rows.select(
        *keep, F.coalesce(F.col("_pos") + 1, F.lit(0)).cast("int").alias("line_no"), *placed, "line", n_fields.alias("n_fields"),
        reason.alias("reason"), F.when(~F.col("accepted"), F.col("names")).alias("names"),
    )


def usable_lines(lines: DataFrame) -> DataFrame:
    """The rows of ``every_line`` that staging can use, without the columns for reports."""
    return lines.filter(F.col("reason").isNull()).drop("line", "n_fields", "reason", "names")


def unusable_lines(lines: DataFrame) -> DataFrame:
    """The rows of ``every_line`` that staging cannot use, with the reason."""
    return lines.filter(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "n_fields", "reason")


def staging_lines(files: DataFrame, keep: list[str] | None = None, sep: str = ";") -> DataFrame:
    """Lines of accepted files that split into exactly six fields, placed by header name, trimmed,
    empty text as NULL. Repeated lines are all kept."""
    return usable_lines(every_line(files, keep, sep))


def quarantined_lines(files: DataFrame, sep: str = ";") -> DataFrame:
    """Lines the staging load cannot use: non-blank data lines of accepted files without exactly six
    fields (reason 'field_count'), and one row per rejected file (line_no 0, reason 'header')."""
    return unusable_lines(every_line(files, None, sep))


def typed_with_na_tokens(files: DataFrame, tokens: tuple[str, ...] = ("NA", "N/D", "-"), sep: str = ";") -> DataFrame:
    """Staging lines with missing-value tokens turned into NULL and the year read as an int
    (an optional sign and digits within int range, else NULL)."""
    rows = staging_lines(files, ["file_id"], sep)
    token_list = list(tokens)
    cleaned = {n: F.when(~F.col(n).isin(token_list), F.col(n)) for n in FEED_FIELDS}
    rows = rows.withColumns(cleaned)
    ano = F.when(F.col("ANO").rlike(r"^[+-]?\d+\z"), F.col("ANO").try_cast("int"))
    return rows.withColumn("ANO", ano)
