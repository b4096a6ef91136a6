"""Download lines that the strict rules drop or misfile, mended where their meaning is clear."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelyard.functions.expressions import canonical_name, is_mojibake, parse_period, repair_mojibake, volume_decimal_comma
from fuelyard.plans.history import _volume, _year_month
from fuelyard.plans.layers import write_report
from fuelyard.schemas import MONTH_CODES
from fuelyard.session import run_folder
from fuelyard.sources.tables import feed_records

# English three-letter month codes, January to December, which some downloads use.
ENGLISH_MONTH_CODES = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

REPAIRED = ["year_month", "uf", "product", "volume"]
RAW_FIELDS = ["ano", "mes", "grande_regiao", "unidade_da_federacao", "produto", "vendas"]


def lenient_period(year: str, month: str) -> Column:
    """First of the month for a year such as 2021 or 2021.0 and a month code of either language in any case."""
    numbers = {code: i for codes in (MONTH_CODES, ENGLISH_MONTH_CODES) for i, code in enumerate(codes, 1)}
    number = F.try_element_at(F.create_map(*(F.lit(x) for pair in numbers.items() for x in pair)), F.upper(F.trim(month)))
    digits = F.regexp_extract(F.trim(year), r"^(\d{4})(\.0)?\z", 1)
    return F.when((digits != "") & number.isNotNull(), F.make_date(digits.try_cast("int"), number, F.lit(1)))


def lenient_volume(col: str) -> Column:
    """A volume with or without its unit, read with a decimal comma or, failing that, a decimal point."""
    number = F.trim(F.regexp_replace(F.trim(col), r"(?i)m3\z", ""))
    pointed = F.when(number.rlike(r"^[+-]?\d+\.\d+\z"), number.try_cast("double"))
    return F.coalesce(volume_decimal_comma(number), pointed)


def repair_lines(records: DataFrame) -> DataFrame:
    """Each line once, with its raw fields, its mended key and volume, and the names of what was mended."""
    names = {"uf": "unidade_da_federacao", "product": "produto"}
    strict = {n: F.nullif(canonical_name(raw), F.lit("")) for n, raw in names.items()}
    lines = records.select("delivery_id", "line_no", *RAW_FIELDS).distinct().withColumns({f"_{n}": c for n, c in strict.items()})
    mended = {
        "year_month": lenient_period("ano", "mes"),
        **{n: F.when(is_mojibake(raw), F.nullif(canonical_name(repair_mojibake(raw)), F.lit(""))).otherwise(F.col(f"_{n}"))
           for n, raw in names.items()},
        "volume": lenient_volume("vendas"),
    }
    before = {"year_month": parse_period("ano", "mes"), "uf": F.col("_uf"), "product": F.col("_product"),
              "volume": volume_decimal_comma("vendas")}
    changed = F.array(*(F.when(~F.col(n).eqNullSafe(before[n]), F.lit(n)) for n in REPAIRED))
    return lines.withColumns(mended).withColumn("repairs", F.array_compact(changed)).drop("_uf", "_product")


def repair_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every download line with its mended month, state, product and volume, and what was mended.

    Lines that still lack one of them are listed with their raw fields in the run's ``incomplete`` table.
    """
    root = run_folder(spark, "repair-records")
    lines = write_report(repair_lines(feed_records(spark, tables_dir)), f"{root}/lines")
    lacking = F.exists(F.array(*(F.col(n).isNull() for n in REPAIRED)), lambda missing: missing)
    write_report(lines.where(lacking), f"{root}/incomplete")
    return lines.select("delivery_id", "line_no", *REPAIRED, "repairs")


_MONTH = "upper(trim(mes))"
_NUMBER = "trim(regexp_replace(trim(vendas), '[mM]3$', ''))"

REPAIR_RECORDS_SQL = f"""
WITH lines AS (
  SELECT DISTINCT delivery_id, line_no, ano, mes, unidade_da_federacao AS state, produto, vendas FROM feed_records
),
raw AS (SELECT state AS s FROM lines UNION SELECT produto FROM lines),
decoded AS (
  SELECT s,
         CASE WHEN list_bool_and(list_transform(string_split(s, ''), lambda ch: unicode(ch) < 256))
              THEN try(decode(from_hex(array_to_string(
                     list_transform(string_split(s, ''), lambda ch: lpad(to_hex(unicode(ch)), 2, '0')), ''))))
         END AS fixed
  FROM raw WHERE s <> ''
),
names AS (
  SELECT s, nullif(upper(trim(nfc_normalize(s))), '') AS strict,
         nullif(upper(trim(nfc_normalize(coalesce(fixed, s)))), '') AS mended
  FROM decoded
),
mended AS (
  SELECT delivery_id, line_no,
         CASE WHEN regexp_full_match(trim(ano), '[0-9]{{4}}([.]0)?')
              THEN make_date(CAST(left(trim(ano), 4) AS INTEGER), coalesce(
                     nullif(list_position({MONTH_CODES}, {_MONTH}), 0),
                     nullif(list_position({ENGLISH_MONTH_CODES}, {_MONTH}), 0)), 1)
         END AS year_month,
         u.mended AS uf, p.mended AS product,
         coalesce({_volume(_NUMBER)},
                  CASE WHEN regexp_full_match({_NUMBER}, '[+-]?[0-9]+[.][0-9]+') THEN CAST({_NUMBER} AS DOUBLE) END) AS volume,
         {_year_month('ano', 'mes')} AS old_month, u.strict AS old_uf, p.strict AS old_product, {_volume('vendas')} AS old_volume
  FROM lines LEFT JOIN names u ON u.s = state LEFT JOIN names p ON p.s = produto
)
SELECT delivery_id, line_no, year_month, uf, product, volume,
       list_filter([CASE WHEN year_month IS DISTINCT FROM old_month THEN 'year_month' END,
                    CASE WHEN uf IS DISTINCT FROM old_uf THEN 'uf' END,
                    CASE WHEN product IS DISTINCT FROM old_product THEN 'product' END,
                    CASE WHEN volume IS DISTINCT FROM old_volume THEN 'volume' END], lambda x: x IS NOT NULL) AS repairs
FROM mended
"""
