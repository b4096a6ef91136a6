"""Layer schemas, feed descriptions and the constants the fuel-sales feeds rely on."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Portuguese three-letter month codes, January to December, as the publisher writes them.
MONTH_CODES = ["JAN", "FEV", "MAR", "ABR", "MAI", "JUN", "JUL", "AGO", "SET", "OUT", "NOV", "DEZ"]

# Value given to a month code that is not one of MONTH_CODES.
MONTH_NOT_RECOGNIZED = "MONTH-NOT-RECOGNIZED"

# A Brazilian-formatted number: optional sign, '.' between groups of three digits, ',' before
# decimals. Anchored with \z so that a trailing line feed never passes.
DECIMAL_COMMA_PATTERN = r"^[+-]?(\d+|[1-9]\d{0,2}(\.\d{3})+)(,\d+)?\z"

# The six feed fields, in the publisher's usual order, after header cleaning.
FEED_FIELDS = ["ANO", "MES", "GRANDE_REGIAO", "UNIDADE_DA_FEDERACAO", "PRODUTO", "VENDAS"]

# The sale key of a feed row: one volume per year, month, state and product.
SALE_KEY = ["ANO", "MES", "UNIDADE_DA_FEDERACAO", "PRODUTO"]

# Unit every volume is published in.
VOLUME_UNIT = "m3"

# Format of the created_at text stamped into staging and bronze.
STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

BRONZE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in FEED_FIELDS]
    + [T.StructField("created_at", T.StringType()), T.StructField("load_date", T.DateType())]
)

STAGING_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(name, T.StringType()) for name in FEED_FIELDS]
    + [T.StructField("created_at", T.TimestampType()), T.StructField("load_date", T.DateType())]
)

# The staging layer as stored: with the arrival time of each row's file, partitioned by the last two columns.
STAGED_FILES_SCHEMA = T.StructType(
    [f for f in STAGING_SCHEMA.fields if f.name != "load_date"]
    + [T.StructField("landed_at", T.TimestampType()), T.StructField("feed", T.StringType()), T.StructField("load_date", T.DateType())]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("year", T.StringType()),
        T.StructField("month_br_pattern", T.StringType()),
        T.StructField("grande_regiao", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("vendas", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("load_date", T.DateType()),
        T.StructField("flagged_month", T.StringType()),
        T.StructField("year_month", T.DateType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("unit", T.StringType()),
    ]
)

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("year_month", T.StringType()),
        T.StructField("uf", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("load_date", T.DateType()),
    ]
)

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("evaluated", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

# Silver names of the bronze feed fields (the remaining silver columns are derived).
SILVER_NAMES = {
    "ANO": "year",
    "MES": "month_br_pattern",
    "GRANDE_REGIAO": "grande_regiao",
    "UNIDADE_DA_FEDERACAO": "uf",
    "PRODUTO": "product",
    "VENDAS": "vendas",
}


@dataclass(frozen=True)
class Feed:
    """One published feed: its name and how its rows are keyed."""

    name: str
    keys: tuple[str, ...] = tuple(SALE_KEY)


# The two feeds of monthly fuel sales.
FEEDS = {
    "oil": Feed("oil"),
    "diesel": Feed("diesel"),
}


@dataclass(frozen=True)
class Layout:
    """Where the layers of a pipeline live: one root folder, one sub-folder per table."""

    root: str
    fmt: str = "parquet"
    partition_by: tuple[str, ...] = field(default=("load_date",))

    def path(self, layer: str, table: str = "") -> str:
        return f"{self.root.rstrip('/')}/{layer}" + (f"/{table}" if table else "")
