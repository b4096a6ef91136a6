"""From raw download records to keyed monthly sales values.

A download repeats the whole history (or a recent window) of a feed, so one monthly value appears
once per download. These operators clean the raw text into a sale key
``(feed, year_month, uf, product)`` and pick, per key, the value that is currently published.

Aggregates over raw records combine map-side, so each task ships at most one row per key to the shuffle,
and a state holding a large share of the rows (keys include month and product) does not make one task hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelyard.functions.expressions import canonical_name, parse_period, utc_date, volume_decimal_comma

SALE_KEY = ["feed", "year_month", "uf", "product"]


def keyed(cols: list[str]) -> list[Column]:
    """Grouping columns led by a hash of them (a sort prefix; the columns themselves decide groups)."""
    return [F.xxhash64(*cols).alias("_key_hash"), *[F.col(c) for c in cols]]


def successful_records(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Records of successful downloads (HTTP 200), with their delivery's feed and times.

    ``feed_deliveries`` has one row per download attempt, so it is tiny next to the records; Spark's
    size-checked broadcast threshold (and AQE at run time) turns this into a broadcast hash join
    without a hint, and falls back to a shuffle join if the table is ever large.
    """
    ok = deliveries.filter(F.col("http_status") == 200).select(
        "delivery_id", "feed", "published_at", "downloaded_at"
    )
    return records.join(ok, "delivery_id")


def download_chain(deliveries: DataFrame) -> DataFrame:
    """``(delivery_id, feed, previous_id, next_id)``: each successful download with its neighbours in its
    feed's order of publication (tie: delivery_id).

    Neighbours are found within a day of publication, and at its two ends among the last and first
    downloads of the days around it. No task sorts more than a day's log or one row per day.
    """
    at = F.struct("published_at", "delivery_id")
    ok = deliveries.filter(F.col("http_status") == 200).select(
        "delivery_id", "feed", utc_date("published_at").alias("day"), at.alias("at")
    )
    days = ok.groupBy(F.col("feed").alias("of_feed"), F.col("day").alias("of_day")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    by_day = Window.partitionBy("of_feed").orderBy("of_day")
    around = days.select("of_feed", "of_day", F.lag("last").over(by_day).alias("before"), F.lead("first").over(by_day).alias("after"))
    inside = Window.partitionBy("feed", "day").orderBy("at")
    near = ok.withColumns({"previous": F.lag("at").over(inside), "next": F.lead("at").over(inside)})
    joined = near.join(around, F.col("feed").eqNullSafe(F.col("of_feed")) & F.col("day").eqNullSafe(F.col("of_day")))
    return joined.select(
        "delivery_id", "feed",
        F.coalesce("previous", "before")["delivery_id"].alias("previous_id"),
        F.coalesce("next", "after")["delivery_id"].alias("next_id"),
    )


def clean_names() -> dict[str, Column]:
    """The cleaned key columns and region of raw records."""
    return {
        "uf": canonical_name("unidade_da_federacao"),
        "product": canonical_name("produto"),
        "year_month": parse_period("ano", "mes"),
        "region": F.trim("grande_regiao"),
    }


def clean_sale_columns(df: DataFrame) -> DataFrame:
    """Adds the cleaned key and value columns to raw records.

    uf and product are NFC-normalized, trimmed and upper-cased; year_month is the first of the month
    for a four-digit year and an exact month code; volume follows the decimal-comma rule; region is
    the trimmed macro-region.
    """
    return df.withColumns(clean_names() | {"volume": volume_decimal_comma("vendas")})


def usable(df: DataFrame) -> DataFrame:
    """Rows with a full sale key."""
    return df.filter(F.col("year_month").isNotNull() & F.col("uf").isNotNull() & F.col("product").isNotNull())


def clean_sales(records: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Usable, cleaned records of successful downloads."""
    cols = ["delivery_id", "line_no", "feed", "published_at", "downloaded_at", "ano", "mes",
            "grande_regiao", "unidade_da_federacao", "produto", "vendas"]
    return usable(clean_sale_columns(successful_records(records, deliveries).select(*cols)))


RAW_KEY = ["feed", "ano", "mes", "unidade_da_federacao", "produto"]


def in_publication_order(deliveries: DataFrame) -> DataFrame:
    """``deliveries`` with ``place``: the number of each successful download in its feed's order of publication
    (tie: delivery_id)."""
    order = Window.partitionBy("feed").orderBy("published_at", "delivery_id")
    return deliveries.filter(F.col("http_status") == 200).withColumn("place", F.row_number().over(order))


def current_sales_from_records(records: DataFrame, deliveries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``current_values`` computed in two aggregation levels.

    Every download repeats the history, so the same raw key recurs once per download. The first
    level keeps, per raw key (feed, ano, mes, state and product text as sent) and region, its winning
    row; it combines map-side and shrinks the data by the number of downloads before anything crosses
    the network. A download's place in the order of publication and the line number make one integer,
    and with the volume read beforehand all that is kept of a row is of fixed width. Spark then
    aggregates by hashing, so a task holds its distinct keys and never sorts its rows. Only the winners'
    names are cleaned (Unicode normalization) and reduced again per cleaned key. The winner of a cleaned
    key is the best of its raw keys' winners, so the result equals ``current_values(clean_sales(...))``.
    Texts named in ``keep`` tell groups apart too.
    """
    ok = in_publication_order(deliveries).select("delivery_id", "feed", "published_at", "place")
    line = F.coalesce(F.col("line_no").cast("bigint"), F.lit(-(1 << 31)))
    r = records.join(ok, "delivery_id").withColumns(
        {"volume": volume_decimal_comma("vendas"), "at": F.col("place").cast("bigint") * F.lit(1 << 32) + line}
    )
    per_raw = r.groupBy(*RAW_KEY, "grande_regiao", *keep).agg(
        *[F.max_by(c, "at").alias(c) for c in ("published_at", "delivery_id", "line_no", "volume")]
    )
    # The cleaned winners are few; partitioning them by series (feed, uf, product) serves the final
    # aggregation and lets reports that window over a series reuse that partitioning.
    cleaned = usable(per_raw.withColumns(clean_names())).repartition("feed", "uf", "product")
    return current_values(cleaned, keep)


def current_values(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per sale key: the row of the latest published delivery (tie: larger delivery_id),
    within it the largest line_no. A NULL winning volume stays NULL; older values do not fill in.
    ``keep`` names further columns of the winning row."""
    winner = F.max(
        F.struct("published_at", "delivery_id", "line_no", "volume", "region", *keep)
    ).alias("w")
    return clean.groupBy(*SALE_KEY).agg(winner).select(
        *SALE_KEY,
        F.col("w.region").alias("region"),
        F.col("w.volume").alias("volume"),
        F.col("w.delivery_id").alias("delivery_id"),
        F.col("w.published_at").alias("published_at"),
        *[F.col(f"w.{c}").alias(c) for c in keep],
    )


def delivery_key_values(clean: DataFrame) -> DataFrame:
    """One row per delivery and sale key, from the largest line_no of that key in the delivery.

    Rows cross the network once, by feed, product and month, and are sorted once: what follows a key's
    values from download to download (a window over the sale key by published_at and delivery_id) or adds
    up states reuses both.
    """
    order = Window.partitionBy(*SALE_KEY).orderBy("published_at", "delivery_id", "line_no", "volume")
    delivery = F.struct("published_at", "delivery_id")
    rows = clean.select("delivery_id", "published_at", *SALE_KEY, "line_no", "volume").repartition("feed", "product", "year_month")
    last = rows.withColumn("last", ~F.lead(delivery).over(order).eqNullSafe(delivery)).filter("last")
    return last.select("delivery_id", "published_at", *SALE_KEY, "volume")
