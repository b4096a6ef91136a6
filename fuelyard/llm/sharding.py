"""Even shards that keep equal texts together, by balanced label propagation.

Rows start evenly dealt over the shards. In every round each group of equal texts names the shard that
holds most of it as its home, and members elsewhere move there, as far as that shard's quota admits: rows of groups may fill a shard,
single texts make way for them. A group too large for one shard gets as many homes as it needs. At the end, shards with too many rows
pass some on, single texts first, until row counts differ by at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelyard.llm.graph import written
from fuelyard.llm.numbering import numbered
from fuelyard.sources.tables import read_table

SHARDS = 8
ROUNDS = 4
LARGE_GROUPS = 1000


def _counts(rows: DataFrame, shards: int) -> list[int]:
    found = {r["shard"]: r["count"] for r in rows.groupBy("shard").count().collect()}
    return [found.get(s, 0) for s in range(shards)]


def _with_group(rows: DataFrame, facts: DataFrame, total: int) -> DataFrame:
    """``rows`` with the columns of their group in ``facts(of, held, ...)``, null without one.

    Groups that hold over a thousandth of all ``total`` rows are a thousand at most. They are broadcast, so that the
    rows of a very large group stay spread over their tasks; all other groups are joined by key.
    """
    facts = written(facts, "groups")
    large = facts.where(F.col("held") * LARGE_GROUPS > total)
    in_large = rows.join(F.broadcast(large), F.col("group") == F.col("of"))
    others = rows.join(F.broadcast(large.select("of")), F.col("group") == F.col("of"), "left_anti")
    small = facts.where(F.col("held") * LARGE_GROUPS <= total)
    return in_large.unionByName(others.join(small, F.col("group") == F.col("of"), "left")).drop("of", "held")


def _propagate(rows: DataFrame, shards: int, capacity: int, turn: int) -> tuple[DataFrame, int]:
    """One round of moves towards the shards that hold most of each group; also how many rows moved."""
    share = rows.where("members > 1").groupBy("group", "shard").agg(F.count("*").alias("here"), F.max("members").alias("members"))
    bound = _counts(rows.where("members > 1"), shards)
    admits = F.array(*(F.lit(b < capacity) for b in bound))[F.col("shard")] | (shards * F.col("members") > capacity)
    by_size = Window.partitionBy("group").orderBy(F.desc(admits), F.desc("here"), F.xxhash64("group", "shard"))
    ranked = share.withColumn("place", F.row_number().over(by_size) - 1)
    homes = (
        ranked.where(F.col("place") < F.ceil(F.col("members") / capacity))
        .groupBy(F.col("group").alias("of"))
        .agg(F.max("members").alias("held"), F.sort_array(F.collect_list("shard")).alias("homes"))
    )
    chosen = F.col("homes")[F.pmod(F.xxhash64("node"), F.size("homes")).cast("int")]
    goal = F.when(F.col("homes").isNull() | F.array_contains("homes", F.col("shard")), F.col("shard")).otherwise(chosen)
    wished = written(_with_group(rows, homes, shards * capacity).withColumn("goal", goal).drop("homes"), "wishes")

    wishes = wished.where("goal <> shard")
    asked = {r["goal"]: r["count"] for r in wishes.groupBy("goal").count().collect()}
    left = {r["shard"]: r["count"] for r in wishes.groupBy("shard").count().collect()}
    free = [max(0.0, capacity - bound[s] + 0.5 * left.get(s, 0)) for s in range(shards)]
    odds = F.array(*(F.lit(min(1.0, free[s] / max(1, asked.get(s, 0)))) for s in range(shards)))
    whole = F.when(F.col("members") * 100 < capacity, F.col("group")).otherwise(F.col("node"))
    draw = F.pmod(F.xxhash64(whole, F.lit(turn)), F.lit(1 << 20)) / (1 << 20)
    moved = wished.withColumn("shard", F.when(draw < odds[F.col("goal")], F.col("goal")).otherwise(F.col("shard"))).drop("goal")
    return moved, sum(asked.values())


def _even_out(rows: DataFrame, shards: int) -> DataFrame:
    """Moves just enough rows for counts that differ by at most one, single texts first."""
    rows = written(rows.withColumn("class", 2 * F.col("shard") + (F.col("members") > 1).cast("int")), "uneven")
    held = _counts(rows, shards)
    total = sum(held)
    largest_first = sorted(range(shards), key=lambda s: (-held[s], s))
    wanted = {s: total // shards + (i < total % shards) for i, s in enumerate(largest_first)}
    single = {r["shard"]: r["count"] for r in rows.where("members = 1").groupBy("shard").count().collect()}
    surplus = [max(0, held[s] - wanted[s]) for s in range(shards)]
    starts = [sum(surplus[:s]) for s in range(shards)]
    ends, filled = [], 0
    for s in range(shards):
        filled += max(0, wanted[s] - held[s])
        ends.append(filled)

    def per_shard(values: list[int]):
        return F.array(*(F.lit(v).cast("bigint") for v in values))[F.col("shard")]

    order = F.col("in_class") + F.when(F.col("members") > 1, per_shard([single.get(s, 0) for s in range(shards)])).otherwise(0)
    leaving = per_shard(starts) + F.col("order")
    target = F.coalesce(*(F.when(leaving < ends[s], F.lit(s)) for s in range(shards)))
    numbers = numbered(rows, "class", [F.col("node")], "in_class").withColumn("order", order)
    return numbers.withColumn("shard", F.when(F.col("order") < per_shard(surplus), target).otherwise(F.col("shard")))


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    Row counts of the shards differ by at most one; ``slot`` numbers a shard's rows from 0 without gaps.
    ``size`` is the UTF-8 length plus one. Null texts count as a text of their own kind, empty texts as
    another; repeated rows are placed each, other columns are ignored, an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(id_col).alias("doc"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.col(text_col), F.col(text_col).isNull()).alias("group"),
        F.lit(0).alias("all"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = written(rows, "texts")
    total = rows.count()
    members = rows.groupBy(F.col("group").alias("of")).agg(F.count("*").alias("held")).where("held > 1").withColumn("members", F.col("held"))
    rows = numbered(rows, "all", [F.col("doc"), F.col("group"), F.col("row")], "node").drop("all", "row")
    rows = _with_group(written(rows, "numbered"), members, total)
    rows = rows.withColumn("members", F.coalesce("members", F.lit(1))).withColumn("shard", F.pmod("node", F.lit(shards)).cast("int"))
    rows = written(rows, "dealt")
    capacity = max(1, -(-total // shards))
    for turn in range(rounds):
        rows, wishes = _propagate(rows, shards, capacity, turn)
        rows = written(rows, "moved")
        if not wishes:
            break
    even = written(_even_out(rows, shards).select("doc", "size", "text_crc32", "node", "shard"), "even")
    return numbered(even, "shard", [F.col("node")], "slot").select(F.col("doc").alias(id_col), "size", "text_crc32", "shard", "slot")


def sharded_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All of ``documents`` in eight shards with equal row counts."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
