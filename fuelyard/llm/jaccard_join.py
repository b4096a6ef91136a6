"""Exact Jaccard similarity join of whole texts on word shingles, by pivots and Voronoi regions.

The distance of two documents is the size of the symmetric difference of their shingle sets. A join
by all pairs is out of reach, so the space is cut into regions around pivot documents:

1. **Isolation.** Partners of similarity ``s`` share at least ``s`` of either set. A document of which
   a larger part occurs in no other document is alone in its region and needs no comparison. One
   shuffle of hashed shingles counts this for all documents.
2. **Pivots and regions.** Each remaining shingle belongs to the most central document that holds it
   (the one whose shingles are most widespread). These documents are the pivots, and their shingles
   form disjoint territories that partition the space. Documents that the pivot's own territory proves
   to be close to it are linked to it at once, so a large group of near copies becomes a star
   instead of all its pairs.
3. **Windows.** Two linked documents must meet in a territory that covers more of one of them than the
   other can lack, and by the triangle inequality their distances to the pivot within the territory
   differ by no more than their own distance. Boundary documents are replicated to every region
   whose window they fall in, as guests of the documents that are at home there.
4. **Region join.** Within a region only documents that are not yet connected are compared, exactly,
   on their full sets, and only with documents of similar size. Guests are not compared with each other, so
   a line that many unlike documents share costs no pairs. A region too large for one task is cut again
   into blocks that are joined with each other.

No pair is lost: every link between different texts is either found or implied by the component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fuelyard.llm.graph import components, written
from fuelyard.llm.shingles import WIDTH, mix, shingle_sets
from fuelyard.sources.tables import read_table

SIMILARITY_PERCENT = 80
BLOCK = 2048
FLUSH_KEYS = 1_000_000
KEYS_PER_BUCKET = 1_000_000
BROADCAST_BYTES = 32 << 20

_POSTED = "bucket int, doc bigint, text_key bigint, set_id bigint, n bigint, owners binary, ranks binary, sizes binary, keys binary"
_COUNTED = "doc bigint, text_key bigint, set_id bigint, n bigint, shared bigint, spread double"


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(x, dtype=np.uint64).view(np.int64))


def set_ids(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit id for the contents of each sorted set."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    total = np.zeros(len(sets), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if len(full):
        first = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
        joined = np.concatenate([sets[i] for i in full])
        total[full] = np.add.reduceat(mix(joined ^ np.uint64(0xD1B54A32D192ED03)), first)
    return mix(total + sizes.astype(np.uint64))


def _posted(owners: np.ndarray, ranks: np.ndarray, sets: list[np.ndarray], buckets: int, key_type: type) -> pa.RecordBatch:
    """One row for each bucket of the hash space: the keys of every set in it, set after set."""
    sizes = np.array([len(s) for s in sets])
    keys = np.concatenate(sets)
    owner = np.repeat(np.arange(len(sets), dtype=np.int64), sizes)
    bucket = (keys % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bounds = np.searchsorted(bucket[order], np.arange(buckets + 1))
    keys, owner = (keys // np.uint64(buckets)).astype(key_type)[order], owner[order]
    rows: dict[str, list] = {"bucket": [], "owners": [], "ranks": [], "sizes": [], "keys": []}
    for b in np.flatnonzero(np.diff(bounds)):
        own = owner[bounds[b] : bounds[b + 1]]
        first = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
        rows["bucket"].append(int(b))
        rows["owners"].append(owners[own[first]].tobytes())
        rows["ranks"].append(ranks[own[first]].tobytes() if len(ranks) else b"")
        rows["sizes"].append(np.diff(np.append(first, len(own))).astype(np.uint32).tobytes())
        rows["keys"].append(keys[bounds[b] : bounds[b + 1]].tobytes())
    n = len(rows["bucket"])
    empty = pa.nulls(n, pa.int64())
    return pa.record_batch(
        [pa.array(rows["bucket"], pa.int32()), empty, empty, empty, empty]
        + [pa.array(rows[c], pa.binary()) for c in ("owners", "ranks", "sizes", "keys")],
        names=["bucket", "doc", "text_key", "set_id", "n", "owners", "ranks", "sizes", "keys"],
    )


def _read_posted(rows: pa.Table, key_type: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and ranks of the sets of a bucket, and for every posting its key and the set's position."""

    def join(name: str, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(rows[name].to_pylist()), dtype=kind)

    owners, first, back = np.unique(join("owners", np.uint64), return_index=True, return_inverse=True)
    ranks = join("ranks", np.float64)
    return owners, ranks[first] if len(ranks) else ranks, join("keys", key_type), np.repeat(back, join("sizes", np.uint32))


def _post_documents(buckets: int, width: int):
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        keys = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = list(shingle_sets(part.column("text"), width))
                ids, sizes = set_ids(sets), np.array([len(s) for s in sets])
                blank = pa.nulls(len(sets), pa.binary())
                yield pa.record_batch(
                    [
                        pa.array((ids % np.uint64(buckets)).astype(np.int32)),
                        part.column("doc"),
                        part.column("text_key"),
                        pa.array(ids.view(np.int64), mask=sizes == 0),
                        pa.array(sizes),
                        blank, blank, blank, blank,
                    ],
                    names=["bucket", "doc", "text_key", "set_id", "n", "owners", "ranks", "sizes", "keys"],
                )
                for i, s in zip(ids.tolist(), sets):
                    if len(s) and i not in held:
                        held[i] = s
                        keys += len(s)
                if keys > FLUSH_KEYS:
                    yield _posted(np.array([*held], np.uint64), np.empty(0), [*held.values()], buckets, np.uint32)
                    held, keys = {}, 0
        if held:
            yield _posted(np.array([*held], np.uint64), np.empty(0), [*held.values()], buckets, np.uint32)

    return post


def _count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passes document rows on and counts, for each set, its keys in this bucket that other sets hold too."""
    posted = []
    names = ["doc", "text_key", "set_id", "n", "shared", "spread"]
    for batch in batches:
        is_doc = batch.column("keys").is_null()
        docs = batch.filter(is_doc)
        if docs.num_rows:
            yield pa.record_batch(
                [docs.column(c) for c in names[:4]] + [pa.nulls(docs.num_rows, pa.int64()), pa.nulls(docs.num_rows, pa.float64())],
                names=names,
            )
        if docs.num_rows < batch.num_rows:
            posted.append(batch.filter(pa.compute.invert(is_doc)).select(["owners", "ranks", "sizes", "keys"]))
    if not posted:
        return
    table = pa.Table.from_batches(posted)
    posted.clear()
    owners, _, keys, owner = _read_posted(table, np.uint32)
    both = np.sort((keys.astype(np.uint64) << np.uint64(32)) | owner.astype(np.uint64))
    both = both[np.concatenate(([True], both[1:] != both[:-1]))]
    keys, owner = both >> np.uint64(32), (both & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    held = np.diff(np.append(first, len(keys)))
    held = np.repeat(held, held)
    shared = np.bincount(owner, weights=held > 1, minlength=len(owners)).astype(np.int64)
    spread = np.bincount(owner, weights=np.log(held), minlength=len(owners))
    some = shared > 0
    blank = pa.nulls(int(some.sum()), pa.int64())
    yield pa.record_batch([blank, blank, _signed(owners[some]), blank, pa.array(shared[some]), pa.array(spread[some])], names=names)


def _post_sets(buckets: int):
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 5000):
                part = batch.slice(at, 5000)
                sets = [np.frombuffer(x, np.uint64) for x in part.column("items").to_pylist()]
                ids = part.column("set_id").to_numpy().view(np.uint64)
                yield _posted(ids, part.column("spread").to_numpy(), sets, buckets, np.uint64)

    return post


def _claim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gives every key to the most central set that holds it; counts each set's keys by their pivot."""
    posted = list(batches)
    if not posted:
        return
    table = pa.Table.from_batches(posted)
    owners, spread, keys, owner = _read_posted(table, np.uint64)
    place = np.empty(len(owners), np.int64)
    place[np.lexsort((owners, -spread))] = np.arange(len(owners))
    order = np.lexsort((place[owner], keys))
    keys, owner = keys[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    pivot = np.repeat(owner[first], np.diff(np.append(first, len(keys))))
    pairs, votes = np.unique(owner * len(owners) + pivot, return_counts=True)
    yield pa.record_batch(
        [_signed(owners[pairs // len(owners)]), _signed(owners[pairs % len(owners)]), pa.array(votes)],
        names=["set_id", "pivot", "held"],
    )


def _compare(percent: int):
    """Exact comparison of a region's unconnected documents with all documents of a block."""

    def compare(table: pa.Table) -> pa.Table:
        ids, comp, n = (table.column(c).to_numpy() for c in ("set_id", "component", "n"))
        left = table.column("is_left").to_numpy(zero_copy_only=False).astype(bool)
        sets = [np.frombuffer(x, np.uint64) for x in table.column("items").to_pylist()]
        right = np.flatnonzero(~left)
        found_a, found_b = [], []
        if len(right) and left.any():
            starts = np.concatenate(([0], np.cumsum([len(sets[i]) for i in right])[:-1]))
            flat = np.concatenate([sets[i] for i in right])
            lefts = np.flatnonzero(left)
            for at in range(0, len(lefts), 32):
                some = lefts[at : at + 32]
                known, where = np.unique(np.concatenate([sets[i] for i in some]), return_inverse=True)
                holds = np.zeros((len(known) + 1, len(some)), np.int32)
                holds[where, np.repeat(np.arange(len(some)), [len(sets[i]) for i in some])] = 1
                spot = np.minimum(np.searchsorted(known, flat), len(known) - 1)
                hit = np.flatnonzero(known[spot] == flat)
                both = np.zeros((len(right), len(some)), np.int64)
                if len(hit):
                    of = np.searchsorted(starts, hit, side="right") - 1
                    first = np.flatnonzero(np.concatenate(([True], of[1:] != of[:-1])))
                    both[of[first]] = np.add.reduceat(holds[spot[hit]], first, axis=0)
                either = n[right][:, None] + n[some][None, :] - both
                r, c = np.nonzero((100 * both >= percent * either) & (comp[right][:, None] != comp[some][None, :]))
                found_a.append(ids[some[c]])
                found_b.append(ids[right[r]])
        a = np.concatenate(found_a) if found_a else np.empty(0, np.int64)
        b = np.concatenate(found_b) if found_b else np.empty(0, np.int64)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _slack(percent: int) -> Column:
    """The most shingles of a set of size ``n`` that a linked set can lack."""
    return F.floor((100 - percent) * F.col("n") / 100)


def _sets_with_company(docs: DataFrame, described: DataFrame, width: int, percent: int) -> DataFrame:
    """The distinct sets that may have a partner, with their shingles."""
    counts = described.where("shared IS NOT NULL").groupBy("set_id").agg(F.sum("shared").alias("shared"), F.sum("spread").alias("spread"))
    sizes = (
        described.where("n > 0")
        .groupBy("set_id")
        .agg(F.max("n").alias("n"), F.min(F.struct("text_key", "doc")).alias("text"))
    )
    wanted = written(
        sizes.join(counts, "set_id")
        .where(100 * F.col("shared") >= percent * F.col("n"))
        .select(F.col("text.text_key").alias("wanted_key"), F.col("text.doc").alias("wanted_doc"), (F.col("spread") / F.col("n")).alias("spread")),
        "company",
    )
    if wanted.count() * 32 <= BROADCAST_BYTES:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, (F.col("text_key") == F.col("wanted_key")) & F.col("doc").eqNullSafe(F.col("wanted_doc")))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                sets = list(shingle_sets(part.column("text"), width))
                yield pa.record_batch(
                    [_signed(set_ids(sets)), pa.array([len(s) for s in sets], pa.int64()), part.column("spread"), pa.array([s.tobytes() for s in sets], pa.binary())],
                    names=["set_id", "n", "spread", "items"],
                )

    found = texts.select("text", "spread").mapInArrow(collect, "set_id bigint, n bigint, spread double, items binary")
    return written(found.dropDuplicates(["set_id"]), "sets")


def _meetings(members: DataFrame, percent: int) -> DataFrame:
    """The sets to compare in every region: each left one of a group with each right one.

    Every set finds all its partners in the regions where it is at home, so two guests are never compared. Sizes
    of linked sets differ by no more than one band, and a pair within the pivot's own component is known.
    """
    band = F.floor(F.ln("n") / max(math.log(100 / percent), 0.01)).cast("int")
    mixed = (
        members.groupBy("pivot")
        .agg(
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.max(F.when(F.col("set_id") == F.col("pivot"), F.col("component"))).alias("core"),
        )
        .where("low < high")
    )
    inside = members.join(mixed, "pivot").withColumns({"own_band": band, "is_open": F.col("component") != F.col("core")})
    near = F.explode(F.sequence(F.col("own_band") - 1, F.col("own_band") + 1)).alias("own_band")
    homes = inside.where("at_home").select("pivot", near, (F.col("held") - _slack(percent)).alias("least"))
    placed = inside.join(homes.groupBy("pivot", "own_band").agg(F.min("least").alias("reach")), ["pivot", "own_band"]).where("held >= reach")

    def role(shift: int, is_left: bool, guests: Column) -> Column:
        return F.struct((F.col("own_band") + shift).alias("band"), F.lit(is_left).alias("is_left"), guests.alias("guests"))

    roles = [F.when(F.col("is_open"), role(shift, True, ~F.col("at_home"))) for shift in (-1, 0, 1)]
    roles += [role(0, False, F.lit(False)), F.when(F.expr("at_home AND NOT is_open"), role(0, False, F.lit(True)))]
    sides = placed.select("pivot", "set_id", "n", "component", F.inline(F.array_compact(F.array(*roles))))
    sides = written(sides, "sides")
    group = ["pivot", "band", "guests"]
    sizes = sides.groupBy(*group).agg(F.count_if("is_left").alias("lefts"), F.count_if(~F.col("is_left")).alias("rights"))
    blocks = {side: F.ceil(F.col(side) / BLOCK).cast("int") for side in ("lefts", "rights")}
    cut = sides.join(sizes.where("lefts > 0 AND rights > 0").withColumns(blocks), group)
    own = F.pmod(F.xxhash64("set_id"), F.when(F.col("is_left"), F.col("lefts")).otherwise(F.col("rights"))).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.when(F.col("is_left"), F.col("rights")).otherwise(F.col("lefts")) - 1))
    cut = cut.select(*group, "set_id", "n", "component", "is_left", own.alias("own"), others.alias("other"))
    i, j = (F.when(F.col("is_left") == side, F.col("own")).otherwise(F.col("other")) for side in (True, False))
    return cut.select(*group, "set_id", "n", "component", "is_left", i.alias("i"), j.alias("j"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between distinct sets that connect everything that all links connect."""
    buckets = (sets.agg(F.sum("n")).first()[0] or 0) // KEYS_PER_BUCKET + 1
    posted = sets.select("set_id", "spread", "items").mapInArrow(_post_sets(buckets), _POSTED)
    claimed = posted.repartitionById(buckets, "bucket").mapInArrow(_claim, "set_id bigint, pivot bigint, held bigint")
    sizes = sets.select("set_id", "n")
    held = claimed.groupBy("set_id", "pivot").agg(F.sum("held").alias("held")).join(sizes, "set_id")
    held = written(held.join(sizes.select(F.col("set_id").alias("pivot"), F.col("n").alias("pivot_n")), "pivot"), "territories")
    close = F.expr(f"set_id <> pivot AND 100 * held >= {percent} * (n + pivot_n - held)")
    stars = written(held.where(close).select(F.col("set_id").alias("a"), F.col("pivot").alias("b")), "stars")
    joined = components(stars)

    by_share = Window.partitionBy("set_id").orderBy(F.desc("held"), "pivot").rowsBetween(Window.unboundedPreceding, -1)
    members = (
        held.withColumn("before", F.coalesce(F.sum("held").over(by_share), F.lit(0)))
        .withColumn("at_home", F.col("before") <= _slack(percent))
        .join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component", "set_id"))
    )
    members = written(members.select("pivot", "set_id", "n", "held", "at_home", "component"), "regions")
    loaded = _meetings(members, percent).join(sets.select("set_id", "items"), "set_id")
    rest = loaded.groupBy("pivot", "band", "guests", "i", "j").applyInArrow(_compare(percent), "a bigint, b bigint")
    return stars.union(rest)


def jaccard_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = WIDTH, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs``.

    Two documents are linked when their sets of distinct ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` in a hundred; ``component_id`` is the smallest id reachable by
    links. Null, empty and blank texts have no shingles and stay alone. Repeated rows and equal texts
    are linked with each other, a null id is never a component's name unless no other id is in it, and
    other columns are ignored. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text")).withColumn("text_key", F.xxhash64("text"))
    posted = texts.mapInArrow(_post_documents(buckets, width), _POSTED)
    described = written(posted.repartitionById(buckets, "bucket").mapInArrow(_count_shared, _COUNTED), "shingled")
    sets = _sets_with_company(texts, described, width, percent)
    linked = components(_links(sets, percent)).withColumnRenamed("node", "set_id")

    rows = described.where("n IS NOT NULL")
    named = rows.where("n > 0").groupBy("set_id").agg(F.min("doc").alias("first_doc"))
    named = named.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    first = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    classes = named.join(first, "component").select("set_id", "component_id")
    result = rows.where("n > 0").join(classes, "set_id").select("doc", "n", "component_id")
    alone = rows.where("n = 0").select("doc", "n", F.col("doc").alias("component_id"))
    return result.union(alone).select(F.col("doc").alias(id_col), F.col("n").alias("n_shingles"), "component_id")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every row of ``documents``."""
    return jaccard_components(read_table(spark, tables_dir, "documents"))
