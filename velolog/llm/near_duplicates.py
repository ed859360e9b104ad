"""Near-duplicate documents: all pairs of shingle sets with enough in common.

Parity-sketch join. Two sets that are similar enough can differ in so few
shingles that, of a set's first shingles in a common order, at least one is
shared (pigeonhole); the order puts frequent shingles last. Sets that meet this
way compare parity sketches: each shingle flips one bit, so the bits in which two
sketches differ are at most the shingles in which the sets do. What is still
possible then, for the sizes of the two sets, is verified on the sets themselves.

Groups of copies never become all their pairs. Equal sets are one set from the
start. Sets that meet are first compared with a few of their group; only sets that
this leaves in different components are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from velolog.llm.graph import components
from velolog.llm.storage import stored

WORDS = 5
HELD_SHINGLES = 4_000_000  # of the documents in which a task looks for frequent ones
LEADS = 4  # sets of each group that all others are compared with first
LARGE = 50  # sets in a group that is first compared in parts
PARTS = 4
LIKELY = "may be wanted"  # a name with spaces can't clash with a column of the documents
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) | 1 for i in range(WORDS)], dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's distinct ``WORDS``-word shingles, in lower-case ASCII.

    A shorter text is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    n = len(words) - width + 1
    return np.unique(mixed(sum(hashes[i : i + n] * _FACTORS[i] for i in range(width)) + np.uint64(width)))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread values over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def set_id(own: np.ndarray) -> int:
    """One number for a whole set of shingles."""
    return int(mixed(np.array([mixed(own).sum(dtype=np.uint64) + np.uint64(len(own))], np.uint64)).view(np.int64)[0])


def sketch(own: np.ndarray) -> np.ndarray:
    """Parities of the shingles that fall on each bit, as whole numbers.

    Sets of a size band have sketches of equal length: a power of two, at least
    two bits for each shingle. That is enough to tell most unlike sets apart, and
    sketches are the most that is moved between sets that meet.
    """
    bits = max(64, 2 << (len(own) - 1).bit_length())
    odd = np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def described(ids: list, sets: list[np.ndarray]) -> pa.RecordBatch:
    """Size, id and sketch of each document's set; the first row also lists the shingles frequent among them."""
    often, counts = [], []
    # Sets are sorted, so a range of all shingles is a slice of each.
    for cut in np.arange(16, dtype=np.uint64) << np.uint64(60):
        inside = [s[np.searchsorted(s, cut) : np.searchsorted(s, cut + np.uint64((1 << 60) - 1), "right")] for s in sets]
        values, n = np.unique(np.concatenate(inside), return_counts=True)
        frequent = n >= max(3, len(sets) / 1000)
        often.append(values[frequent].view(np.int64))
        counts.append(n[frequent])
    rest = [None] * (len(sets) - 1)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()),
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
            pa.array([sketch(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            pa.array([np.concatenate(often), *rest], pa.list_(pa.int64())),
            pa.array([np.concatenate(counts), *rest], pa.list_(pa.int64())),
        ],
        ["doc_id", "n_shingles", "set", "sketch", "often", "counts"],
    )


def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``described`` documents, as many at once as ``HELD_SHINGLES`` allows."""
    ids, sets, held = [], [], 0
    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids.append(name)
            sets.append(shingles(text.as_py()))
            held += len(sets[-1])
            if held > HELD_SHINGLES:
                yield described(ids, sets)
                ids, sets, held = [], [], 0
    if ids:
        yield described(ids, sets)


def first_shingles(frequent: np.ndarray, least: int):
    """The shingles of each set by which similar sets must meet, once for each set and task.

    ``frequent``: shingles that many documents share, the most frequent last.
    """
    order = np.argsort(frequent, kind="stable")
    known = frequent[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            keys, sets = [], []
            for text in batch.column(0):
                own = shingles(text.as_py())
                if not len(own) or (name := set_id(own)) in seen:
                    continue
                seen.add(name)
                if len(known):
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    place = np.where(known[at] == own, order[at] + 1, 0)
                    own = own[np.argsort(place, kind="stable")]
                keys.append(own[: len(own) - -(-least * len(own) // 100) + 1])
                sets.append(np.full(len(keys[-1]), name))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(sets))], ["key", "set"]
                )

    return run


def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's set and its shingles."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            sets = [s for text in batch.column(0).slice(start, 500) if len(s := shingles(text.as_py()))]
            names, values = pa.array([set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([names, values], ["set", "shingles"])


def bits_apart() -> Column:
    """In how many bits the sketches of sets ``a`` and ``b`` differ."""

    def folded(own: str, other: str) -> Column:
        # A sketch twice as long as the other becomes as short: both halves' bits fall together.
        half = (F.size(own) / 2).cast("int")
        parts = F.slice(own, F.lit(1), half), F.slice(own, half + 1, half)
        return F.when(F.size(own) > F.size(other), F.zip_with(*parts, lambda x, y: x.bitwiseXOR(y))).otherwise(F.col(own))

    pairs = F.zip_with(folded("a.sketch", "b.sketch"), folded("b.sketch", "a.sketch"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(pairs, F.lit(0), lambda total, x: total + x)


def possible(least: int) -> Column:
    """Whether sets ``a`` and ``b`` can reach the similarity, by their sizes and sketches."""
    similar_size = 100 * F.least("a.n", "b.n") >= least * F.greatest("a.n", "b.n")
    # inter / union >= least / 100 leaves (100 - least) / (100 + least) of both sizes to differ.
    return F.when(similar_size, bits_apart() * (100 + least) <= (F.col("a.n") + F.col("b.n")) * (100 - least)).otherwise(False)


def marked(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` with ``LIKELY``: true where the id is among those of ``wanted``, and for about one in sixteen others.

    Each id sets one bit of a map that all tasks get, so no text is moved to find them.
    """
    bits = 16 * max(wanted.count(), 1)

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(bits)) + 1

    maps = wanted.groupBy(F.bitmap_bucket_number(place("id")).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place("id"))).alias("map")
    )
    at = F.bitmap_bit_position(place("doc_id"))
    byte = F.conv(F.hex(F.substring("map", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(maps), F.bitmap_bucket_number(place("doc_id")) == F.col("bucket"), "left")
    return found.select(*docs.columns, F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False)).alias(LIKELY))


def likely(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The rows of ``texts`` that ``marked`` finds likely."""
    return marked(texts, wanted).filter(F.col(LIKELY)).drop(LIKELY)


def verified(pairs: DataFrame, texts: DataFrame, ids: DataFrame, least: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough, compared shingle by shingle.

    ``ids`` names a document for each set.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
                shared = len(np.intersect1d(one, other, assume_unique=True))
                good.append(100 * shared >= least * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    pairs = stored(pairs, "pairs")
    if pairs.isEmpty():
        return pairs
    ends = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()
    wanted = stored(ids.join(ends, "set", "left_semi").select("id").distinct(), "wanted")
    found = likely(texts, wanted).join(wanted, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").select("text")
    sets = stored(found.mapInArrow(whole_sets, "set long, shingles binary"), "sets")
    one = sets.select(F.col("set").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("set").alias("b"), F.col("shingles").alias("other"))
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other")
    return stored(both.mapInArrow(run, "a long, b long"), "similar")


def similar_sets(texts: DataFrame, sized: DataFrame, least: int) -> DataFrame:
    """``node`` and ``root``: the components of the sets that are linked with another."""
    spark = texts.sparkSession
    often = (
        sized.filter(F.col("often").isNotNull())
        .select(F.explode(F.arrays_zip("often", "counts")).alias("x"))
        .groupBy("x.often")
        .agg(F.sum("x.counts").alias("n"))
        .filter(F.col("n") >= sized.count() / 1000)  # at most 1000 times the shingles of a mean document
        .orderBy("n", "often")
        .toPandas()["often"]
    )
    frequent = often.to_numpy(np.int64).view(np.uint64)
    keys = texts.select("text").mapInArrow(first_shingles(frequent, least), "key long, set long")

    # Sets that meet in a shingle. Most shingles bring the same sets together, so groups are named by what they hold.
    of_key = Window.partitionBy("key")
    other = F.xxhash64("set")
    met = keys.select(
        "set",
        F.min("set").over(of_key).alias("lowest"),
        F.max("set").over(of_key).alias("highest"),
        F.min(other).over(of_key).alias("low"),
        F.max(other).over(of_key).alias("high"),
    ).filter(F.col("lowest") != F.col("highest"))
    groups = met.select(F.xxhash64("lowest", "highest", "low", "high").alias("meeting"), "set").distinct()
    groups = stored(of_similar_size(groups, sized, least), "meetings")

    brief = stored(
        sized.join(groups.select("set").distinct(), "set", "left_semi")
        .groupBy("set")
        .agg(F.min("doc_id").alias("id"), F.any_value("n_shingles").alias("n"), F.any_value("sketch").alias("sketch")),
        "sketches",
    )
    ids, brief = brief.select("set", "id"), brief.select("set", "n", "sketch")

    # First, each set against a few sets that lead its groups: the one that meets most others, which among edited
    # copies is the one closest to all, and others in seeded orders.
    meets = groups.groupBy("set").agg(F.count("*").alias("meets"))
    wide = groups.join(meets.join(brief, "set"), "set")
    orders = [F.col("meets"), *(F.xxhash64("set", F.lit(turn)) for turn in range(1, LEADS))]
    # Sketches are by far the largest part of the rows, so each group is brought together once and led in place.
    meeting = Window.partitionBy("meeting")
    lead = [F.max(F.struct(order.alias("order"), "set", "n", "sketch")).over(meeting).alias(f"lead{i}") for i, order in enumerate(orders)]
    turns = F.posexplode(F.array(*[F.struct(f"lead{i}.set", f"lead{i}.n", f"lead{i}.sketch") for i in range(LEADS)]))
    led = wide.select("set", "n", "sketch", *lead).select(F.struct("set", "n", "sketch").alias("a"), turns.alias("turn", "b"))
    met_lead = led.filter((F.col("a.set") != F.col("b.set")) & possible(least))
    close = stored(
        met_lead.groupBy("turn", F.col("a.set").alias("a"))
        .agg(F.min_by("b.set", F.struct(bits_apart(), "b.set")).alias("b"))
        .select("turn", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")),
        "close",
    )
    links = verified(close.filter("turn = 0").select("a", "b").distinct(), texts, ids, least)
    roots = components(links)
    # The other leads, only where the first one left sets apart.
    others = verified(apart_in(close.filter("turn > 0"), roots).distinct(), texts, ids, least)
    if not others.isEmpty():
        links = links.union(others)
        roots = components(links)

    # Then, all sets that meet but are still apart. Near copies are mostly linked with many others, so a part of a large
    # group joins most of them, and few pairs are left between components when the whole group meets.
    for parts, size in ((PARTS, LARGE), (1, 2)):
        apart = split_groups(groups, roots, size).join(brief, "set").withColumn("part", F.pmod("set", F.lit(parts)))
        apart = stored(apart, "apart")
        a, b = apart.alias("a"), apart.alias("b")
        meet = (F.col("a.meeting") == F.col("b.meeting")) & (F.col("a.part") == F.col("b.part"))
        meet &= (F.col("a.set") < F.col("b.set")) & (F.col("a.root") != F.col("b.root"))
        pairs = a.join(b, meet & possible(least)).select(F.col("a.set").alias("a"), F.col("b.set").alias("b")).distinct()
        more = verified(pairs, texts, ids, least)
        if not more.isEmpty():
            links = links.union(more)
            roots = components(links)
    return roots


def of_similar_size(groups: DataFrame, sized: DataFrame, least: int) -> DataFrame:
    """``groups`` without the sets that are much smaller or larger than all others of their group.

    Only sizes are moved for it. Most groups are two texts of unlike length that share a passage.
    """
    sizes = sized.groupBy("set").agg(F.any_value("n_shingles").alias("n"))
    by_size = Window.partitionBy("meeting").orderBy("n")
    n, smaller, larger = F.col("n"), F.lag("n").over(by_size), F.lead("n").over(by_size)
    similar = F.coalesce(100 * smaller >= least * n, F.lit(False)) | F.coalesce(100 * n >= least * larger, F.lit(False))
    return groups.join(sizes, "set").select("meeting", "set", similar.alias("similar")).filter("similar").drop("similar")


def apart_in(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that are not in one component."""
    for end in ("a", "b"):
        root = roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        pairs = pairs.join(root, end, "left")
    return pairs.filter(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")


def split_groups(groups: DataFrame, roots: DataFrame, size: int) -> DataFrame:
    """``groups`` of at least ``size`` sets with each set's ``root``, without the groups that are in one component."""
    placed = groups.join(roots, groups["set"] == roots["node"], "left").withColumn("root", F.coalesce("root", "set")).drop("node")
    ends = placed.groupBy("meeting").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count("*").alias("sets"))
    return placed.join(ends.filter((F.col("x") != F.col("y")) & (F.col("sets") >= size)).select("meeting"), "meeting", "left_semi")


def near_duplicates(docs: DataFrame, *, least: int = 75) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their shingle sets share at least ``least``
    percent of their union; ``component_id`` is the smallest id reachable by
    links. Documents without words are linked with nothing. Repeated rows and
    equal texts are linked like any others; a null id is never the smallest.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    kind = "doc_id long, n_shingles long, set long, sketch array<long>, often array<long>, counts array<long>"
    sized = stored(texts.mapInArrow(describe, kind), "shingles")
    roots = similar_sets(texts, sized, least)
    ids = sized.filter(F.col("set").isNotNull()).groupBy("set").agg(F.min("doc_id").alias("id"))
    placed = stored(ids.join(roots, ids["set"] == roots["node"], "left").select("set", "id", F.coalesce("root", "set").alias("root")), "roots")
    smallest = placed.groupBy("root").agg(F.min("id").alias("component_id"))
    known = placed.join(smallest, "root").select("set", "component_id")
    return sized.join(known, "set", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one(docs: DataFrame, *, least: int = 75) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Of rows with equal id and text one stays. Documents without words and those
    with a null id are in no group and stay.
    """
    found = near_duplicates(docs.select("doc_id", "text"), least=least)
    first = F.max(F.col("doc_id").eqNullSafe(F.col("component_id")))
    ids = stored(found.groupBy(F.col("doc_id").alias("id")).agg(first.alias("first"), F.count("*").alias("copies")), "groups")
    # Documents that are first in their group and have an id of their own stay where they are; only others are moved.
    split = marked(docs, ids.filter(~F.col("first") | (F.col("copies") > 1)))
    rest = split.filter(F.col(LIKELY)).join(ids.filter("first"), F.col("doc_id").eqNullSafe(F.col("id")), "left_semi")
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    once = rest.withColumn("copy of a row", F.row_number().over(same)).filter("`copy of a row` = 1")
    return split.filter(~F.col(LIKELY)).select(*docs.columns).union(once.select(*docs.columns))
