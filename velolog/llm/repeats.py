"""Find and remove long strings that occur more than once in a corpus.

A suffix array built by prefix doubling ranks every position by ever longer
strings and stops at a threshold. Ranking each byte of a corpus would shuffle
many times its size, so positions are ranked in runs: neighbouring windows that
share the same least 128-byte gram, which any copy of them shares too. Runs are
ranked by their gram, then pieces of them by the bytes that all their windows
have in common, then single windows by all their bytes. At each length, what is
unique drops out, and what is repeated as a whole needs no further ranking.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolog.llm.storage import stored

GRAM = 128
PIECE = 16  # windows
WORD = 8  # bytes that a word counts at least, with the space after it
UNSPACED = 64  # bytes, more than words of prose have
_RANDOM = np.random.default_rng(20240115).integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SPACES = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2 ** bits powers of the base and of its inverse, modulo 2 ** 64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        values = np.ones(1, np.uint64)
        for i in range(bits):
            values = np.concatenate([values, values * np.uint64(pow(base, 1 << i, 1 << 64))])
        both.append(values)
    return tuple(both)


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Bytes:
    """A text's bytes with hashes of any of its substrings."""

    def __init__(self, data: bytes):
        self.size = len(data)
        powers, self.inverse = _powers(max(10, self.size.bit_length()))
        terms = _RANDOM[np.frombuffer(data, np.uint8)] * powers[: self.size]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mixed((self.sums[stop] - self.sums[start]) * self.inverse[start] + (stop - start).astype(np.uint64))


def runs(text: Bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window start of each run, and where its gram stands.

    A window is a string of ``length`` bytes. Its gram is the one with the least
    hash, the leftmost of equals, so it depends on the window's bytes alone.
    """
    n = text.size - GRAM + 1
    at = np.arange(n)
    least = text.hashes(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    width, reach = length - GRAM + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: reach - width], least[width - reach :])
    grams = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    return first, np.append(first[1:], len(grams)) - 1, grams[first]


def ranked_runs(text: Bytes, length: int) -> tuple[np.ndarray, ...]:
    """``runs`` with a hash of each run's gram and one of all its bytes and their place around the gram."""
    first, last, gram = runs(text, length)
    whole = text.hashes(first, last + length)
    place = ((gram - first) << 20 | (last - first)).astype(np.uint64)
    return first, last, gram, text.hashes(gram, gram + GRAM).view(np.int64), mixed(whole + mixed(place)).view(np.int64)


def text_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def words(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text begins and ends."""
    edges = np.flatnonzero(np.diff(_SPACES[np.frombuffer(data, np.uint8)], prepend=True, append=True))
    return edges[::2], edges[1::2]


def word_places(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word begins in ``spaced_bytes``, and the bytes it has there."""
    width = np.maximum(stop - start + 1, WORD)
    return np.cumsum(width) - width, width


def spaced_bytes(text: str | None) -> bytes:
    """The text's words, each with spaces after it up to ``WORD`` bytes, and one at least."""
    data = text_bytes(text)
    start, stop = words(data)
    begin, width = word_places(start, stop)
    spaced = np.full(width.sum(), ord(" "), np.uint8)
    size = stop - start
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    spaced[np.repeat(begin, size) + within] = np.frombuffer(data, np.uint8)[np.repeat(start, size) + within]
    return spaced.tobytes()


def repeated_words(data: bytes, repeated: np.ndarray) -> np.ndarray:
    """Which bytes of a text go, given those of its ``spaced_bytes`` that are repeated.

    Words go as a whole, with the space after them. What is too long for a word,
    such as text in a script without spaces, is cut at any byte.
    """
    gone = np.zeros(len(data), bool)
    if repeated.any():
        start, stop = words(data)
        begin, width = word_places(start, stop)
        whole = np.logical_and.reduceat(repeated, begin)
        gone = np.repeat(whole, np.diff(np.append(start, len(data))))
        gone = np.append(np.full(start[0], whole[0]), gone)
        for i in np.flatnonzero(~whole & (width > UNSPACED)):
            gone[start[i] : stop[i]] = repeated[begin[i] : begin[i] + stop[i] - start[i]]
    return gone


def rank_texts(length: int, read: Callable[[str | None], bytes]):
    """Each document's runs by gram and by all their bytes, with how often they occur in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, grams, wholes, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for row, text in enumerate(batch.column(1)):
                if len(data := read(text.as_py())) >= length:
                    *_, gram, whole = ranked_runs(Bytes(data), length)
                    whole, first, count = np.unique(whole, return_index=True, return_counts=True)
                    at.append(np.full(len(whole), row))
                    grams.append(gram[first])
                    wholes.append(whole)
                    counts.append(count)
            columns = [batch.column(0).take(pa.array(np.concatenate(at))), *(pa.array(np.concatenate(x)) for x in (grams, wholes, counts))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "gram", "run", "n"])

    return run


def run_bytes(length: int, read: Callable[[str | None], bytes]):
    """The bytes of the wanted runs of each text, and how far its first window starts before the gram."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, wanted in zip(batch.column(0), batch.column(1), strict=True):
                wanted = {w["run"]: w["n"] for w in wanted.as_py()}
                if len(data := read(text.as_py())) < length:
                    continue
                for first, last, at, gram, whole in zip(*(x.tolist() for x in ranked_runs(Bytes(data), length)), strict=True):
                    if (n := wanted.pop(whole, None)) is not None:
                        found.append((gram, whole, n, at - first, data[first : last + length]))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["gram", "run", "n", "before", "data"])

    return run


def rank_pieces(length: int):
    """Pieces of ``PIECE`` neighbouring windows of each run.

    A piece is named by how far its windows start before the gram, so that copies
    are cut alike. ``inner`` ranks the bytes that all its windows share, ``outer``
    all bytes of its windows (null where they reach beyond the run).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[], [], [], [], [], []]
            for gram, name, n, before, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = Bytes(data)
                piece = np.arange((before - (len(data) - length)) // PIECE, before // PIECE + 1)
                start = before - piece * PIECE  # of the piece's last window
                inner = text.hashes(start, start + length - PIECE + 1)
                fits = (start - PIECE + 1 >= 0) & (start + length <= len(data))
                outer = text.hashes(np.where(fits, start - PIECE + 1, 0), np.where(fits, start + length, 0))
                inner = mixed(inner + mixed(piece.astype(np.uint64) + np.uint64(gram & 0xFFFFFFFFFFFFFFFF)))
                for column, values in zip(found, (np.full(len(piece), name), np.full(len(piece), n), piece, inner.view(np.int64), outer.view(np.int64), fits), strict=True):
                    column.append(values)
            columns = [np.concatenate(c) if c else np.empty(0, np.int64) for c in found]
            arrays = [*map(pa.array, columns[:4]), pa.array(columns[4], mask=~columns[5].astype(bool))]
            yield pa.RecordBatch.from_arrays(arrays, ["run", "n", "piece", "inner", "outer"])

    return run


def rank_windows(length: int):
    """The single windows of the wanted pieces, ranked by all their bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[], [], [], []]
            for gram, name, n, before, data, pieces in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                back = (np.array(sorted(pieces))[:, None] * PIECE + np.arange(PIECE)).ravel()
                back = back[(back <= before) & (back >= before - (len(data) - length))]
                window = Bytes(data).hashes(before - back, before - back + length)
                window = mixed(window + mixed(back.astype(np.uint64) + np.uint64(gram & 0xFFFFFFFFFFFFFFFF)))
                for column, values in zip(found, (np.full(len(back), name), np.full(len(back), n), back, window.view(np.int64)), strict=True):
                    column.append(values)
            columns = [pa.array(np.concatenate(c) if c else np.empty(0, np.int64)) for c in found]
            yield pa.RecordBatch.from_arrays(columns, ["run", "n", "back", "window"])

    return run


def repeated_windows(texts: DataFrame, length: int, read: Callable[[str | None], bytes]) -> DataFrame:
    """For each document, its runs with repeated windows, in the bytes that ``read`` gives for its text.

    ``marks`` lists runs and the windows that are repeated, as ranges of how far
    they start before the gram.
    """
    everywhere = F.array(F.struct(F.lit(0).cast("long").alias("low"), F.lit(1 << 40).alias("high")))
    # More than one place: two different runs, or one that occurs more than once.
    several = lambda: (F.min("run") != F.max("run")) | (F.max("n") > 1)

    ranked = stored(texts.mapInArrow(rank_texts(length, read), "doc_id long, gram long, run long, n long"), "runs")
    again = ranked.groupBy("gram").agg(F.sum("n").alias("all")).filter(F.col("all") > 1).select("gram")
    repeated = stored(ranked.join(again, "gram", "left_semi"), "repeated")
    kinds = stored(repeated.groupBy("gram", "run").agg(F.sum("n").alias("n"), F.min("doc_id").alias("doc_id")), "kinds")

    # Runs that are not repeated as a whole are compared with others around the same gram.
    open_ = kinds.groupBy("gram").agg(F.min("n").alias("least"), F.count("*").alias("runs")).filter("least = 1 AND runs > 1")
    wanted = (
        kinds.join(open_.select("gram"), "gram", "left_semi")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_list(F.struct("run", "n")).alias("wanted"))
    )
    source = texts.join(wanted, texts["doc_id"].eqNullSafe(wanted["id"])).select("text", "wanted")
    parts = stored(source.mapInArrow(run_bytes(length, read), "gram long, run long, n long, before long, data binary"), "parts")

    pieces = stored(parts.mapInArrow(rank_pieces(length), "run long, n long, piece long, inner long, outer long"), "pieces")
    shared = pieces.groupBy("inner").agg(several().alias("several")).filter("several").select("inner")
    shared = stored(pieces.join(shared, "inner", "left_semi"), "pieces")
    whole = shared.filter("outer IS NOT NULL").groupBy("inner", "outer").agg(several().alias("whole")).filter("whole")
    judged = stored(shared.join(whole, ["inner", "outer"], "left"), "pieces")
    unclear = judged.filter("n = 1 AND whole IS NULL").select("inner").distinct()
    closer = judged.join(unclear, "inner", "left_semi").groupBy("run").agg(F.collect_set("piece").alias("pieces"))

    windows = stored(
        parts.join(closer, "run")
        .select("gram", "run", "n", "before", "data", "pieces")
        .mapInArrow(rank_windows(length), "run long, n long, back long, window long"),
        "windows",
    )
    same = windows.groupBy("window").agg(several().alias("several")).filter("several").select("window")
    ranges = (
        judged.filter("n = 1 AND whole").select("run", (F.col("piece") * PIECE).alias("low"), (F.col("piece") * PIECE + PIECE - 1).alias("high"))
    ).union(windows.filter("n = 1").join(same, "window", "left_semi").select("run", F.col("back").alias("low"), F.col("back").alias("high")))
    some = ranges.groupBy("run").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    found = kinds.filter("n > 1").select("run", everywhere.alias("ranges")).union(some)
    return (
        repeated.select("doc_id", "run")
        .join(found, "run")
        .groupBy(F.col("doc_id").alias("id"))
        .agg(F.collect_list(F.struct("run", "ranges")).alias("marks"))
    )


def covered(data: bytes, marks: list[dict], length: int) -> np.ndarray:
    """Which bytes lie in a repeated window."""
    change = np.zeros(len(data) + 1, np.int64)
    if marks and len(data) >= length:
        known = {m["run"]: m["ranges"] for m in marks}
        for first, last, at, _, whole in zip(*(x.tolist() for x in ranked_runs(Bytes(data), length)), strict=True):
            for r in known.get(whole, ()):
                start, stop = max(first, at - r["high"]), min(last, at - r["low"])
                if start <= stop:
                    change[start] += 1
                    change[stop + length] -= 1
    return np.cumsum(change[:-1]) > 0


def each_text(
    docs: DataFrame,
    length: int,
    values: Callable[[bytes, np.ndarray], tuple],
    new: list,
    read: Callable[[str | None], bytes] = text_bytes,
) -> DataFrame:
    """``docs`` without ``text`` but with ``values`` of each text's bytes and of which bytes of ``read`` are repeated."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    marks = repeated_windows(texts, length, read)
    kept = [c for c in docs.columns if c != "text"]
    rows = docs.join(marks, docs["doc_id"].eqNullSafe(marks["id"]), "left").select(
        *[docs[c] for c in kept], docs["text"], marks["marks"].alias("repeated runs")
    )
    schema = docs.select(*kept, *new).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part, found = batch.slice(start, 500), []
                for text, own in zip(part.column(len(kept)), part.column(len(kept) + 1), strict=True):
                    text = text.as_py()
                    found.append(values(text_bytes(text), covered(read(text), own.as_py(), length)))
                types = [pa.string() if f.dataType.typeName() == "string" else pa.int64() for f in schema.fields[len(kept) :]]
                columns = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(types)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *columns], schema.names)

    return rows.mapInArrow(run, schema)


def remaining(data: bytes, repeated: np.ndarray) -> bytes:
    return np.frombuffer(data, np.uint8)[~repeated].tobytes() if repeated.any() else data


def remove_repeats(docs: DataFrame, *, length: int = 400) -> DataFrame:
    """``docs`` with every passage removed from ``text`` that also starts anywhere else, in the same text or another.

    A passage has at least ``length`` bytes, where a word and the space after it
    count ``WORD`` bytes or more: any 50 words are one by default, however short,
    and so are 400 bytes without a space. Kinds of white space are not told
    apart. All are judged on the input. Null texts become empty; a character cut
    in two goes as a whole. Repeated rows repeat each other. ``length`` is at
    least ``GRAM`` + ``PIECE``.
    """

    def values(data: bytes, repeated: np.ndarray) -> tuple:
        return (remaining(data, repeated_words(data, repeated)).decode("utf-8", "ignore"),)

    cut = each_text(docs, length, values, [F.lit("").alias("text")], spaced_bytes)
    return cut.select(*docs.columns)


def repeat_report(docs: DataFrame, *, length: int = 400) -> DataFrame:
    """How many bytes of each document repeated strings of ``length`` bytes cover, in how many spans, and a digest of the rest."""
    new = [F.lit(0).cast("long").alias(c) for c in ("n_bytes", "n_removed", "n_spans")] + [F.lit("").alias("kept_sha256")]

    def values(data: bytes, gone: np.ndarray) -> tuple:
        spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
        return len(data), int(gone.sum()), spans, hashlib.sha256(remaining(data, gone)).hexdigest()

    return each_text(docs.select("doc_id", "text"), length, values, new)
