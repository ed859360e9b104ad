"""Find passages of benchmark items in documents.

An item's text gives all its windows of consecutive words. One Aho-Corasick
automaton holds the windows of all items as sequences of word numbers and reads
each document once, whatever the number of windows. The words it meets are
traced back to their place in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolog.llm.storage import stored

WINDOW = 10
BLOCK_BYTES = 500_000
PIECE = 1 << 20  # bytes of a text that are cut into words at once

# ASCII letters in lower case, digits and all bytes beyond ASCII stay; the rest parts words. Places stay as they are.
_PLAIN = bytes(ord(c.lower()) if (c := chr(i)).isalnum() else 32 for i in range(128)) + bytes(range(128, 256))
_SPAN = pa.struct([(name, pa.int64()) for name in ("first_word", "last_word", "start", "stop")])
LEAKS = "array<struct<first_word:long,last_word:long,start:long,stop:long>>"


def word_pieces(data: bytes) -> Iterator[list[bytes]]:
    """The words of a text in which only spaces part them, some at a time."""
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + PIECE)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].split()
        start = stop


@lru_cache(maxsize=1)  # all tasks of a worker look for the same items
class Matcher:
    """Recognises windows of the items: pairs of a name and a text."""

    def __init__(self, items: tuple[tuple[str, bytes], ...], window: int):
        self.numbers = {}
        owners = {}
        for name, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text.translate(_PLAIN).split()]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[i : i + window]), set()).add(name)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, names in owners.items():
            self.automaton.add_word(words, (len(words), names))
        self.automaton.make_automaton()
        self.longest = max(map(len, owners), default=0)

    def search(self, data: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, first and last word of each window met, and the items that own them."""
        seen, met, names, tail = 0, [], set(), ()
        for words in word_pieces(data):
            numbers = tail + tuple(map(self.numbers.get, words, repeat(0)))
            if self.longest:
                before = seen - len(tail)
                for last, (width, owners) in self.automaton.iter(numbers):
                    met.append((before + last - width + 1, before + last))
                    names |= owners
                # A window may begin in one piece and end in the next.
                tail = numbers[len(numbers) - self.longest + 1 :] if len(numbers) >= self.longest else numbers
            seen += len(words)
        return seen, met, names


def joined(spans: list[tuple]) -> list[tuple]:
    """Spans of words that overlap or follow each other, as one. A span may also hold where it starts and stops."""
    runs = []
    for span in sorted(set(spans)):
        if runs and span[0] <= runs[-1][1] + 1:
            if span[1] > runs[-1][1]:
                runs[-1] = (runs[-1][0], span[1], *runs[-1][2:3], *span[3:])
        else:
            runs.append(span)
    return runs


def placed(data: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    """``runs`` of words with the code points at which they start and stop in the text."""
    part = np.frombuffer(data, np.uint8)
    edges = np.flatnonzero(np.diff(part == 32, prepend=True, append=True))
    heads, at, points, found = (part & 0xC0) != 0x80, 0, 0, []
    for first, last in runs:
        start, stop = edges[2 * first], edges[2 * last + 1]
        points += int(np.count_nonzero(heads[at:start]))
        length = int(np.count_nonzero(heads[start:stop]))
        found.append((first, last, points, points + length))
        at, points = stop, points + length
    return found


def search_texts(items: tuple[tuple[str, bytes], ...], window: int):
    """Add to rows ending in ``text, leaks, leaked_items`` what these items leak."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(items, window)
        for batch in batches:
            *rest, text, leaks, leaked = batch.columns[:-1]
            counts, spans, names = [], [], []
            for data, old_spans, old_names in zip(text.cast(pa.binary()), leaks, leaked, strict=True):
                data = (data.as_py() or b"").translate(_PLAIN)
                n, met, owners = matcher.search(data)
                counts.append(n)
                spans.append(old_spans.as_py())
                names.append(old_names.as_py())
                if met:
                    old = [tuple(span.values()) for span in spans[-1]]
                    spans[-1] = [dict(zip(_SPAN.names, s, strict=True)) for s in joined(old + placed(data, joined(met)))]
                    names[-1] = sorted({*names[-1], *owners})
            new = [text, pa.array(spans, pa.list_(_SPAN)), pa.array(names, pa.list_(pa.string())), pa.array(counts, pa.int64())]
            yield pa.RecordBatch.from_arrays([*rest, *new], batch.schema.names)

    return run


def find_leaks(docs: DataFrame, items: DataFrame, *, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with the words, leaked passages and leaked items of each text.

    ``items`` has ``item_id`` and ``text``. A passage leaks where ``window``
    consecutive words of an item stand, or all words of an item that has fewer.
    Words are runs of letters, digits and characters beyond ASCII; A-Z count as
    lower case. New columns, in place of any of the same name: ``n_words``;
    ``leaks``, the runs of leaked words with their first and last word, from 0,
    and the code points from ``start`` up to ``stop`` in the text;
    ``leaked_items``, the ids as sorted strings (a null id is '').

    Null and empty texts have no words, items without words leak nowhere, and
    rows of one id are one item. An automaton holds about ``block_bytes`` of
    items; beyond that the documents are read once for each block of items.
    """
    new = ["leaks", "leaked_items", "n_words"]
    rows = docs.select(
        *[c for c in docs.columns if c not in (*new, "text")],
        "text",
        F.array().cast(LEAKS).alias("leaks"),
        F.array().cast("array<string>").alias("leaked_items"),
        F.lit(0).cast("long").alias("n_words"),
    )
    known = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = rows
    for block in range(blocks):
        part = known.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        own = tuple(sorted((r["name"], bytes(r["text"])) for r in part))
        found = (stored(found, "leaks") if block else found).mapInArrow(search_texts(own, window), rows.schema)
    return found.select(*[c for c in docs.columns if c not in new], *new)


def leak_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document stands in benchmark items, and a digest of their ids."""
    hit = F.aggregate("leaks", F.lit(0).cast("long"), lambda total, run: total + run["last_word"] - run["first_word"] + 1)
    return find_leaks(docs.select("doc_id", "text"), items).select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("leaked_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
        (F.size("leaks") > 0).alias("contaminated"),
        "leaks",
    )
