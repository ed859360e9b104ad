"""Encode and decode texts with a byte-pair vocabulary that marks word ends.

Forced boundaries: two neighbouring bytes that no vocabulary token holds side by
side can never be merged, so a word is cut there and its fragments are encoded
on their own. Fragments that stay long, such as one letter repeated, are merged
through a heap.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(rest)) for b in range(256)]


LONG = 200  # symbols from which on the heap is faster


class Vocabulary:
    """A tokenizer file in memory: ids, merge ranks and the pairs tokens can hold."""

    def __init__(self, text: str):
        spec = json.loads(text)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids = dict(model["vocab"])
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {tuple(m): rank for rank, m in enumerate(merges)}
        self.joined = {pair for t in (k.removesuffix(self.end) for k in self.ids) for pair in zip(t, t[1:])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (self.ids | self.special).items()}
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(pattern)
        self.parts = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.letters = byte_letters()

    def merged(self, symbols: list[str]) -> list[str]:
        """``symbols`` after all merges: in each pass, the pair of the lowest rank wherever it stands."""
        ranks, never = self.ranks, len(self.ranks)
        found = [ranks.get(pair, never) for pair in zip(symbols, symbols[1:])]
        while found and (best := min(found)) < never:
            i = found.index(best)
            while i >= 0:
                symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
                del found[i]
                if i:
                    found[i - 1] = ranks.get((symbols[i - 1], symbols[i]), never)
                if i < len(found):
                    found[i] = ranks.get((symbols[i], symbols[i + 1]), never)
                i = found.index(best, i) if best in found[i:] else -1
        return symbols

    def merged_long(self, symbols: list[str]) -> list[str]:
        """The same for many symbols: a heap of all pairs, and links in place of a list that moves up."""
        ranks, end = self.ranks, len(symbols)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        pairs = [(ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(pairs)
        while pairs:
            _, i, one, other = heappop(pairs)
            if symbols[i] != one or (j := after[i]) == end or symbols[j] != other:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = one + other, None
            after[i] = after[j]
            if after[j] < end:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < end and (pair := (symbols[left], symbols[right])) in ranks:
                    heappush(pairs, (ranks[pair], left, *pair))
        return [s for s in symbols if s is not None]

    def encode_word(self, word: str) -> list[int]:
        letters = [self.letters[b] for b in word.encode()]
        cuts = [i for i, pair in enumerate(zip(letters, letters[1:]), 1) if pair not in self.joined]
        letters[-1] += self.end
        return [
            self.ids[token]
            for start, stop in zip([0, *cuts], [*cuts, len(letters)], strict=True)
            for token in (self.merged if stop - start < LONG else self.merged_long)(letters[start:stop])
        ]


class Words(dict):
    """The token ids of words met, four bytes each.

    It holds ``most`` words at the most, about 100 MB: when half of them are new,
    those not met since the last time are forgotten, so frequent words stay.
    """

    def __init__(self, vocabulary: Vocabulary, most: int):
        super().__init__()
        self.vocabulary, self.most, self.older = vocabulary, most, {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = array("i", self.vocabulary.encode_word(word)).tobytes()
        if len(word) <= 64:
            if len(self) >= self.most // 2:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


class Coder:
    """Encodes and decodes texts, remembering words."""

    def __init__(self, vocabulary: Vocabulary, most: int = 400_000):
        self.vocabulary, self.words = vocabulary, Words(vocabulary, most)
        self.digits = {i: str(i) for i in vocabulary.tokens}

    def encode(self, text: str | None) -> array:
        vocabulary, found = self.vocabulary, []
        for part in vocabulary.parts.split(text or ""):
            if part in vocabulary.special:
                found.append(array("i", [vocabulary.special[part]]).tobytes())
            elif part:
                # Capital sigma first: the vocabulary knows no final form, which lower() would choose.
                plain = unicodedata.normalize("NFC", part).replace("\u03a3", "\u03c3").lower()
                found.extend(map(self.words.__getitem__, vocabulary.word.findall(plain)))
        return array("i", b"".join(found))

    def decode(self, ids: array) -> str:
        return " ".join(map(self.vocabulary.tokens.__getitem__, ids))

    def code(self, text: str | None) -> tuple[int, str, str]:
        """Number of tokens, ids joined by spaces, and the text decoded from the ids."""
        ids = self.encode(text)
        return len(ids), " ".join(map(self.digits.__getitem__, ids)), self.decode(ids)


@cache
def coder(vocabulary: str) -> Coder:
    """One coder for each vocabulary in each Python process."""
    return Coder(Vocabulary(vocabulary))


def vocabulary_text(path: str | None = None) -> str:
    """The tokenizer file, by default ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: str, *, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` (array) and ``decoded``, the text that the ids give back.

    A null or empty text has no tokens and decodes to an empty text.
    """
    schema = docs.select("*", F.array(F.lit(0)).alias("token_ids"), F.lit("").alias("decoded")).schema

    def values(own: Coder, text: str | None) -> tuple[np.ndarray, str]:
        ids = own.encode(text)
        return np.array(ids, np.int32), own.decode(ids)

    return _each(docs, vocabulary, text, schema, values)


def digests(docs: DataFrame, vocabulary: str, *, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and SHA-256 digests of the joined ids and the decoded text."""
    new = [F.lit(0).cast("long").alias("n_tokens"), F.lit("").alias("ids_sha256"), F.lit("").alias("decoded_sha256")]
    schema = docs.select("*", *new).schema

    def values(own: Coder, text: str | None) -> tuple[int, str, str]:
        n, *texts = own.code(text)
        return n, *(hashlib.sha256(t.encode()).hexdigest() for t in texts)

    return _each(docs, vocabulary, text, schema, values)


def _each(docs: DataFrame, vocabulary: str, text: str, schema, values) -> DataFrame:
    place, new = docs.columns.index(text), schema.fields[len(docs.columns) :]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # a file of fixed size
    kinds = {"long": pa.int64(), "bigint": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = coder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                rows = [values(own, t.as_py()) for t in part.column(place)]
                columns = [pa.array([r[i] for r in rows], kinds[f.dataType.simpleString()]) for i, f in enumerate(new)]
                yield pa.RecordBatch.from_arrays([*part.columns, *columns], schema.names)

    return docs.mapInArrow(run, schema)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token count and digests of every document's whole text."""
    return digests(docs.select("doc_id", "text"), vocabulary_text(path)).drop("text")
