"""Source divergences against exact fractions over every term. All texts are made up."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

from velolog.llm import divergence

WORDS = "ba de fi go hu ka le Mi pu ra se ti größe ñu vo\x00wu xa-ye zi7 Ä".split(" ")


def rows(n: int) -> list[tuple]:
    rnd = random.Random(4)
    made = []
    for i in range(n):
        source = rnd.choice(["s1", "s2", "s2", "s2", None, "é", "z"])
        words = rnd.choices(WORDS, weights=[(j * (len(source or "") + 2)) % 7 + 1 for j in range(len(WORDS))], k=rnd.randrange(20))
        made.append((i, " ".join(words), rnd.choice(["en", "en", None]), source, "x"))
    return [*made, made[0], (n, None, "en", "quiet", "x"), (n, "", "xx", "alone", "x"), (n, "rare", "yy", "a", "x"), (n, None, "yy", "b", "x")]


def expected(docs, least_docs, prior, top):
    counts, held = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in docs:
        plain = (text or "").translate({c: c + 32 for c in range(65, 91)})
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", plain)
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang in {key[0] for key in counts}:
        kept = [t for t, n in held[lang].items() if n >= least_docs]
        sources = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + prior * len(kept)
            return {t: 1 + floor(Fraction(10**9 * (count[t] + prior), total)) for t in kept}

        whole = shares(sum(sources.values(), Counter()))
        p = {s: shares(c) for s, c in sources.items()}
        for s in sources:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            marks = [(whole[t] - p[s][t], t.encode()) for t in kept if sources[s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def test_divergences_are_exact(spark, monkeypatch):
    made = rows(300)
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string, source string, term string")
    monkeypatch.setattr(divergence, "CELLS", 40)  # several shards
    found = [tuple(r) for r in divergence.divergences(docs, least_docs=3, top=4).collect()]
    want = expected(made, 3, 5, 4)
    assert len(found) == len(want) and set(found) == want


def test_counts_of_small_slices_add_up(monkeypatch):
    import pyarrow as pa

    texts = [("en", "s", " ".join(random.Random(i).choices(["a", "B", "c"], k=50))) for i in range(40)]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*texts)], ["lang", "source", "text"])
    monkeypatch.setattr(divergence, "SLICE_BYTES", 300)
    monkeypatch.setattr(divergence, "HELD_ROWS", 5)
    parts = pa.Table.from_batches(divergence.count_terms(iter([batch]))).to_pylist()
    total = Counter()
    for part in parts:
        total[part["term"]] += part["n"]
    assert len(parts) > 3 and total == Counter(" ".join(t[2] for t in texts).lower().split())


def test_empty_tables(spark):
    docs = spark.createDataFrame([("a", "b", "c")], "text string, lang string, source string").limit(0)
    assert divergence.divergences(docs).count() == 0
