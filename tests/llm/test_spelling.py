"""Spelling variants against a comparison of every two words. All words are made up."""

import random
from collections import Counter

from velolog.llm import spelling


def apart_by_one(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: Counter, ratio: int) -> set:
    form = {}
    near = {w: [o for o in counts if apart_by_one(w, o)] for w in counts}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[word] = best if best and counts[best] >= ratio * counts[word] else None
    out = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out.add((word, form[word], root, counts[word], len(near[word]), counts[form[word]] if form[word] else None))
    return out


def test_variants_match_every_pair_compared(spark):
    rnd = random.Random(9)
    words = []
    for _ in range(60):
        word = "".join(rnd.choices("aabcñé", k=rnd.randrange(5, 9)))
        for n in (rnd.choice([2, 30, 400]), rnd.choice([2, 3]), 1):
            words += [word] * n
            at = rnd.randrange(len(word))
            word = word[:at] + rnd.choice(["", rnd.choice("abñ"), word[at] * 2]) + word[at + 1 :]
    words += ["aaaaaaa"] * 300 + ["aaaaaaaa"] * 20 + ["aaaaaaaaa"] * 2 + ["Aaaaaaa", "aaaaaab"] * 2
    rnd.shuffle(words)
    texts = [" ".join(words[i : i + 97]) + "\n7" for i in range(0, len(words), 97)] + [None, "", "..."]
    docs = spark.createDataFrame([(t, "x", 3) for t in [*texts, texts[0]]], "text string, word string, n int")
    counts = Counter(w.lower() for w in words + words[:97] if len(w) >= 7)
    found = [tuple(r) for r in spelling.spelling_variants(docs).collect()]
    want = expected(Counter({w: n for w, n in counts.items() if n >= 2}), 10)
    assert len(found) == len(want) and set(found) == want
    assert any(w[2] != w[1] and w[1] for w in want)  # a way over two forms


def test_empty_tables(spark):
    assert spelling.spelling_variants(spark.createDataFrame([("a",)], "text string").limit(0)).count() == 0
