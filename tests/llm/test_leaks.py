"""Benchmark passages in documents, against a search of every window in every text. All texts are made up."""

import random
import re

import pytest

from velolog.llm import leaks

WORDS = "ba de fi go hu ka le mi Größe ñu pu ra se ti vo wu xa ye zi 7".split()


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return "".join(rnd.choice(WORDS) + rnd.choice([" ", ", ", "\n", " - ", "\x00"]) for _ in range(n))


def plain_words(text):
    """Words with their places, where A-Z count as letters."""
    return [(m.group().translate({c: c + 32 for c in range(65, 91)}), m.start(), m.end()) for m in re.finditer(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or "")]


ITEMS = [(1, prose(1, 30)), (2, prose(2, 12)), (3, "zi ZI zi"), (3, prose(3, 15)), (4, None), (5, " - "), (None, prose(4, 11)), (10, prose(1, 30)), (11, "7")]
TEXTS = [prose(5, 40) + ITEMS[0][1] + prose(6, 20), ITEMS[1][1].upper(), "zi zi, zi zi", None, "", "...", prose(7, 900)]
TEXTS += [prose(8, 9) + ITEMS[0][1][:70] + ITEMS[6][1] + "end", "ñ" * 50 + " " + ITEMS[3][1], "a" * 5000, ITEMS[3][1] + ITEMS[1][1]]


@pytest.mark.parametrize("block_bytes", [leaks.BLOCK_BYTES, 150])
def test_leaks_match_every_window_compared(spark, monkeypatch, block_bytes):
    docs = spark.createDataFrame([(i, t, "kept", 0.5) for i, t in enumerate([*TEXTS, TEXTS[0]])], "doc_id long, text string, leaks string, score double")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = {r["doc_id"]: r for r in leaks.find_leaks(docs, items, block_bytes=block_bytes).collect()}
    assert len(found) == len(TEXTS) + 1 and found[0].asDict() == found[len(TEXTS)].asDict() | {"doc_id": 0}
    for i, text in enumerate(TEXTS):
        words = plain_words(text)
        plain, hit, owners = [w[0] for w in words], set(), set()
        for name, item in ITEMS:
            own = [w[0] for w in plain_words(item)]
            width = min(10, len(own))
            windows = [own[j : j + width] for j in range(len(own) - width + 1)] if own else []
            for at in range(len(plain)):
                if plain[at : at + width] in windows:
                    hit |= set(range(at, at + width))
                    owners.add("" if name is None else str(name))
        assert (found[i]["n_words"], found[i]["leaked_items"], found[i]["text"]) == (len(words), sorted(owners), text)
        got = set()
        for run in found[i]["leaks"]:
            got |= set(range(run["first_word"], run["last_word"] + 1))
            assert (run["start"], run["stop"]) == (words[run["first_word"]][1], words[run["last_word"]][2])
        assert got == hit


def test_windows_across_the_pieces_of_a_long_text(monkeypatch):
    monkeypatch.setattr(leaks, "PIECE", 7)
    matcher = leaks.Matcher((("x", ITEMS[0][1].encode()), ("y", b"7")), 10)
    _, met, names = matcher.search((prose(5, 40) + ITEMS[0][1]).encode().translate(leaks._PLAIN))
    assert max(met)[1] == 69 and names >= {"x"} and leaks.joined([m for m in met if m[1] - m[0] == 9]) == [(40, 69)]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert leaks.leak_report(docs.limit(0), items).count() == 0
    assert [tuple(r)[1:4] for r in leaks.leak_report(docs, items.limit(0)).collect()] == [(2, 0, 0)]
