"""The corpus operators against plain versions of what they compute, on small made-up texts."""

import hashlib
import itertools
import os
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from velolog.llm import bpe, html_text, language, licences, mixing, near_duplicates, neighbours, quality, repeats, sharding

WORDS = "ba de fi go hu ka le mi no pu ra se ti vo wu xa ye zi".split()


def prose(seed: int, n: int) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Documents with copies, near copies, a shared passage, and odd rows."""
    base, passage = prose(1, 200), prose(2, 120)
    near = base.split()
    near[50] = "changed"
    rows = [base, base, " ".join(near), prose(3, 80) + " " + passage + " " + prose(4, 90), prose(5, 60) + " " + passage]
    rows += [None, "", "  \n\t ", "one two", "One  TWO", "a" * 3000, prose(6, 5000), "Größe für über ñandú " * 40, "\U0001f600 \x00 |#"]
    rows += ["\n".join(["same line of some words here"] * 6), prose(7, 30)]
    out = [(i, t, "en" if i % 2 else "de", None if i == 3 else f"s{i % 3}", len(t or "")) for i, t in enumerate(rows)]
    return [*out, out[0], (None, prose(8, 40), None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The extra columns have names that the operators use themselves.
    rows = [(*t, 1.5, "x") for t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, score double, marks string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_empty_tables(empty):
    jobs = [
        mixing.mixture_report,
        mixing.mix_documents,
        repeats.repeat_report,
        repeats.remove_repeats,
        sharding.shard_documents,
        licences.scan,
        near_duplicates.near_duplicates,
        near_duplicates.keep_one,
        language.predict_languages,
        quality.judge,
        bpe.encode_documents,
    ]
    assert [job(empty).count() for job in jobs] == [0] * len(jobs)


def test_repeats_match_every_window_compared(docs, texts):
    length, data = 400, [(t[1] or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    want = []
    for (name, *_), d in zip(texts, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = True
        rest = bytes(b for b, g in zip(d, gone) if not g)
        want.append((name, len(d), int(gone.sum()), hashlib.sha256(rest).hexdigest()))
    found = [(r["doc_id"], r["n_bytes"], r["n_removed"], r["kept_sha256"]) for r in repeats.repeat_report(docs).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_repeated_passages_of_short_words_go(spark):
    shared, few, unspaced = " ".join(prose(20, 55).split()), prose(21, 30), "".join(prose(22, 200).split())
    short = " ".join(w[:2] for w in prose(23, 51).split())  # 152 bytes
    rows = [f"{prose(30, 40)} {shared} end", f"{prose(31, 20)}\n{shared.replace(' ', chr(10), 9)} {few} stop", f"{few} {prose(32, 9)}"]
    rows += [f"so {short}", f"{short} no", f"x{unspaced}", f"yz{unspaced}z", None, " \n"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in repeats.remove_repeats(docs).collect()}
    want = [f"{prose(30, 40)} end", f"{prose(31, 20)}\n{few} stop", rows[2], "so ", "no", "x", "yzz", "", " \n"]
    assert found == dict(enumerate(want))


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for name, text, *_ in texts:
        words = (text or "").lower().split()
        sets[name] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {name: name for name in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a is not None and b is not None and sets[a] and sets[b]:
                    if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                        root[a] = root[b] = min(root[a], root[b])
    for r in near_duplicates.near_duplicates(docs).collect():
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), root[r["doc_id"]])
    kept = Counter(r["doc_id"] for r in near_duplicates.keep_one(docs).collect())
    assert kept == Counter({name for name in root if root[name] == name})


def test_known_words_take_little_memory():
    made_up = ["".join(letters) for letters in itertools.product("abcdefghijklmnopqrstuvwxyz", repeat=3)]
    coder = bpe.Coder(bpe.Vocabulary(bpe.vocabulary_text()))
    tracemalloc.start()
    for word in made_up:
        coder.code(word + "xq")
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 150 * len(made_up)


def test_tokens_match_the_library(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    coder = bpe.Coder(bpe.Vocabulary(bpe.vocabulary_text()))
    rnd = random.Random(3)
    pool = "aAbBİßΣςé́\t\n 'stremd0½_<|>#中가\U0001f600"
    strange = ["".join(rnd.choice(pool) for _ in range(30)) for _ in range(500)] + ["x <|endoftext|> y", "ΑΣ"]
    for text in [t[1] for t in texts] + strange:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert coder.code(text) == (len(ids), " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))
    assert bpe.encode_documents(docs).count() == len(texts)


def test_long_words_match_the_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    vocabulary = bpe.Vocabulary(bpe.vocabulary_text())
    rnd = random.Random(4)
    for word in ["a" * 50_001, "banana" * 5_000, "ha" * 999 + "t", "".join(rnd.choices("aeinrst", k=20_000)), prose(5, 3_000).replace(" ", "")]:
        assert vocabulary.encode_word(word) == library.encode(word, add_special_tokens=False).ids
    assert len(vocabulary.encode_word("a" * 1_000_000)) < 1_000_000  # in seconds


def test_shards_are_even_and_keep_equal_texts_together(docs, texts):
    rows = sharding.shard_documents(docs, shards=3).collect()
    assert len(rows) == len(texts)
    assert len({r["shard"] for r in rows if r["doc_id"] in (0, 1)}) == 1
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert sharding.longest_first([("a", 5), ("b", 4), ("c", 3), ("d", 3)], 2) == [("a", 0), ("b", 1), ("c", 1), ("d", 0)]


def test_overlapping_sources_reach_their_targets():
    groups = [(("a",), 100), (("a", "b"), 100), (("b",), 10)]
    assert mixing.route(groups, {"a": 100, "b": 110}, 2) == [100, 100, 10]  # no repetition is needed
    assert sum(mixing.route(groups, {"a": 150, "b": 200}, 2)) == 350
    targets = mixing.fair_targets({"x": 10, "y": 100, None: 100}, 1.5, (5, 2, 1), 2)
    assert targets["x"] == 20 and abs(sum(targets.values()) - 315) < 1e-6


def test_mixture_takes_near_the_target(spark):
    rows = [(i, "w " * (i % 7 + 1), f"s{i % 4}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mixture_report(docs).toPandas()
    for _, part in found.groupby("source"):
        assert abs(part["taken"].sum() - part["target"].iloc[0]) <= 7
    assert (found["taken"] <= 2 * found["size"]).all()
    assert mixing.mix_documents(docs).count() == found["copies"].sum()


def test_licences_are_found_in_place(spark):
    grant = licences.NOTICES[1][2]
    rows = [(1, f"Start. {grant.title()}."), (2, "See the MIT License, the mit-license"), (3, "redistribution of binary forms"), (4, None)]
    found = {r["doc_id"]: r for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i]["labels"] for i in (1, 2, 3, 4)] == ["bsd", "mit", "", ""]
    assert (found[2]["n_base"], found[2]["first_word"], found[2]["last_word"], found[2]["n_words"]) == (2, 2, 5, 7)
    assert found[4]["n_words"] == 0 and found[4]["first_word"] is None


def test_licences_are_placed_across_any_line_end(spark):
    ends = ["\x85", "\u2028", "\u2029"]
    rows = [(i, f"one {end} MIT License {end} two Apache License {end}") for i, end in enumerate(ends)]
    found = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["n_base"], r["first_word"], r["last_word"]) for r in found] == [(2, 2, 6)] * len(ends)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 16))
    vectors[7] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16)]
    found = neighbours.nearest_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert found["query_id"].nunique() == 30 and (found.groupby("query_id").size() == 20).all()
    hits = 0
    for query, part in found.groupby("query_id"):
        scores = (vectors * vectors[query]).sum(axis=1)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -scores))[:20]) & set(part["vec_id"]))
    assert hits >= 0.9 * len(found)


def test_all_cells_and_small_parts_give_the_exact_neighbours(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-2, 3, size=(300, 8)).astype(float)  # many ties
    vectors[100:200] = vectors[100]  # one cell fills several parts
    vectors[:, 0] = 1
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.search(rows, F.col("vec_id") % 5 == 0, top=7, share=1.0, centroids=4, block=30)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    want = {}
    for query in range(0, 300, 5):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:7]
        want |= {(query, rank): (i, scores[i]) for rank, i in enumerate(order, 1)}
    assert got == want


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><a href=/>Home</a></header>
<div class="sidebar"><p>Aside text</p></div><%s><h1>Head &amp; line</h1><p>%s</p><p>Short.</p><script>x</script>
<div class="comments"><p>A reader says</p></div></%s><form><p>Sign up</p></form><footer>Foot</footer>"""


@pytest.mark.parametrize("tag", ['<div>', '<div class="ad">', "<p><button><div>", "<article>", "<ul><li>", "<b>"])
def test_deeply_nested_pages_take_seconds(tag):
    start = time.monotonic()
    text = html_text.main_text(f"{tag}word " * 50_000)
    assert time.monotonic() - start < 20
    assert set(text.split()) <= {"word"}


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_main_text_leaves_the_rest_out(tag):
    body = prose(9, 60)
    assert html_text.main_text(PAGE % (tag, body, tag)) == f"Head & line {body} Short."
    assert html_text.main_text(None) == html_text.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<div class="site-content has-sidebar"><p>%s</p></div>', "%s"),
        ('<div class="no-sidebar"><article><p>%s</p></article><div class="sidebar">Buy</div></div>', "%s"),
        ('<div class="sidebar-layout"><main><p>%s</p></main></div><div class="sidebar"><p>Buy</p></div>', "%s"),
        ('<div id="widget-area"><div class="sidebar">Buy</div><p>%s</p></div>', "%s"),
        ('<article><div class="entry-header"><h1>Top</h1></div><p>%s</p></article>', "Top %s"),
        ('<article><div class="header"><h1>Top</h1></div><div class="social-text"><p>%s</p></div></article>', "Top %s"),
        ('<div class="header">Site</div><div class="post-header"><h1>Top</h1></div><p>%s</p>', "Top %s"),
        ('<div class="ad"><p>' + prose(12, 300) + "</p></div><article><p>%s</p></article>", "%s"),
        ("<ul>" + "<li><a href=/>Another page</a>" * 60 + '</ul><article><h1>Top</h1><div class="social-text"><p>%s</p></div></article>', "Top %s"),
        ('<article><p>%s</p></article><div class="related"><article><p>Other</p></article></div>', "%s"),
        ('<article><p>%s</p><div class="comments"><p>' + prose(11, 300) + "</p></div></article>", "%s"),
    ],
)
def test_main_text_in_elements_with_misleading_names(html, text):
    body = prose(10, 60)
    assert html_text.main_text(f"<body>{html % body}</body>") == text % body


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<html><head><title>T</title><body><p>%s</p></body></html>", "%s"),
        ("<head><title>T</title><h1>Top</h1><p>%s", "Top %s"),
        ("<title>T</title><head><meta charset=utf-8>%s", "%s"),
        ('<body><div><p class="notice">Mind this<p>%s<p>Last</div>', "%s Last"),
        ('<body><ul><li class="ad">Buy<li>%s</ul>', "%s"),
        ('<body><dl><dt class="ad">Buy<dd>%s</dl>', "%s"),
        ('<body><table><tr class="ad"><td>Buy<tr><td>%s<td class="ad">Buy</table><p>Last', "%s Last"),
        ('<body><ul><li>One<ul><li class="ad">Buy</ul>%s</ul>', "One %s"),
    ],
)
def test_main_text_where_end_tags_are_left_out(html, text):
    body = prose(10, 60)
    assert html_text.main_text(html % body) == text % body


def test_quality_counts():
    eight = " ".join(WORDS[:8])
    assert quality.measure(f"{eight}\n{eight}\nx # é") == (19, 35, 1, 1, 16, 3)
    assert quality.measure(None) == (0, 0, 0, 0, 0, 0)


def test_languages_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.predict_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out")
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count()


def test_near_duplicates_move_only_texts_that_may_be_needed(spark):
    texts = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("made up").alias("text"))
    texts = texts.union(spark.createDataFrame([(None, "made up")], "doc_id long, text string"))
    wanted = texts.filter("doc_id IS NULL OR doc_id % 40 = 7").select(F.col("doc_id").alias("id"))
    found = near_duplicates.likely(texts, wanted)
    assert found.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").count() == 501
    assert found.count() < 20_000 / 8
    # What is moved between sets that meet: at most four bits for each shingle.
    own = near_duplicates.shingles(" ".join(map(str, range(1004))))
    assert len(own) == 1000
    assert 64 * len(near_duplicates.sketch(own)) <= 4 * len(own)


def test_one_of_each_group_is_kept_without_moving_other_texts(spark):
    # Made-up texts. Rows that moved would come back in another order.
    docs = spark.range(0, 60, 1, 4).select((F.col("id") * 7 % 60).alias("doc_id"), F.format_string("one%d two%d", "id", "id").alias("text"))
    assert [r["doc_id"] for r in near_duplicates.keep_one(docs).collect()] == [i * 7 % 60 for i in range(60)]


def test_few_pairs_of_a_large_group_are_compared(spark, monkeypatch):
    # Made-up near copies: each changes some words of one text, so that about half of all pairs are linked.
    rnd, base = random.Random(9), prose(9, 150).split()
    rows = []
    for i in range(400):
        words = list(base)
        for at in rnd.sample(range(150), 3):
            words[at] = f"changed{i}"
        rows.append((i, " ".join(words)))
    compared, verified = [], near_duplicates.verified

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "verified", counted)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = [set(near_duplicates.shingles(text).tolist()) for _, text in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(root))
    assert sum(compared) < 12 * len(rows)
