"""Quality scores, URL verdicts, benchmark leaks, mixing and fingerprints on small tables."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelake.llm import decontamination, word_arrays
from ridelake.llm.decontamination import Item, Strides, TextStrides, find_leaks
from ridelake.llm.fingerprints import fingerprint, likeness, near_duplicates, signature
from ridelake.llm.mixing import MARGINALS, draw_documents
from ridelake.llm.quality import score_documents
from ridelake.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, lang string, source string, score string"


def words(rng, n, size=3000):
    return " ".join(f"{'the ' if rng.random() < .3 else ''}w{rng.randrange(size)}" for _ in range(n))


def test_quality_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    wanted = docs.join(labels, "doc_id", "left_semi")
    rows = (score_documents(wanted, labels).filter("held_out").join(labels, "doc_id")
            .select("score", "predicted", "quality").collect())
    score, guess, quality = np.array(rows, dtype=float).T
    good, bad = score[quality == 1], score[quality == 0]
    assert (good[:, None] > bad).mean() > 0.97
    assert guess[quality == 1].mean() > 0.98 and guess[quality == 0].mean() < 0.25


def test_quality_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "fine text", "en", "s", "x"), (2, None, None, None, None),
                                  (None, "", "en", "s", "x")], DOCS)
    labels = spark.createDataFrame([(1, 1), (None, 0), (1, 1)], "doc_id long, quality int")
    scores = [r.score for r in score_documents(docs, labels).collect()]
    assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)
    assert score_documents(docs.limit(0), labels).count() == 0


def test_url_rules_and_trees(spark):
    rows = [(1, "http://A.Example.com/en/1?x#y"), (2, "https://www.example.com/en/2"), (3, "ftp://x.net/es/"),
            (4, "http://notnet/es/"), (5, "http://example.com?q=/en/"), (6, None), (7, "no scheme"),
            (8, "x://b.org/a://c"), (2, "https://www.example.com/en/2")]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert [tuple(got[i])[1:5] for i in (1, 2, 3)] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/2", "www.example.com/en/", "allow"), ("x.net", "/es/", "net/es/", "block")]
    assert [(got[i].host, got[i].path, got[i].rule) for i in (4, 5, 6, 7, 8)] == [
        ("notnet", "/es/", None), ("example.com", "", None), ("", "", None), ("", "", None),
        ("b.org", "/a://c", None)]
    assert {r.verdict for r in got.values()} <= {"allow", "block"}


def brute_subsequence(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_common_subsequence():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.randrange(6) for _ in range(rng.randint(0, 30))] for _ in "ab")
        assert Item(0, a, set()).common(b) == brute_subsequence(a, b)


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(4)
    items = [words(rng, 40) + ". The answer is " + words(rng, 4) for _ in range(30)]
    texts = [words(rng, 300) for _ in range(300)]
    for i, item in enumerate(items):
        parts = item.split()
        if i % 3 == 1:  # reworded: every ninth word replaced
            parts[::9] = [f"new{i}"] * len(parts[::9])
        texts[i] = f"{words(rng, rng.randint(0, 200))} {' '.join(parts)} {texts[i]}"
    docs = spark.createDataFrame([(i, t, "en", "s", "x") for i, t in enumerate(texts)] + [
        (900, None, None, None, None), (None, "", "", "", ""), (5, texts[5], "en", "s", "x")], DOCS)
    bench = spark.createDataFrame(list(enumerate(items)) + [(77, None)], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id) for r in find_leaks(docs, bench).collect())
    assert got == sorted([(i, i) for i in range(30)] + [(5, 5)])
    assert find_leaks(docs.limit(0), bench).count() == find_leaks(docs, bench.limit(0)).count() == 0


def test_latent_space_is_fitted_on_all_documents(spark, monkeypatch):
    fitted, fit = [], decontamination.latent_space

    def latent_space(docs, weights):
        fitted.extend(r.doc_id for r in docs.select("doc_id").collect())
        return fit(docs.limit(10), weights)

    docs = spark.range(6000).selectExpr("id AS doc_id", "concat('trip ', id) AS text")
    bench = spark.createDataFrame([(1, "none of these")], "item_id long, text string")
    monkeypatch.setattr(decontamination, "latent_space", latent_space)
    find_leaks(docs, bench)
    assert sorted(fitted) == list(range(6000))


def test_word_hashes_do_not_depend_on_blocks(monkeypatch):
    rng = random.Random(8)
    texts = pa.array(["x" * 150, words(rng, 90), None, "", "a b", words(rng, 9), "end"])
    hashes, bounds = word_arrays.word_hashes(texts)
    assert np.diff(bounds).tolist() == [len((t or "").split()) for t in texts.to_pylist()]
    monkeypatch.setattr(word_arrays, "BLOCK_BYTES", 64)
    again, same_bounds = word_arrays.word_hashes(texts)
    assert (again == hashes).all() and (same_bounds == bounds).all()


def test_texts_are_cut_into_words_once_for_the_fit(spark, monkeypatch):
    kept, fit = [], decontamination.latent_space

    def latent_space(docs, weights):
        kept.append(docs.storageLevel.useDisk)
        return fit(docs, weights)

    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    monkeypatch.setattr(decontamination, "latent_space", latent_space)
    find_leaks(docs, docs.withColumnRenamed("doc_id", "item_id"))
    assert kept == [True]


def test_stored_strides_read_back():
    texts = pa.array(["left out", "a b " * 20, None, "", "word", "x " * 12])[1:]
    cut = TextStrides(texts)
    stored = pa.concat_arrays([pa.array([b"1234"]), cut.to_store()])[1:]
    for got in (Strides.stored(cut.to_store()), Strides.stored(stored)):
        assert got.text.tolist() == cut.text.tolist() == [0, 0, 0, 0, 3, 4]
        assert (got.features == cut.features).all()
    assert len(Strides.stored(stored[:0]).text) == 0


def test_rows_are_added_for_every_word():
    rng = np.random.default_rng(2)
    features = np.minimum(rng.geometric(0.02, (500, 12)), 300).astype(np.uint16)
    rows = rng.integers(0, 9, (500, 4)).astype(np.float32)
    total, expected = np.ones((301, 4), np.float32), np.ones((301, 4), np.float32)
    decontamination.add_to_features(total, features, rows)
    np.add.at(expected, features, rows[:, None])
    assert (total == expected).all()


def test_mixture_raises_small_groups(spark):
    rng = random.Random(6)
    rows = [(i, words(rng, 20), rng.choice(["en", "en", "en", "de", None]), "big" if i % 4 else f"s{i % 3}", "x")
            for i in range(1200)] + [(None, None, None, None, None)]
    drawn = draw_documents(spark.createDataFrame(rows, DOCS), kept=0.5, power=0.5).cache()
    assert drawn.count() == len(rows) and drawn.select("document.*").columns == [c.split()[0] for c in DOCS.split(", ")]
    share = {r.source: (r.kept, r.expected) for r in drawn.groupBy("source").agg(
        F.avg("draws").alias("kept"), F.avg("rate").alias("expected")).collect()}
    assert share["big"][0] < share["s0"][0] and abs(share["big"][0] - share["big"][1]) < 0.08
    total = drawn.agg(F.sum(F.col("tokens") * F.col("rate")) / F.sum("tokens")).first()[0]
    assert total == pytest.approx(0.5, abs=0.02)
    assert draw_documents(spark.createDataFrame([], DOCS)).select(*MARGINALS).count() == 0


def fitted(tokens, kept, power):
    """Iterative proportional fitting of a dense table of tokens, by NumPy."""
    weight = tokens * kept
    axes = range(tokens.ndim)
    targets = [tokens.sum(tuple(b for b in axes if b != a), keepdims=True) ** power for a in axes]
    for _ in range(200):
        for a, target in zip(axes, targets):
            held = weight.sum(tuple(b for b in axes if b != a), keepdims=True)
            weight = weight * target / target.sum() * tokens.sum() * kept / held
    return weight


def test_mixture_meets_targets_and_equals_plain_fit(spark):
    """One group is so scarce that its target takes more tokens than it has."""
    rng = random.Random(9)
    values = {"source": ["web", "book", "scarce"], "lang": ["en", "de"], "topic": ["prose", "table"]}
    rows = []
    for i in range(4000):
        source = rng.choices(values["source"], [80, 19, 1])[0]
        text = " | ".join(words(rng, 8).split("the ")) if rng.random() < 0.2 else words(rng, 15)
        rows.append((i, text, rng.choices(values["lang"], [9, 1])[0], source, "x"))
    drawn = draw_documents(spark.createDataFrame(rows, DOCS), kept=0.8, power=0.6).toPandas()
    tokens, wanted = np.zeros((3, 2, 2)), np.zeros((3, 2, 2))
    place = lambda r: tuple(values[m].index(getattr(r, m)) for m in MARGINALS)
    for row in drawn.itertuples():
        tokens[place(row)] += row.tokens
        wanted[place(row)] += row.tokens * row.rate
    assert wanted / wanted.sum() == pytest.approx(fitted(tokens, 0.8, 0.6) / wanted.sum(), abs=0.004)
    assert drawn.draws.max() > 1
    taken = drawn.assign(taken=drawn.tokens * drawn.draws)
    for name in MARGINALS:
        power = taken.groupby(name).tokens.sum() ** 0.6
        shares = taken.groupby(name).taken.sum() / taken.taken.sum()
        assert (shares - power / power.sum()).abs().max() < 0.03


def test_topic_of_long_unbroken_text(spark):
    """A run of two million digits takes no longer than any other text of its length."""
    rows = [(1, "7" * 2_000_000, "en", "s", "x"), (2, "write to a.b-c@example.org", "en", "s", "x"),
            (3, "a@b c", "en", "s", "x"), (4, "@" * 300_000 + "a@" * 300_000, "en", "s", "x")]
    topics = {r.doc_id: r.topic for r in draw_documents(spark.createDataFrame(rows, DOCS)).select(
        "document.doc_id", "topic").collect()}
    assert topics == {1: "prose", 2: "contact", 3: "prose", 4: "prose"}


def test_fingerprints(spark):
    rng = random.Random(8)
    base = [words(rng, 200) for _ in range(6)]
    rows = [(i, t) for i, t in enumerate(base)] + [(10, base[0]), (11, base[1] + " and more words here"),
                                                   (12, ""), (13, None), (14, "single"), (None, base[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    signed = docs.select("doc_id", signature(F.col("text")).alias("s"))
    prints = {r.doc_id: r.f for r in signed.select("doc_id", fingerprint(F.col("s")).alias("f")).collect()}
    assert prints[0] == prints[10] != prints[1] and prints[12] == prints[13] == "" != prints[14]
    sets = {r.doc_id: set(r.s) for r in signed.collect()}
    pairs = signed.alias("a").join(signed.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id"))
    for a, b, near in pairs.select("a.doc_id", "b.doc_id", likeness(F.col("a.s"), F.col("b.s"))).collect():
        both = sets[a] | sets[b]
        assert near == pytest.approx(len(sets[a] & sets[b]) / len(both) if both else 1.0)
    classes = {r.doc_id: r.class_id for r in near_duplicates(docs).collect()}
    assert classes == {**{i: i for i in range(6)}, 10: 0, 11: 1, 14: 14}
