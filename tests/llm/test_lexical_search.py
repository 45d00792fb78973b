"""Lexical search against scores worked out for every pair of query and document."""

import math
import random
import re
from collections import Counter

import pytest

from ridelake.llm import lexical_search
from ridelake.llm.lexical_search import BENCHMARK_DOCUMENTS_SQL, benchmark_documents, best_documents
from tests.conftest import assert_matches_sql

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def all_scores(docs, items, k):
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    n_terms = sum(c.total() for _, c in counts)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, count in counts:
            score = 0
            for term in terms_of(text):
                if count[term]:
                    holders = sum(term in c for _, c in counts)
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
                    length_part = 75 + 25 * count.total() * n_docs // n_terms
                    score += weight * (10**9 * count[term] // (1000 * count[term] + 12 * length_part))
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def made_up_texts(seed):
    """Random words, some far more frequent than others, with repeated and odd texts."""
    rng = random.Random(seed)
    word = lambda: f"w{int(rng.paretovariate(0.7)) % 200}"
    docs = [" ".join(word() for _ in range(rng.choice([1, 5, 30, 200]))) for _ in range(150)]
    docs += docs[:20] + ["", None, "!?", "Ä ä É é", "W1,w2;W3-w3", "w1 " * 30_000]
    items = [" ".join(word() for _ in range(rng.choice([1, 4, 40]))) for _ in range(12)]
    return (list(enumerate(docs)) + [(None, docs[0])],
            list(enumerate(items + ["ä", "", None, "never seen", "w1 w1 w2 w1"])))


@pytest.mark.parametrize("seed, k, block", [(1, 5, 5000), (2, 20, 3), (3, 1, 5000)])
def test_equals_scores_of_all_pairs(spark, monkeypatch, seed, k, block):
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK", block)
    docs, items = made_up_texts(seed)
    found = best_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                           spark.createDataFrame(items, "item_id long, text string"), k)
    assert sorted(map(tuple, found.collect())) == all_scores(docs, items, k)


def test_search_stops_before_the_end_of_its_lists():
    """One document far ahead of the others is found without meeting them all."""
    import numpy as np

    n = 20_000
    doc, term = np.repeat(np.arange(n), 2), np.tile([0, 1], n)
    impact = np.where(doc == 7, 1000, 1 + doc % 5)
    lists = lexical_search.ImpactLists(doc, term, impact, n, 2)
    looked_up = []
    inner = lists.look_up
    lists.look_up = lambda docs, repeats: looked_up.extend(docs.tolist()) or inner(docs, repeats)
    docs, scores = lists.search(np.array([0, 1]), np.array([1, 1]), 1, 1)
    assert docs.tolist() == [7] and scores.tolist() == [2000] and len(looked_up) < 100


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).collect() == []
    assert best_documents(docs, items.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_benchmark_items_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_matches_sql(benchmark_documents(spark, base), BENCHMARK_DOCUMENTS_SQL, base)
