"""Shingle join against all pairs of small tables."""

import random
import re
from itertools import combinations

import pytest

from ridelake.llm import ngram_join
from ridelake.llm.ngram_join import document_components


def brute_force(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        w = tuple(re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()))
        grams = {w[i:i + words] for i in range(len(w) - words + 1)} or ({w} if w else set())
        sets.setdefault(doc_id, []).append(frozenset(grams))
    root = {d: d for d in sets if d is not None}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, b in combinations(sorted(root), 2):
        if any(x and y and 100 * len(x & y) >= percent * len(x | y) for x in sets[a] for y in sets[b]):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return sorted(((d, len(s), None if d is None else find(d)) for d, own in sets.items() for s in own),
                  key=str)


def made_up_documents(seed):
    """Texts around a few originals with words changed, so that many pairs lie near the threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    rows = []
    for _ in range(12):
        original = rng.choices(vocabulary, k=rng.choice([1, 3, 6, 20, 60, 150]))
        for _ in range(rng.choice([1, 4, 15])):
            copy = list(original)
            for _ in range(rng.randint(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    rng.shuffle(rows)
    rows = list(enumerate(rows + ["", None, " \n", "W1  w2", "w1 w2", rows[0]]))
    return rows + [(3, rows[5][1]), (3, rows[5][1]), (None, rows[0][1])]


@pytest.mark.parametrize("words,percent,paired,size",
                         [(4, 85, 40, 1500), (5, 80, 3, 1500), (4, 85, 2, 6), (2, 60, 3, 4)])
def test_components_match_all_pairs(spark, monkeypatch, words, percent, paired, size):
    monkeypatch.setattr(ngram_join, "LONGEST_PAIRED_LIST", paired)
    monkeypatch.setattr(ngram_join, "SEARCH_SIZE", size)
    rows = made_up_documents(words * percent + size)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows],
                                 "doc_id long, text string, shingles string, cluster int").repartition(3)
    got = sorted(map(tuple, document_components(docs, words, percent).collect()), key=str)
    assert got == brute_force(rows, words, percent)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert document_components(docs).count() == 0
