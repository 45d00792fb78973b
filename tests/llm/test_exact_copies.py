"""Exact deduplication against a plain grouping of small made-up tables."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ridelake.llm.exact_copies import DOCUMENT_COPIES_SQL, document_copies, exact_copies
from tests.conftest import assert_matches_sql

SCHEMA = "doc_id long, text string, content string, digest string"


def grouped(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((doc_id, text or ""))
    found = []
    for content, members in groups.items():
        best, longest = min(members, key=lambda m: (-len(m[1]), m[0] is None, m[0]))
        found += [(doc_id, best, len(members), doc_id == best and len(text) == len(longest),
                   hashlib.sha256(content.encode()).hexdigest()) for doc_id, text in members]
    return sorted(found, key=str)


# Texts made up for the test: other white space, case, accents, empty and long ones, repeated ids.
ROWS = ([(i, "one text that a third of all rows hold" + " " * (i % 3)) for i in range(40)]
        + [(100, None), (101, ""), (102, " \n\t\x0b\x0c\r"), (103, "a b"), (104, "ab"), (105, "a b"),
           (106, "A b"), (107, "é"), (108, "é"), (109, "word " * 50_000), (110, "word" * 50_000),
           (104, "ab"), (104, "a  b"), (None, "ab"), (None, "only here")])


@pytest.mark.parametrize("digest", [None, lambda text: F.substring(text, 1, 1), lambda text: F.lit("same")])
def test_equals_plain_grouping_also_when_digests_clash(spark, digest):
    docs = spark.createDataFrame([(*row, "x", "y") for row in ROWS], SCHEMA).repartition(5)
    found = exact_copies(docs, digest) if digest else exact_copies(docs)
    assert sorted(map(tuple, found.collect()), key=str) == grouped(ROWS)


def test_frequent_and_rare_groups_together(spark, monkeypatch):
    monkeypatch.setattr("ridelake.llm.exact_copies.FREQUENT", 3)
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    assert sorted(map(tuple, exact_copies(docs).collect()), key=str) == grouped(ROWS)


def test_empty_table(spark):
    assert exact_copies(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_sql(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_matches_sql(document_copies(spark, base), DOCUMENT_COPIES_SQL, base)
