"""Ranked lexical search: the documents that score highest for each query text.

A document's score is a sum over the query's terms, so every term has an impact
list: its documents, highest part of the score first.  Lists are searched by the
Best Position Algorithm.  Each document met in one list is looked up in all
others, and its positions there count as seen too.  What a document not yet seen
can still score is bounded by the first unseen position of each list, which lies
further down than the last one read; once the k-th best score is above that bound
the search ends.

Each task builds the lists of its own documents and keeps its best results, which
are then merged; texts are never shuffled.  Counts over all documents come first.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridelake.llm.word_arrays import cut_batches, word_hashes
from ridelake.session import run_dir
from ridelake.sources.tables import table_path

# Terms are runs of letters, digits and characters beyond ASCII.
IS_BREAK = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
# Queries searched in one pass over the documents.
QUERY_BLOCK = 5000
# Postings in the lists of one search; it takes about 50 bytes for each.
LIST_POSTINGS = 1_000_000
# Positions read first from each list; every further read takes twice as many.
FIRST_READ = 16
# Keys under which the counts of all documents and all terms stand among those of terms.
DOCUMENTS, TERMS = -1, -2


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(texts, IS_BREAK)


def postings(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where the terms of a sorted vocabulary occur: document, term and occurrences of each
    posting in order of documents, and the length of every document in terms."""
    hashes, bounds = term_hashes(texts)
    lengths = np.diff(bounds)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    pairs = np.repeat(np.arange(len(texts)), lengths)[known] * len(vocabulary) + at[known]
    pairs, occurrences = np.unique(pairs, return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), occurrences, lengths


def count_terms(docs: DataFrame, vocabulary: np.ndarray) -> dict[int, int]:
    """Documents that hold each term of the vocabulary (by its place there), documents with
    any term at all, and the number of their terms."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = np.zeros(len(vocabulary), dtype=np.int64)
        documents = terms = 0
        for batch in cut_batches(batches):
            _, term, _, lengths = postings(batch.column(0), vocabulary)
            holders += np.bincount(term, minlength=len(holders))
            documents += int((lengths > 0).sum())
            terms += int(lengths.sum())
        found = np.flatnonzero(holders)
        yield pa.record_batch({"term": np.r_[found, DOCUMENTS, TERMS].astype(np.int64),
                               "n": np.r_[holders[found], documents, terms].astype(np.int64)})

    counts = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    return dict(map(tuple, counts.collect()))


class ImpactLists:
    """Impact lists of a set of documents, with direct access by document.

    ``impact`` holds the lists of all terms one after the other, each from its
    highest impact to its lowest, and ``doc`` the documents at these positions.
    """

    def __init__(self, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        order = np.lexsort((-impact, term))
        self.doc, self.impact = doc[order], impact[order]
        self.starts = np.searchsorted(term[order], np.arange(n_terms + 1))
        # Postings came in order of documents: where each of them now stands, and its term.
        self.position = np.empty(len(order), dtype=np.int64)
        self.position[order] = np.arange(len(order))
        self.term = term
        self.doc_starts = np.searchsorted(doc, np.arange(n_docs + 1))

    def look_up(self, docs: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of documents for the query, and their positions in its lists."""
        sizes = self.doc_starts[docs + 1] - self.doc_starts[docs]
        owner = np.repeat(np.arange(len(docs)), sizes)
        held = np.arange(len(owner)) + np.repeat(self.doc_starts[docs] - (np.cumsum(sizes) - sizes), sizes)
        asked = repeats[self.term[held]] > 0
        held, owner = held[asked], owner[asked]
        position = self.position[held]
        parts = repeats[self.term[held]] * self.impact[position]
        # Every document holds a term of the query, so no run of its parts is empty.
        return np.add.reduceat(parts, np.searchsorted(owner, np.arange(len(docs)))), position

    def search(self, terms: np.ndarray, repeats: np.ndarray, k: int,
               least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that hold the k best of at least ``least``, and maybe some more.

        ``terms`` are the query's distinct terms, ``repeats`` the occurrences
        of every term in it.
        """
        ends = self.starts[terms + 1]
        terms, ends = terms[ends > self.starts[terms]], ends[ends > self.starts[terms]]
        best = self.starts[terms]  # first unseen position of each list
        read = best.copy()
        weight = repeats[terms]
        seen = np.zeros(len(self.doc), dtype=bool)
        met = np.zeros(len(self.doc_starts), dtype=bool)
        found, scores, step = [np.zeros(0, np.int64)], np.zeros(0, np.int64), FIRST_READ
        while len(terms):
            unseen = best < ends
            bound = int((weight * np.where(unseen, self.impact[np.minimum(best, len(seen) - 1)], 0)).sum())
            if not unseen.any() or bound < least:
                break
            stops = np.minimum(read + step, ends)
            docs = np.unique(np.concatenate([self.doc[a:b] for a, b in zip(read.tolist(), stops.tolist())]))
            docs = docs[~met[docs]]
            if len(docs):
                met[docs] = True
                more, positions = self.look_up(docs, repeats)
                seen[positions] = True
                found.append(docs)
                scores = np.r_[scores, more]
                if len(scores) >= k:
                    least = max(least, int(np.partition(scores, -k)[-k]))
            read, step = stops, 2 * step
            for i, (a, b) in enumerate(zip(best.tolist(), ends.tolist())):
                # The positions read are seen, so the first unseen one is not before them.
                a = max(a, int(read[i]))
                while a < b:
                    ahead = seen[a:min(a + 64, b)]
                    if not ahead.all():
                        a += int(ahead.argmin())
                        break
                    a += len(ahead)
                best[i] = a
        docs = np.concatenate(found)
        return docs[scores >= least], scores[scores >= least]


def search_documents(docs: DataFrame, queries: list[tuple[int, np.ndarray]], k: int) -> DataFrame:
    """The k best documents of each part of ``docs`` for every query (id, term hashes):
    item_id, doc_id, score."""
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *(terms for _, terms in queries)]))
    counts = count_terms(docs, vocabulary)
    n_docs, n_terms = counts.get(DOCUMENTS, 0), max(counts.get(TERMS, 0), 1)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * counts.get(t, 0) + 1)))
                        for t in range(len(vocabulary))], dtype=np.int64)
    asked = [(item, Counter(np.searchsorted(vocabulary, terms).tolist())) for item, terms in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item, _ in asked}
        held: list[tuple[np.ndarray, ...]] = []

        def search_held() -> None:
            sizes = np.cumsum([0] + [len(ids) for ids, *_ in held])
            ids = np.concatenate([part[0] for part in held])
            lists = ImpactLists(np.concatenate([part[1] + size for part, size in zip(held, sizes)]),
                                *(np.concatenate([part[i] for part in held]) for i in (2, 3)),
                                len(ids), len(vocabulary))
            held.clear()
            repeats = np.zeros(len(vocabulary), dtype=np.int64)
            for item, terms in asked:
                at = np.array(sorted(terms), dtype=np.int64)
                repeats[at] = [terms[t] for t in at.tolist()]
                old_ids, old_scores = best[item]
                found, scores = lists.search(at, repeats, k, int(old_scores[-1]) if len(old_ids) == k else 1)
                repeats[at] = 0
                all_ids, all_scores = np.r_[old_ids, ids[found]], np.r_[old_scores, scores]
                first = np.lexsort((all_ids, -all_scores))[:k]
                best[item] = all_ids[first], all_scores[first]

        for batch in cut_batches(batches):
            doc, term, occurrences, lengths = postings(batch.column(1), vocabulary)
            length_part = 75 + 25 * lengths[doc] * n_docs // n_terms
            impact = weights[term] * (10**9 * occurrences // (1000 * occurrences + 12 * length_part))
            held.append((batch.column(0).to_numpy(), doc, term, impact))
            if sum(len(part[1]) for part in held) >= LIST_POSTINGS:
                search_held()
        if held:
            search_held()
        for item, (ids, scores) in best.items():
            yield pa.record_batch({"item_id": np.full(len(ids), item), "doc_id": ids, "score": scores})

    return (docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(search, "item_id long, doc_id long, score long"))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-scoring of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores rank by
    doc_id.  Terms are compared with A-Z in lower case, as 64-bit hashes.  A
    term scores more the rarer it is, the more often it occurs and the shorter
    the document is, in whole numbers, so results never depend on the order of
    sums.  Documents that share no term with an item are not ranked, so an item
    without terms, or with a null text, has no rows.  Rows without doc_id only
    count in the statistics; rows that repeat one are ranked each.  Items
    without item_id are left out, and of several texts with one item_id the
    first in order counts.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "lexical-search")
    rows = (items.filter("item_id IS NOT NULL AND text IS NOT NULL")
            .groupBy(F.col("item_id").cast("long")).agg(F.min("text")).toLocalIterator())
    schema = "item_id long, doc_id long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/block=-1")
    for number, block in enumerate(batched(rows, QUERY_BLOCK)):
        hashes, bounds = term_hashes(pa.array([text for _, text in block]))
        queries = [(item, hashes[a:b]) for (item, _), a, b in zip(block, bounds[:-1], bounds[1:])]
        search_documents(docs, queries, k).write.parquet(f"{folder}/block={number}")
    found = spark.read.schema(schema).parquet(folder).select("item_id", "doc_id", "score")
    # Results of many tasks are merged in two steps, so that no item waits for one long list.
    order = [F.desc("score"), F.asc("doc_id")]
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    part = Window.partitionBy("item_id", "salt").orderBy(*order)
    first = found.withColumn("salt", salt).withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= k)
    whole = Window.partitionBy("item_id").orderBy(*order)
    return (first.withColumn("rank", F.row_number().over(whole)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, base: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return best_documents(spark.read.parquet(table_path(base, "documents")),
                          spark.read.parquet(table_path(base, "benchmark")))


BENCHMARK_DOCUMENTS_SQL = r"""
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark),
lengths AS (SELECT doc_id, count(*) AS n FROM terms GROUP BY doc_id),
totals AS (SELECT count(*)::BIGINT AS docs, sum(n)::BIGINT AS total FROM lengths),
occurrences AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY doc_id, term),
weights AS (
  SELECT term, floor(1000 * ln((2 * any_value(docs) + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM occurrences, totals GROUP BY term),
parts AS (
  SELECT doc_id, term, w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // total))) AS part
  FROM occurrences JOIN lengths USING (doc_id) JOIN weights USING (term), totals),
scores AS (
  SELECT item_id, doc_id, sum(part)::BIGINT AS score
  FROM asked JOIN parts USING (term) GROUP BY item_id, doc_id HAVING sum(part) > 0),
ranked AS (
  SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank, doc_id, score
  FROM scores)
SELECT item_id, rank::INTEGER AS rank, doc_id, score FROM ranked WHERE rank <= 20
"""
