"""Similarity join of documents on word shingles, by T-occurrence search.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold, so they must share at least T shingles.  The join finds
every link between different sets and returns the connected components:

1. Documents with equal sets are joined through one representative.
2. Each representative posts its rarest shingles, just enough of them that two
   linked documents must share several.  Posting lists of moderate length
   give candidate pairs, counted over the lists; a very long list ties its
   members to its first one instead, so no large group is paired up.
3. The components of these candidates travel together, once per document, and
   every one is searched exactly: the short inverted lists of a document are
   merged through a heap, its long lists are only probed for what that found
   (DivideSkip), and the overlap decides.

The rarity of shingles is counted over all documents in a fixed number of
buckets.  It orders the shingles and no more: any order gives the same links.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.bucket_counts import bucket_of, count_buckets
from ridelake.llm.word_arrays import cut_batches, mix, shingle_sets
from ridelake.operators.graph import connected_components
from ridelake.session import checkpointed, run_dir
from ridelake.sources.tables import table_path

RARITY_BITS = 22
FLAG_BITS = 22
# Shingles that linked documents share at least among those they post.
SHARED_POSTINGS = 4
# Longer posting lists tie their members together instead of pairing them.
LONGEST_PAIRED_LIST = 40
# Documents searched together in one task; larger components are split.
SEARCH_SIZE = 2500

SETS_SCHEMA = "doc_id long, n_shingles long, key_a long, key_b long, posted array<long>"
MEMBER = "doc_id long, queries boolean, indexed boolean, shingles array<long>"


def least_overlap(size, percent: int):
    """Shingles that a set of this size shares with any set it is linked to, at least."""
    return -(-percent * size // 100)


def write_descriptions(docs: DataFrame, words: int, percent: int, path: str) -> None:
    """Write the size, 128-bit key and posted shingles (the rarest) of every document's set."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    rarity = docs.sparkSession.sparkContext.broadcast(np.minimum(count_buckets(
        texts, lambda b: shingle_sets(b.column(1), words), RARITY_BITS), 65535).astype(np.uint16))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_batches(batches):
            sizes, keys, posted = [], [], []
            for found in shingle_sets(batch.column(1), words):
                n = len(found)
                sizes.append(n)
                keys.append((found.sum(dtype=np.uint64), mix(found ^ np.uint64(n)).sum(dtype=np.uint64)))
                count = min(n, n - least_overlap(n, percent) + SHARED_POSTINGS)
                rank = rarity.value[bucket_of(found, RARITY_BITS)]
                posted.append(found[np.argsort(rank, kind="stable")[:count]].view(np.int64))
            keys = np.array(keys, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            bounds = np.r_[0, np.cumsum([len(p) for p in posted], dtype=np.int64)].astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()),
                "key_a": keys[:, 0], "key_b": keys[:, 1],
                "posted": pa.ListArray.from_arrays(
                    bounds, np.concatenate(posted) if posted else np.zeros(0, np.int64))})

    texts.mapInArrow(describe, SETS_SCHEMA).write.parquet(path)
    rarity.destroy()


def candidate_edges(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs (src, dst) of documents that may be linked, from rows (shingle, doc_id, size).

    Lists of up to ``LONGEST_PAIRED_LIST`` documents give their pairs of fitting
    size with the number of lists that name them; longer ones tie each document
    to the first.  The rows of a list stream through one task.
    """
    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        hot, first = None, None
        for batch in batches:
            shingle, doc, size = (np.r_[old, column.to_numpy(zero_copy_only=False)]
                                  for old, column in zip(held, batch.columns))
            starts = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
            lengths = np.diff(np.r_[starts, len(shingle)])
            leader = np.repeat(doc[starts], lengths)
            if hot is not None and shingle[0] == hot:
                leader[:lengths[0]] = first
            long = np.repeat(lengths > LONGEST_PAIRED_LIST, lengths)
            long |= shingle == hot if hot is not None else False
            # The last list may go on in the next batch.
            last = starts[-1]
            if long[last]:
                hot, first, keep = shingle[last], leader[last], len(shingle)
            else:
                hot, keep = None, last
            held = [shingle[keep:], doc[keep:], size[keep:]]
            yield from emit(shingle[:keep], doc[:keep], size[:keep], leader[:keep], long[:keep])
        shingle, doc, size = held
        yield from emit(shingle, doc, size, doc, np.zeros(len(doc), dtype=bool))

    def emit(shingle, doc, size, leader, long) -> Iterator[pa.RecordBatch]:
        tied = long & (doc != leader)
        yield batch_of(leader[tied], doc[tied], np.full(tied.sum(), SHARED_POSTINGS), size[tied] * 0)
        shingle, doc, size = shingle[~long], doc[~long], size[~long]
        for apart in range(1, min(LONGEST_PAIRED_LIST, len(doc))):
            same = np.flatnonzero(shingle[apart:] == shingle[:-apart])
            if not len(same):
                break
            a, b = size[same], size[same + apart]
            larger = np.maximum(a, b)
            fits = 100 * np.minimum(a, b) >= percent * larger
            same, larger = same[fits], larger[fits]
            yield batch_of(doc[same], doc[same + apart], np.ones(len(same), np.int64),
                           np.minimum(least_overlap(larger, percent), SHARED_POSTINGS))

    def batch_of(src, dst, shared, needed) -> pa.RecordBatch:
        return pa.record_batch({"src": np.minimum(src, dst), "dst": np.maximum(src, dst),
                                "shared": shared.astype(np.int64), "needed": needed.astype(np.int64)})

    return (postings.select("shingle", "doc_id", "size").repartition("shingle")
            .sortWithinPartitions("shingle", "doc_id")
            .mapInArrow(pair_up, "src long, dst long, shared long, needed long")
            .groupBy("src", "dst").agg(F.sum("shared").alias("shared"), F.max("needed").alias("needed"))
            .filter("shared >= needed").select("src", "dst"))


def search_links(sets: list[np.ndarray], queries: np.ndarray, indexed: np.ndarray,
                 percent: int) -> Iterator[tuple[int, int]]:
    """Links between query and indexed sets, but for those within a component already found.

    ``queries`` and ``indexed`` are flags.  For each query the longest lists
    are set aside; whatever occurs too seldom in the merged short lists cannot
    reach the overlap any more, and the rest is looked up in the long lists.
    """
    holders = np.flatnonzero(indexed)
    sizes = [len(sets[i]) for i in holders]
    values = np.concatenate([sets[i] for i in holders]) if sizes else np.zeros(0, np.uint64)
    order = np.argsort(values, kind="stable")
    owners, values = np.repeat(holders, sizes)[order], values[order]
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for q in np.flatnonzero(queries).tolist():
        n = len(sets[q])
        begins = np.searchsorted(values, sets[q], side="left")
        ends = np.searchsorted(values, sets[q], side="right")
        by_length = np.argsort(ends - begins, kind="stable")
        needed = least_overlap(n, percent)
        in_short = min(needed, 2)
        cut = n - needed + in_short
        lists = [owners[begins[i]:ends[i]].tolist() for i in by_length if ends[i] > begins[i]]
        skipped = n - len(lists)  # the shortest lists are empty
        short, long = lists[:max(cut - skipped, 0)], lists[max(cut - skipped, 0):]
        for c, run in groupby(heapq.merge(*short)):
            count = sum(1 for _ in run)
            # A set that is both query and indexed meets its partners once, from the first.
            if count < in_short or c == q or (c < q and queries[c] and indexed[q]):
                continue
            m = len(sets[c])
            if 100 * min(n, m) < percent * max(n, m) or find(c) == find(q):
                continue
            for held in long:
                at = bisect_left(held, c)
                count += at < len(held) and held[at] == c
            if 100 * count >= percent * (n + m - count):
                root[max(find(q), find(c))] = min(find(q), find(c))
                yield q, c


def link_members(members: DataFrame, percent: int) -> DataFrame:
    """Search each group of rows (group, MEMBER) and tie the members of every component
    found in it (dst) to the smallest doc_id among them (src)."""
    def search(table: pa.Table) -> pa.Table:
        column = table.column("shingles").combine_chunks()
        bounds = column.offsets.to_numpy()
        values = column.values.to_numpy().view(np.uint64)
        sets = [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        ids, queries, indexed = (table.column(c).to_numpy() for c in ("doc_id", "queries", "indexed"))
        first = np.arange(len(sets))
        for a, b in search_links(sets, queries, indexed, percent):
            a, b = first[a], first[b]
            first[first == (a if ids[a] > ids[b] else b)] = b if ids[a] > ids[b] else a
        linked = np.flatnonzero(first != np.arange(len(sets)))
        return pa.table({"src": ids[first[linked]], "dst": ids[linked]})

    return members.groupBy("group").applyInArrow(search, "src long, dst long")


def document_components(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by shingle sets of at least ``percent`` similarity.

    Words are separated by white space and compared with A-Z in lower case; a
    text of fewer words is one shingle.  Returns doc_id, n_shingles and
    component_id (the smallest doc_id of the component) for each row of
    ``docs``.  Texts without words are linked with nothing.  Rows that share a
    doc_id are one document with several texts; a null doc_id has no component
    and links nothing.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "ngram-join")
    write_descriptions(docs, words, percent, f"{folder}/sets")
    described = spark.read.schema(SETS_SCHEMA).parquet(f"{folder}/sets")
    key = ["n_shingles", "key_a", "key_b"]
    usable = described.filter("doc_id IS NOT NULL AND n_shingles > 0")
    usable.groupBy(*key).agg(F.min("doc_id").alias("doc_id"), F.first("posted").alias("posted")
                             ).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    postings = distinct.select(F.explode("posted").alias("shingle"), "doc_id",
                               F.col("n_shingles").alias("size"))
    groups = checkpointed(connected_components(candidate_edges(postings, percent))
                          .select(F.col("node").alias("doc_id"), F.col("component").alias("cluster")))
    sizes = groups.groupBy("cluster").agg(F.count("*").alias("members"))
    grouped = checkpointed(groups.join(sizes, "cluster")
                           .withColumn("blocks", F.ceil(F.col("members") / SEARCH_SIZE)))
    keyed = grouped.join(distinct.select("doc_id", "key_a", "key_b"), "doc_id")
    write_sets(docs, keyed, words, f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    # Small components share a group; a large one has a group for each of its blocks.
    bins = max(1, -(-grouped.filter("blocks = 1").count() // SEARCH_SIZE))
    small = (members.filter("blocks = 1")
             .withColumn("group", F.struct(F.pmod(F.xxhash64("cluster"), F.lit(bins)).alias("a"),
                                           F.lit(-1).cast("long").alias("b")))
             .select("group", "doc_id", F.lit(True).alias("queries"), F.lit(True).alias("indexed"),
                     "shingles"))
    whole = checkpointed(link_members(small, percent))
    links = whole.limit(0)
    large = members.filter("blocks > 1")
    if not large.isEmpty():
        # A few members are held against all; then whatever they left unlinked is.
        few = large.filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), "members") < SEARCH_SIZE // 4)
        near = checkpointed(link_members(against_blocks(few, large), percent))
        labels = connected_components(near)
        main = (labels.join(grouped.select(F.col("doc_id").alias("node"), "cluster"), "node")
                .groupBy("cluster", "component").agg(F.count("*").alias("n"))
                .groupBy("cluster").agg(F.max_by("component", F.struct("n", "component"))
                                        .alias("component")))
        rest = large.join(labels.join(main, "component", "left_semi"),
                          F.col("doc_id") == F.col("node"), "left_anti")
        links = links.unionByName(near).unionByName(link_members(against_blocks(rest, large), percent))

    # Rows of one doc_id tie the representatives of their different texts together.
    firsts = usable.join(distinct.withColumnRenamed("doc_id", "dst").drop("posted"), key)
    ids = firsts.groupBy("doc_id").agg(F.min("dst").alias("src"), F.max("dst").alias("last"))
    several = firsts.join(ids.filter("src < last"), "doc_id").select("src", "dst").filter("src < dst")
    links = checkpointed(links.unionByName(several))
    # Small components are complete as found, unless something else reaches into them.
    labels = (whole.select(F.col("dst").alias("node"), F.col("src").alias("component"))
              if links.isEmpty() else connected_components(links.unionByName(whole)))
    smallest = (distinct.select(*key, F.col("doc_id").alias("node")).join(labels, "node", "left")
                .select(*key, F.coalesce("component", "node").alias("component_id")))
    return (described.drop("posted").join(smallest, key, "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
                "component_id", "doc_id")).alias("component_id")))


def write_sets(docs: DataFrame, keyed: DataFrame, words: int, path: str) -> None:
    """Write the shingle sets of the documents in ``keyed``, worked out again from their texts.

    Bits set for the wanted ids keep most other documents out of the join.
    """
    flags = docs.sparkSession.sparkContext.broadcast(np.packbits(count_buckets(
        keyed.select("doc_id"), lambda b: [mix(b.column(0).to_numpy().view(np.uint64))],
        FLAG_BITS) > 0))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_batches(batches):
            at = bucket_of(mix(batch.column(0).to_numpy().view(np.uint64)), FLAG_BITS)
            batch = batch.filter(pa.array((flags.value[at >> 3] >> (7 - (at & 7)) & 1).astype(bool)))
            found = list(shingle_sets(batch.column(1), words))
            bounds = np.r_[0, np.cumsum([len(f) for f in found], dtype=np.int64)].astype(np.int32)
            yield pa.record_batch({
                "doc_id": batch.column(0),
                "key_a": np.array([f.sum(dtype=np.uint64) for f in found], np.uint64).view(np.int64),
                "shingles": pa.ListArray.from_arrays(
                    bounds, np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64))})

    texts = docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id IS NOT NULL")
    (texts.mapInArrow(sets, "doc_id long, key_a long, shingles array<long>")
     .join(keyed, ["doc_id", "key_a"]).dropDuplicates(["doc_id", "key_a"])
     .select("doc_id", "cluster", "members", "blocks", "shingles").write.parquet(path))
    flags.destroy()


def against_blocks(queries: DataFrame, members: DataFrame) -> DataFrame:
    """Groups that hold each block of a component against each block of its queries."""
    counts = queries.groupBy("cluster").agg(F.ceil(F.count("*") / SEARCH_SIZE).alias("query_blocks"))
    block = lambda name: F.pmod(F.xxhash64("doc_id"), F.col(name))
    every = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    columns = ["doc_id", "queries", "indexed", "shingles"]
    asked = (queries.join(counts, "cluster").withColumn("b", every("blocks"))
             .withColumn("group", F.struct("cluster", block("query_blocks").alias("q"), "b"))
             .withColumns({"queries": F.lit(True), "indexed": F.lit(False)}))
    held = (members.join(counts, "cluster").withColumn("q", every("query_blocks"))
            .withColumn("group", F.struct("cluster", "q", block("blocks").alias("b")))
            .withColumns({"queries": F.lit(False), "indexed": F.lit(True)}))
    return asked.select("group", *columns).unionByName(held.select("group", *columns))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Components of all documents that share 85 % of their four-word shingles."""
    docs = spark.read.parquet(table_path(base, "documents"))
    return document_components(docs, words=4, percent=85)
