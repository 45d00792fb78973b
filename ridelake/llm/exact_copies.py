"""Exact deduplication: documents whose texts are equal but for white space.

Copies are combined in three steps, so that a text held by a third of all
documents never fills one task: each partition keeps one row for each of its
distinct texts, these are merged in salted groups, and the winners of the salts
are merged once more.  Each step compares whole texts; the digest before them
only tells early that two differ.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.session import run_dir
from ridelake.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\x0c\r"
# Groups with over one in so many rows are frequent, so there are fewer frequent groups than this.
FREQUENT = 10_000


def without_spaces(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def merge_copies(texts: DataFrame) -> DataFrame:
    """One row per distinct content of ``texts`` (digest, content, n_chars, doc_id): its
    digest, number of rows, and the id and length of its longest text with the smallest id."""
    salts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = (texts.withColumn("salt", F.spark_partition_id() % salts)
              .groupBy("digest", "content", "n_chars", "salt")
              .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")))
    # The complement of an id turns its order around, so that the smallest is the largest.
    best = F.max(F.struct("n_chars", F.bitwise_not("doc_id").alias("id")))
    return (salted.groupBy("digest", "content").agg(best.alias("best"), F.sum("rows").alias("group_size"))
            .select("digest", F.bitwise_not("best.id").alias("keep_id"),
                    F.col("best.n_chars").alias("keep_chars"), "group_size"))


def exact_copies(docs: DataFrame, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Tell for each row of ``docs`` (doc_id, text) which row of its equal texts stays.

    Returns doc_id, keep_id, group_size, kept and text_sha256, the digest of the
    text without its spaces, tabs and line breaks.  The longest original text
    stays, and of several the one with the smallest doc_id.  A null text counts as
    empty, and all empty texts are equal.  A null doc_id loses against any other.
    Rows that also share their doc_id and length stay together.  An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    texts = (docs.select(F.col("doc_id").cast("long"), F.length(text).alias("n_chars"),
                         without_spaces(text).alias("content"))
             .withColumn("digest", digest(F.col("content"))))
    path = f"{run_dir(spark, 'exact-copies')}/groups"
    merge_copies(texts).write.parquet(path)
    groups = spark.read.schema("digest string, keep_id long, keep_chars int, group_size long").parquet(path)
    if not groups.groupBy("digest").count().filter("count > 1").isEmpty():
        # Different texts share a digest, so rows must find their group by the whole text.
        return exact_copies(docs, digest=lambda content: content)

    total = groups.agg(F.coalesce(F.sum("group_size"), F.lit(0))).first()[0]
    is_frequent = F.col("group_size") * FREQUENT > total
    frequent = groups.filter(is_frequent).select("digest", F.struct("*").alias("frequent"))
    others = groups.filter(~is_frequent).select(F.col("digest").alias("key"), F.struct("*").alias("other"))
    # Rows of frequent groups are settled at once; for the join of the rest they spread by their ids.
    found = (texts.join(F.broadcast(frequent), "digest", "left")
             .withColumn("key", F.when(F.col("frequent").isNull(), F.col("digest"))
                         .otherwise(F.col("doc_id").cast("string")))
             .select("doc_id", "n_chars", "key", "frequent", sha256(F.col("content")).alias("text_sha256"))
             .join(others, "key", "left").withColumn("group", F.coalesce("frequent", "other")))
    kept = F.col("doc_id").eqNullSafe(F.col("group.keep_id")) & (F.col("n_chars") == F.col("group.keep_chars"))
    return found.select("doc_id", "group.keep_id", "group.group_size", kept.alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which of the documents with equal texts stays, for every document."""
    return exact_copies(spark.read.parquet(table_path(base, "documents")))


DOCUMENT_COPIES_SQL = """
WITH texts AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_chars,
         regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g') AS content
  FROM documents),
groups AS (
  SELECT *, first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
         count(*) OVER (PARTITION BY content) AS group_size
  FROM texts)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM groups
"""
