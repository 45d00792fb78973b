"""Training-corpus pipeline: from raw documents to packed token files.

Each stage takes the documents that the one before it kept, and its result is
written as Parquet before the next one starts, so a lost executor costs at
most a part of one stage.  All stages but the last return the columns of the
documents they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.decontamination import find_leaks
from ridelake.llm.mixing import draw_documents
from ridelake.llm.ngram_join import document_components
from ridelake.llm.quality import score_documents
from ridelake.llm.token_files import pack_documents
from ridelake.session import run_dir
from ridelake.sources.tables import table_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return score_documents(docs, labels).filter("predicted = 1").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one that names the group.

    Documents without a doc_id stay, and of repeated rows one does.
    """
    groups = document_components(docs)
    others = groups.filter("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id"]).filter("doc_id IS NOT NULL").unionByName(
        kept.filter("doc_id IS NULL")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, also reworded."""
    path = f"{run_dir(spark, 'leaks')}/pairs"
    find_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))).write.parquet(path)
    leaks = spark.read.parquet(path).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics follow their target weights.

    Documents of scarce groups may be drawn, and so kept, several times.
    """
    drawn = draw_documents(docs).withColumn("draw", F.explode(F.array_repeat(F.lit(0), F.col("draws"))))
    return drawn.select("document.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files and report them as read back."""
    return pack_documents(spark, docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; returns the last one's result."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
