"""Shared pieces of the streaming jobs: sources, runs and changelog sinks.

Every job reads landed files incrementally with a declared schema and keeps
its progress in a checkpoint folder, so it can be stopped and restarted at
any point: the file source remembers which files it has read, stateful
operators restore their state, and the sinks are idempotent per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import use_utc
from ridelake.sources.tables import SCHEMAS


def file_stream(spark: SparkSession, table: str, source_dir: str, glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed files of ``table`` in arrival order with its declared schema.

    ``glob`` picks entries of ``source_dir``: files, or folders with all files in them.
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # In braces even a plain name is a pattern; as a plain path it could only be a folder.
    return reader.parquet(f"{source_dir.rstrip('/')}/{{{glob}}}" if glob else source_dir)


def run_until_caught_up(writer, name: str) -> None:
    """Start a query that processes everything available, and wait for it."""
    query = writer.queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def changelog_writer(out_dir: str):
    """foreachBatch sink: each micro-batch's updated rows go to ``batch_id=N``.

    Rewriting a batch (after a restart between writing and committing it)
    overwrites the same folder, so no row is written twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write
