"""Counts of 64-bit hashes in a fixed number of buckets, over a whole table.

Tasks count in numpy arrays of one size and send only the buckets they filled,
which Spark adds up slice by slice.  So neither a task nor the driver holds more
than one array, however large the table, and small tasks send little.  Colliding
hashes share a bucket: counts are never too low.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.llm.word_arrays import cut_batches

SLICE_BITS = 16  # the place of a bucket in its slice takes two bytes


def bucket_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def count_buckets(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                  bits: int) -> np.ndarray:
    """Add up, over all rows, how often hashes fall into each of 2**bits buckets."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, dtype=np.uint32)
        for batch in cut_batches(batches):
            found = [h for h in hashes_of(batch) if len(h)]
            if found:
                np.add.at(counts, bucket_of(np.concatenate(found), bits), np.uint32(1))
        for number, part in enumerate(counts.reshape(-1, 1 << min(bits, SLICE_BITS))):
            places = np.flatnonzero(part)
            if len(places):
                yield pa.record_batch({"slice": pa.array([number], pa.int32()),
                                       "places": [places.astype(np.uint16).tobytes()],
                                       "counts": [part[places].tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, places, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if number not in total:
                    total[number] = np.zeros(1 << min(bits, SLICE_BITS), dtype=np.uint32)
                total[number][np.frombuffer(places, np.uint16)] += np.frombuffer(counts, np.uint32)
        for number, counts in total.items():
            yield pa.record_batch({"slice": pa.array([number], pa.int32()), "counts": [counts.tobytes()]})

    summed = (rows.mapInArrow(count, "slice int, places binary, counts binary").repartition("slice")
              .mapInArrow(add, "slice int, counts binary").collect())
    result = np.zeros(1 << bits, dtype=np.uint32).reshape(-1, 1 << min(bits, SLICE_BITS))
    for row in summed:
        result[row["slice"]] = np.frombuffer(row["counts"], dtype=np.uint32)
    return result.ravel()
