"""Text quality from compression dictionaries of good and of bad text.

Two zstandard dictionaries are built from labelled documents.  A text is cut
into short blocks, each compressed with either dictionary; the bytes saved by
the good dictionary, over the text's length, become a probability through a
logistic curve fitted on labelled documents that neither dictionary has seen.
Only the text itself enters the score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.tables import table_path

BLOCK_BYTES = 512
DICTIONARY_BYTES = 48 * 1024
# Short texts say little: this many bytes of average text are added to each.
PRIOR_BYTES = 32


def blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    loaded = zstandard.ZstdCompressionDict(dictionary)
    loaded.precompute_compress(level=3)
    return zstandard.ZstdCompressor(level=3, dict_data=loaded, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries, the average saving per byte, and the logistic curve."""

    good: bytes
    bad: bytes
    average: float = 0.0
    intercept: float = 0.0
    slope: float = 0.0

    def savings(self, texts: pd.Series) -> np.ndarray:
        """Bytes that the good dictionary saves over the bad one, and the length, per text."""
        if not self.good or not self.bad:
            return np.zeros((len(texts), 2))
        good, bad = compressor(self.good), compressor(self.bad)
        found = np.zeros((len(texts), 2))
        for row, text in enumerate(texts.fillna("")):
            for block in blocks(text):
                found[row] += (len(bad.compress(block)) - len(good.compress(block)), len(block))
        return found

    def rates(self, savings: np.ndarray) -> np.ndarray:
        return ((savings[:, 0] + PRIOR_BYTES * self.average)
                / (savings[:, 1] + PRIOR_BYTES))

    def score(self, text):
        """Column: probability that a text column is good; null and empty texts get one, too."""
        @F.pandas_udf("double")
        def probability(texts: pd.Series) -> pd.Series:
            line = self.intercept + self.slope * self.rates(self.savings(texts))
            return pd.Series(1 / (1 + np.exp(-np.clip(line, -500, 500))))

        return probability(F.coalesce(text, F.lit("")))


def fit_logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton's method with a slight ridge."""
    mean, spread = values.mean(), values.std() or 1.0
    inputs = np.c_[np.ones(len(values)), (values - mean) / spread]
    weights, ridge = np.zeros(2), 1e-2 * np.eye(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -500, 500)))
        curvature = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + ridge
        step = np.linalg.solve(curvature, inputs.T @ (labels - chance) - ridge @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    slope = weights[1] / spread
    return float(weights[0] - slope * mean), float(slope)


def train_quality_model(docs: DataFrame, labels: DataFrame, documents_per_class: int = 3000,
                        blocks_per_class: int = 8000) -> QualityModel:
    """Train on a bounded sample of labelled documents.

    ``labels`` has doc_id and quality (1 good, 0 bad); other values and null
    ids are ignored.  At most ``documents_per_class`` documents of each class
    are used, chosen by a hash of their id: half of them lend the dictionaries
    at most ``blocks_per_class`` blocks, the other half fit the curve.  With
    one class only, every text scores that class's share.
    """
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    draw = F.xxhash64("doc_id")
    chosen = [known.filter(F.col("quality") == value).orderBy(draw, "doc_id")
              .limit(documents_per_class) for value in (0, 1)]
    # Bounded by documents_per_class, so it may be broadcast.
    sample = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id"))
    for_curve = F.pmod(F.shiftright(draw, 8), F.lit(2)) == 1

    cut = F.pandas_udf(lambda texts: texts.map(blocks), "array<binary>")
    pieces = (sample.filter(~for_curve).select("quality", F.explode(cut("text")).alias("block")))
    good, bad = ([bytes(r.block) for r in pieces.filter(F.col("quality") == value)
                  .orderBy(F.xxhash64("block"), "block").limit(blocks_per_class).collect()]
                 for value in (1, 0))
    model = QualityModel(build_dictionary(good) if good else b"", build_dictionary(bad) if bad else b"")

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series(model.savings(texts).tolist())

    seen = sample.filter(for_curve).select("quality", measure("text").alias("saved")).collect()
    if not seen:
        return model
    saved = np.array([r.saved for r in seen])
    quality = np.array([r.quality for r in seen], dtype=float)
    average = float(saved[:, 0].sum() / max(saved[:, 1].sum(), 1.0))
    model = QualityModel(model.good, model.bad, average)
    return QualityModel(model.good, model.bad, average, *fit_logistic(model.rates(saved), quality))


def held_out():
    """Column: whether a document is kept from training (a fifth, by CRC-32 of its id)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document with a model trained on the labels that are not held out.

    Returns the rows of ``docs`` with held_out, score (0 to 1) and predicted
    (1 from ``threshold`` on); columns of those names are replaced.
    """
    model = train_quality_model(docs, labels.filter(~held_out()))
    return (docs.withColumn("held_out", held_out()).withColumn("score", model.score(F.col("text")))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality scores of all documents, learnt from their labels."""
    docs, labels = (spark.read.parquet(table_path(base, t)) for t in ("documents", "labels"))
    return score_documents(docs, labels).select("doc_id", "held_out", "score", "predicted")
