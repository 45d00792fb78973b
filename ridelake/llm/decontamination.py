"""Finds benchmark items in documents, also reworded, by latent semantic retrieval.

Documents are cut into passages of words, and passages and benchmark items
weighted by TF-IDF.  A randomised singular value decomposition, summed up over
the tasks, gives a latent space in which passages near an item are candidates.
A candidate counts when it shares a long common subsequence of words with the
item; a shorter one needs the item's answer as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.bucket_counts import bucket_of, count_buckets
from ridelake.llm.word_arrays import cut_batches, word_hashes
from ridelake.sources.tables import table_path

FEATURE_BITS = 14
SLICES = 64  # parts in which sums over all tasks are added up
NO_WORD = 1 << FEATURE_BITS  # fills up the last stride of a text
LATENT = 128
TASKS_PER_CORE = 2  # of the fit
STRIDE = 12  # words; a passage is two strides long and begins at every stride
STRIDE_BYTES = 2 * STRIDE  # of its stored features
PASSAGES_AT_ONCE = 4096
ITEMS_PER_PASS = 20_000
FEW = 16  # a feature with more words than this in a block is added up by itself
LEAST_COSINE = 0.4
# Share of an item's words in the common subsequence: enough alone, or with the answer.
LEAST_COMMON, LEAST_WITH_ANSWER = 0.8, 0.6
LEAK_SCHEMA = "doc_id long, item_id long, common double, cosine double"

# One of 512 bits for each feature, as 8 integers; none for a missing word.
FEATURES = np.arange(NO_WORD)
FEATURE_FLAGS = np.zeros((NO_WORD + 1, 8), np.uint64)
FEATURE_FLAGS[FEATURES, FEATURES >> 6 & 7] = np.uint64(1) << (FEATURES & 63).astype(np.uint64)


class Strides:
    """Texts cut into strides: the text and the features of the ``STRIDE`` words of every stride."""

    def __init__(self, counts: np.ndarray, features: np.ndarray):
        """``counts`` has the number of strides of each text."""
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.features = features.reshape(-1, STRIDE)

    @classmethod
    def stored(cls, column: pa.Array) -> Strides:
        """From binary values with the features of one text each."""
        column = column.cast(pa.binary())
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:][:len(column) + 1]
        held = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        return cls(np.diff(offsets) // STRIDE_BYTES, held.view(np.uint16))

    def passages(self, table: np.ndarray, begin: int = 0, count: int | None = None,
                 how: np.ufunc = np.add) -> np.ndarray:
        """The table's rows put together over each of ``count`` passages, from stride ``begin`` on."""
        end = len(self.text) if count is None else min(begin + count, len(self.text))
        rows = combined(table, self.features[begin:end + 1], how)
        goes_on = np.flatnonzero(self.text[begin + 1:end + 1] == self.text[begin:end][:max(len(rows) - 1, 0)])
        rows[goes_on] = how(rows[goes_on], rows[goes_on + 1])
        return rows[:end - begin]

    def surroundings(self, begin: int, count: int) -> np.ndarray:
        """Feature flags of the same passages with the stride before and the one after."""
        end, low = min(begin + count, len(self.text)), max(begin - 1, 0)
        flags = combined(FEATURE_FLAGS, self.features[low:end + 2], np.bitwise_or)
        padded = np.zeros((end - begin + 3, flags.shape[1]), np.uint64)
        padded[low - begin + 1:][:len(flags)] = flags
        return padded[:-3] | padded[1:-2] | padded[2:-1] | padded[3:]


class TextStrides(Strides):
    """Strides with their words: also the hashes of all words, and each stride's first word."""

    def __init__(self, texts: pa.Array):
        self.words, self.bounds = word_hashes(texts)
        sizes = np.diff(self.bounds)
        self.counts = -(-sizes // STRIDE)
        before = np.cumsum(self.counts) - self.counts
        features = np.full(self.counts.sum() * STRIDE, NO_WORD, np.uint16)
        features[np.arange(len(self.words)) + np.repeat(before * STRIDE - self.bounds[:-1], sizes)] = (
            bucket_of(self.words, FEATURE_BITS))
        super().__init__(self.counts, features)
        self.first = self.bounds[:-1][self.text] + (np.arange(len(self.text)) - before[self.text]) * STRIDE

    def to_store(self) -> pa.Array:
        """The features of each text as one binary value."""
        offsets = np.r_[0, np.cumsum(self.counts)] * STRIDE_BYTES
        return pa.Array.from_buffers(pa.binary(), len(self.counts), [
            None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.features)])


def combined(table: np.ndarray, features: np.ndarray, how: np.ufunc) -> np.ndarray:
    """The table's rows for the features of each stride, put together by ``how``."""
    result = table[features[:, 0]]
    more = np.empty_like(result)
    for column in features.T[1:]:
        how(result, np.take(table, column, axis=0, out=more, mode="clip"), out=result)
    return result


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The features of each document's strides in place of its text."""
    for batch in cut_batches(batches):
        yield pa.record_batch({"doc_id": batch.column(0), "features": TextStrides(batch.column(1)).to_store()})


def stride_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Features as hashes, each once for every stride that has it."""
    features = np.sort(Strides.stored(column).features, axis=1)
    fresh = features < NO_WORD
    fresh[:, 1:] &= features[:, 1:] != features[:, :-1]
    yield features[fresh].astype(np.uint64) << np.uint64(64 - FEATURE_BITS)


def add_to_features(total: np.ndarray, features: np.ndarray, rows: np.ndarray) -> None:
    """Add the row of each stride to the totals of its features, once for every word."""
    order = np.argsort(features.ravel(), kind="stable")
    found = features.ravel()[order]
    order //= features.shape[1]
    begin = np.flatnonzero(np.r_[True, found[1:] != found[:-1]])
    size = np.diff(np.r_[begin, len(found)])
    often = size > FEW
    for first, count in zip(begin[often].tolist(), size[often].tolist()):
        total[found[first]] += rows.take(order[first:first + count], axis=0).sum(axis=0)
    # The others all at once: the first stride of each, then the second, and so on.
    # Those with most strides come first, so that the ones still left are always in front.
    begin, size = begin[~often], size[~often]
    most_first = np.argsort(-size, kind="stable")
    begin, size = begin[most_first], size[most_first]
    sums = total[found[begin]]
    more = np.empty_like(sums)
    for at in range(size.max(initial=0)):
        left = np.count_nonzero(size > at)
        sums[:left] += np.take(rows, order[begin[:left] + at], axis=0, out=more[:left], mode="clip")
    total[found[begin]] = sums


def latent_space(strides: DataFrame, weights: np.ndarray, rounds: int = 2, seed: int = 3) -> np.ndarray:
    """Maps weighted features into the latent space of the TF-IDF matrix of passages.

    Starts from a random matrix and multiplies it by the matrix and its
    transpose; each round is one pass in which every task adds up its rows'
    share.  The singular vectors are divided by their singular values, so that
    what most passages have in common does not make them alike.  A task's share
    is as large as the space, so a few tasks for each core read all of ``strides``.
    """
    space = np.random.default_rng(seed).standard_normal((NO_WORD, LATENT)).astype(np.float32)
    sum_schema = "slice int, part binary"

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted = with_no_word(weights[:, None] * sent.astype(np.float32))
        total = np.zeros_like(weighted)
        for batch in cut_batches(batches):
            cut = Strides.stored(batch.column(1))
            for begin in range(0, len(cut.text), PASSAGES_AT_ONCE):
                rows = cut.passages(weighted, begin, PASSAGES_AT_ONCE)
                add_to_features(total, cut.features[begin:begin + PASSAGES_AT_ONCE], rows)
        total = total[:NO_WORD] * weights[:, None]
        yield pa.record_batch({"slice": pa.array(range(SLICES), pa.int32()),
                               "part": [s.tobytes() for s in np.split(total, SLICES)]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, part in zip(*(c.to_pylist() for c in batch.columns)):
                more = np.frombuffer(part, dtype=np.float32).astype(np.float64)
                total[number] = total.get(number, 0) + more
        if total:
            yield pa.record_batch({"slice": pa.array(total, pa.int32()),
                                   "part": [v.astype(np.float32).tobytes() for v in total.values()]})

    strides = strides.coalesce(TASKS_PER_CORE * strides.sparkSession.sparkContext.defaultParallelism)
    for _ in range(rounds):
        sent = half_precision(space)
        summed = strides.mapInArrow(multiply, sum_schema).repartition("slice").mapInArrow(add, sum_schema)
        product = np.zeros((SLICES, NO_WORD // SLICES, LATENT), dtype=np.float32)
        for row in summed.collect():
            product[row["slice"]] = np.frombuffer(row["part"], dtype=np.float32).reshape(-1, LATENT)
        space, squares, _ = np.linalg.svd(product.reshape(-1, LATENT), full_matrices=False)
    # Directions that the passages hardly have would only add noise.
    used = squares > 1e-6 * max(squares[0], 1e-30)
    return space * np.where(used, 1 / np.sqrt(np.where(used, squares, 1)), 0).astype(np.float32)


def half_precision(space: np.ndarray) -> np.ndarray:
    """A smaller copy to send to the tasks, on another scale: only directions matter."""
    return (space / (np.abs(space).max() or 1)).astype(np.float16)


def with_no_word(table: np.ndarray) -> np.ndarray:
    return np.vstack([table, np.zeros((1, table.shape[1]), table.dtype)])


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


class Item:
    """A benchmark item's words, its answer, and a table for bit-parallel subsequences."""

    def __init__(self, item_id: int, words: list[int], answer: set[int]):
        self.item_id, self.size, self.answer = item_id, len(words), answer
        self.places: dict[int, int] = {}
        for at, word in enumerate(words):
            self.places[word] = self.places.get(word, 0) | 1 << at

    def common(self, words: list[int]) -> int:
        """Length of the longest common subsequence with ``words``."""
        row = full = (1 << self.size) - 1
        for word in words:
            if places := self.places.get(word, 0):
                kept = row & places
                row = (row + kept | row - kept) & full
        return self.size - row.bit_count()


def answer_of(text: str | None, answer: str | None) -> str:
    """The given answer, or else the item's last sentence."""
    return answer or (re.split(r"(?<=[.!?])\s+", (text or "").strip()) or [""])[-1]


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, common, cosine.

    ``benchmark`` has item_id, text and perhaps ``answer``.  It is read in
    blocks of ``ITEMS_PER_PASS`` items, each held against all passages of all
    documents.  ``common`` is the share of the item's words, in order, in the
    document's passage; upper and lower case are alike.  Each pair is returned once per row of ``docs``; items
    and documents without words match nothing.  Word weights and the latent space come from all documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text"))
    # Read three times, so texts are cut into words only once for it.
    strides = texts.mapInArrow(cut_texts, "doc_id long, features binary").persist(StorageLevel.DISK_ONLY)
    counts = count_buckets(strides, lambda b: stride_features(b.column(1)), FEATURE_BITS)
    weights = np.log1p(counts.sum() / (1.0 + counts)).astype(np.float32)
    space = half_precision(with_no_word(weights[:, None] * latent_space(strides, weights)))
    strides.unpersist()

    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    rows = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text"),
                            F.lower(answer).alias("answer")).toLocalIterator()
    leaks = spark.createDataFrame([], LEAK_SCHEMA)
    while block := list(islice(rows, ITEMS_PER_PASS)):
        leaks = leaks.unionByName(search_passages(texts, block, space))
    return leaks


class Wanted:
    """The passages of a block of benchmark items, as they are searched for."""

    def __init__(self, block: list, space: np.ndarray):
        cut = TextStrides(pa.array([r.text for r in block], pa.string()))
        said, ends = word_hashes(pa.array([answer_of(r.text, r.answer) for r in block], pa.string()))
        self.items = [Item(r.item_id, cut.words[cut.bounds[i]:cut.bounds[i + 1]].tolist(),
                           set(said[ends[i]:ends[i + 1]].tolist())) for i, r in enumerate(block)]
        offset = cut.first - cut.bounds[cut.text]
        size = np.minimum(cut.bounds[cut.text + 1] - cut.first, 2 * STRIDE)
        # The last words of a longer item are left to the passage before.
        kept = (offset == 0) | (size > 1.5 * STRIDE)
        self.item, self.offset, size = cut.text[kept], offset[kept], size[kept]
        self.vectors = unit(cut.passages(space)[kept])
        self.flags = cut.passages(FEATURE_FLAGS, how=np.bitwise_or)[kept]
        # A short item fills only a part of a document's passage.
        self.least_cosine = (LEAST_COSINE * np.sqrt(size / (2 * STRIDE))).astype(np.float32)
        self.most_missing = (1 - LEAST_WITH_ANSWER) * size + 1

    def candidates(self, vectors: np.ndarray, flags: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Passages near a wanted one that have most of its words: their numbers and the cosine."""
        for begin in range(0, len(self.vectors), PASSAGES_AT_ONCE):
            part = slice(begin, begin + PASSAGES_AT_ONCE)
            cosines = vectors @ self.vectors[part].T
            at, query = np.divmod(np.flatnonzero(cosines >= self.least_cosine[part]), cosines.shape[1])
            missing = np.bitwise_count(self.flags[part][query] & ~flags[at]).sum(axis=1)
            kept = missing <= self.most_missing[part][query]
            at, query = at[kept], query[kept]
            yield from zip(at.tolist(), (query + begin).tolist(), cosines[at, query].tolist())


def search_passages(texts: DataFrame, block: list, space: np.ndarray) -> DataFrame:
    """Leaks of one block of items in all documents."""
    shared = texts.sparkSession.sparkContext.broadcast((space, Wanted(block, space.astype(np.float32))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, wanted = shared.value[0].astype(np.float32), shared.value[1]
        for batch in cut_batches(batches):
            cut = TextStrides(batch.column(1))
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for begin in range(0, len(cut.text), PASSAGES_AT_ONCE):
                vectors = unit(cut.passages(space, begin, PASSAGES_AT_ONCE))
                flags = cut.surroundings(begin, PASSAGES_AT_ONCE)
                for at, query, cosine in wanted.candidates(vectors, flags):
                    row, number = int(cut.text[begin + at]), int(wanted.item[query])
                    item = wanted.items[number]
                    # Where the item would begin, with room for words put in or left out.
                    start = int(cut.first[begin + at] - wanted.offset[query])
                    room = STRIDE + item.size // 4
                    near = cut.words[max(cut.bounds[row], start - room):
                                     min(cut.bounds[row + 1], start + item.size + room)].tolist()
                    common = item.common(near) / item.size
                    answered = len(item.answer.intersection(near)) >= 0.8 * len(item.answer)
                    if common >= LEAST_COMMON or common >= LEAST_WITH_ANSWER and answered:
                        best[row, number] = max(best.get((row, number), (0.0, 0.0)), (common, cosine))
            yield pa.record_batch({
                "doc_id": batch.column(0).take(pa.array([row for row, _ in best], pa.int64())),
                "item_id": pa.array([wanted.items[i].item_id for _, i in best], pa.int64()),
                "common": pa.array([c for c, _ in best.values()], pa.float64()),
                "cosine": pa.array([c for _, c in best.values()], pa.float64())})

    return texts.mapInArrow(search, LEAK_SCHEMA)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """All documents that hold an item of the benchmark."""
    return find_leaks(*(spark.read.parquet(table_path(base, t)) for t in ("documents", "benchmark")))
