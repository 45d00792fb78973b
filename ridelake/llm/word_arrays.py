"""Words of many texts at once, as arrays of 64-bit hashes.

Texts arrive as Arrow string arrays, whose bytes lie in one buffer.  White
space splits them into words; each word's hash is a difference of prefix sums
over the buffer, so no string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
SLICE_BYTES = 4 << 20
BASE = 0x9E3779B97F4A7C17
BASE_INVERSE = pow(BASE, -1, 1 << 64)
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256)
LOWER[65:91] += 32
BYTE_VALUES = np.random.default_rng(20260101).integers(
    1, 1 << 64, size=256, dtype=np.uint64, endpoint=False)[LOWER]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, so that each output bit depends on all input bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    found = []
    for base in (BASE, BASE_INVERSE):
        row = np.full(count, base, dtype=np.uint64)
        row[0] = 1
        found.append(np.multiply.accumulate(row))
    return found[0], found[1]


def _hash_block(data: np.ndarray, breaks: np.ndarray,
                separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes and hashes of the words in ``data``; a word also ends at each break."""
    visible = np.frombuffer(data.tobytes().translate((~separators).tobytes()), dtype=bool)
    joined = visible[1:] & visible[:-1]
    joined[breaks[(breaks > 0) & (breaks < len(data))] - 1] = False
    first = np.flatnonzero(visible & np.r_[True, ~joined])
    last = np.flatnonzero(visible & np.r_[~joined, True])
    size = BLOCK_BYTES
    while size < len(data):
        size *= 2
    up, down = powers(size)
    total = np.cumsum(BYTE_VALUES[data] * up[:len(data)], dtype=np.uint64)
    before = np.where(first > 0, total[first - 1], np.uint64(0))
    return first, mix((total[last] - before) * down[first])


def word_hashes(texts: pa.Array, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, and the n + 1 bounds of each text's words.

    Words are runs of bytes other than ``separators`` (flags by byte; spaces, tabs
    and line breaks unless given), with A-Z in lower case.  Long texts are worked through in blocks that end
    between words.  Null texts have no words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    if not len(texts) or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)
    starts, hashes = [], []
    begin, end = int(offsets[0]), int(offsets[-1])
    while begin < end:
        stop = min(begin + BLOCK_BYTES, end)
        reach = BLOCK_BYTES
        while stop < end:
            cut = int(offsets[np.searchsorted(offsets, stop, side="right") - 1])
            if cut <= begin:  # one text fills the block
                spaces = np.flatnonzero(separators[data[begin:stop]])
                cut = begin + int(spaces[-1]) + 1 if len(spaces) else 0
            if cut > begin:
                stop = cut
                break
            reach *= 2
            stop = min(begin + reach, end)
        inside = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, stop)]
        first, values = _hash_block(data[begin:stop], inside - begin, separators)
        starts.append(first + begin)
        hashes.append(values)
        begin = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``SLICE_BYTES`` of text, which is the last column.

    Arrays worked out for the words of a batch then stay small, however long
    its texts are on average.  Rows without text pass through as they come.
    Binary values hold more words for their size; a batch has a quarter as much of them.
    """
    for batch in batches:
        texts = batch.column(batch.num_columns - 1)
        if not (pa.types.is_string(texts.type) or pa.types.is_binary(texts.type)):
            yield batch
            continue
        sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        most = SLICE_BYTES if pa.types.is_string(texts.type) else SLICE_BYTES // 4
        part = np.cumsum(sizes, dtype=np.int64) // most
        bounds = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
        for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield batch.slice(begin, end - begin)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, sorted, as 64-bit hashes.

    A text with fewer words than a shingle has its whole sequence as its one
    shingle; a text without words has none.
    """
    hashes, bounds = word_hashes(texts)
    weights = mix(np.arange(1, words + 2, dtype=np.uint64)) | np.uint64(1)
    joined = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
    for at in range(words):
        joined += hashes[at:at + len(joined)] * weights[at]
    joined = mix(joined)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - begin >= words:
            yield np.unique(joined[begin:end - words + 1])
        elif end > begin:
            short = np.uint64(end - begin) * weights[words]
            yield mix(np.array([(hashes[begin:end] * weights[:end - begin]).sum(dtype=np.uint64)
                                + short]))
        else:
            yield joined[:0]
