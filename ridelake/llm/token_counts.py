"""Token counts of a byte-level BPE vocabulary by rank-synchronous array merging.

A tokenizer file (the JSON form of the ``tokenizers`` library) gives the merge
ranks.  Texts are cut into pieces at word boundaries; the pieces not seen
before are laid out as one ragged array of symbols, and every round applies
the lowest-ranked pair of each piece to all pieces at once, until no pair is
left.  What survives is the number of tokens.  Each Python worker remembers
the counts of recent pieces, so repeated words cost one dictionary lookup.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.sources.tables import table_path

# The word pattern that byte-level BPE vocabularies are built with.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                r"|\s+(?!\S)|\s+")
# A single space between two visible characters always begins a new word.
CUT = re.compile(r" (?<=\S )(?=\S)")
NO_PAIR = np.iinfo(np.int64).max
REMEMBERED_PIECES = 1_000_000
GROUP_CHARS = 2_000_000


def byte_symbols() -> list[str]:
    """The character that stands for each byte value in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from code point 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeTable:
    """Merge ranks of one tokenizer file, and the counts of recent pieces."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.byte_ids = np.array([vocab[c] for c in byte_symbols()], dtype=np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.words = regex.compile(WORD_PATTERN)
        self.starts: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR)

    def count_symbols(self, words: list[str]) -> np.ndarray:
        """Symbols left of each (non-empty) word once no pair can be merged."""
        coded = [w.encode() for w in words]
        sizes = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
        counts = np.zeros(len(coded), dtype=np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(coded), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(coded)), sizes)
        rank = np.full(len(symbols), NO_PAIR)
        inside = np.flatnonzero(owner[:-1] == owner[1:])
        rank[inside] = self._rank(symbols[inside], symbols[inside + 1])
        while len(symbols):
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            length = np.diff(np.r_[first, len(owner)])
            lowest = np.minimum.reduceat(rank, first)
            done = lowest == NO_PAIR
            counts[owner[first[done]]] = length[done]
            if done.any():
                stay = np.repeat(~done, length)
                symbols, owner, rank = symbols[stay], owner[stay], rank[stay]
                lowest, length = lowest[~done], length[~done]
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == np.repeat(lowest, length))
            # In a run such as "aaaa" the pairs overlap: take every other one.
            opens = np.r_[True, np.diff(hits) != 1]
            run_start = np.maximum.accumulate(np.where(opens, hits, 0))
            hits = hits[(hits - run_start) % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            now = hits - np.arange(len(hits))
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            for left in (now, now[now > 0] - 1):
                right = np.minimum(left + 1, len(symbols) - 1)
                paired = (owner[left] == owner[right]) & (left != right)
                rank[left] = np.where(paired, self._rank(symbols[left], symbols[right]), NO_PAIR)
        return counts

    def _learn(self, pieces: list[str]) -> list[int]:
        """Token counts of pieces of text, special strings counting as one token."""
        words: list[str] = []
        ends, fixed = [], []
        for piece in pieces:
            marks = len(self.special.findall(piece)) if self.special else 0
            for part in self.special.split(piece) if marks else (piece,):
                words += self.words.findall(part)
            ends.append(len(words))
            fixed.append(marks)
        distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
        sizes = self.count_symbols(list(distinct))
        each = sizes[np.fromiter((distinct[w] for w in words), dtype=np.int64, count=len(words))]
        total = np.r_[0, np.cumsum(each)]
        ends = np.r_[0, np.array(ends, dtype=np.int64)]
        return (total[ends[1:]] - total[ends[:-1]] + np.array(fixed, dtype=np.int64)).tolist()

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        if len(self.starts) + len(self.pieces) > REMEMBERED_PIECES:
            self.starts.clear()
            self.pieces.clear()
        cut = [CUT.split(t) for t in texts]
        heads = [parts.pop(0) for parts in cut]
        new = list(set(heads) - self.starts.keys())
        self.starts.update(zip(new, self._learn(new)))
        new = list(set(chain.from_iterable(cut)) - self.pieces.keys())
        self.pieces.update(zip(new, self._learn([" " + p for p in new])))
        known = self.pieces.__getitem__
        return [self.starts[head] + sum(map(known, parts)) for head, parts in zip(heads, cut)]


@lru_cache(maxsize=4)
def merge_table(path: str) -> MergeTable:
    """One table per worker process and file."""
    return MergeTable(path)


def groups_by_size(texts: list[str], chars: int = GROUP_CHARS):
    """Slices of a batch that hold about ``chars`` characters each."""
    begin = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= chars:
            yield texts[begin:at + 1]
            begin, size = at + 1, 0
    if begin < len(texts):
        yield texts[begin:]


def token_count(text, tokenizer_file: str):
    """Column: tokens of a text column under a byte-level BPE tokenizer file.

    No begin, end or padding tokens are added; a special string inside a text
    counts as its one token.  Null and empty texts have no tokens.  The file
    must be readable under the same path on every node.
    """
    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        table = merge_table(tokenizer_file)
        whole = texts.fillna("").tolist()
        return pd.Series(list(chain.from_iterable(map(table.count, groups_by_size(whole)))),
                         dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_document_tokens(docs: DataFrame, tokenizer_file: str,
                          token_limit: int = 512) -> DataFrame:
    """Bytes and tokens per document, and whether they exceed a context limit.

    Returns one row per row of ``docs`` (repeated rows stay repeated):
    doc_id, n_bytes, n_tokens, over_limit.  Other columns are ignored; an
    empty table gives an empty result.
    """
    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit("")))
                          .cast("long").alias("n_bytes"),
                          token_count(F.col("text"), tokenizer_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > token_limit)


def document_token_counts(spark: SparkSession, base: str,
                          tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents under the 50k byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(table_path(base, "documents"))
    return count_document_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"))
