"""Token ids in Arrow files of equal-length sequences, with random access.

``write_token_files`` encodes documents in the order of their ids and packs
the ids of each partition, without gaps, into sequences of one fixed length.
A file is an Arrow IPC file whose record batches hold two fixed-size-list
columns: ``tokens`` (unsigned ids) and ``mask`` (false on the padding that
fills the last sequence of a file).  Every batch but the last has the same
number of sequences, so sequence ``i`` of a memory-mapped file is found by
arithmetic and read without a copy.  A Parquet index beside the files says
which ids belong to which document.

Tasks write under names of their own attempt and report them through the
index, which Spark commits; a file left by a lost or repeated task is named
nowhere and is never read.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ridelake.llm.token_counts import byte_symbols, groups_by_size
from ridelake.session import run_dir
from ridelake.sources.tables import table_path

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 128
REMEMBERED_CHUNKS = 300_000
# Letters of Latin-1, then punctuation other than apostrophes, which may begin an ending such as 's.
WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
SAMPLE_WORDS = ["The", "tokens,", "Straße).", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"]
SYMBOLS = dict(enumerate(byte_symbols()))
# White space to Python's split() but ordinary characters to the tokenizer.
SEPARATORS = "\x1c\x1d\x1e\x1f"
INDEX_SCHEMA = "doc_id long, part int, file string, first long, n_tokens long"


class ChunkEncoder:
    """Encodes texts with the tokenizers library, each distinct chunk once.

    The tokenizer drops white space and splits at it, so the ids of a text
    are those of its space-separated chunks in a row.  Most chunks are a word
    with perhaps punctuation behind it.  If the tokenizer splits there too,
    each distinct word goes to the library's model at once, without the
    normalising and splitting that leave a word in lower case as it is.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.splits_words = not any(map(WORD.fullmatch, (t.content for t in added))) and all(
            self._encode_word(*WORD.fullmatch(w).groups()) == whole
            for w, whole in zip(SAMPLE_WORDS, self._encode(SAMPLE_WORDS)))
        self.pieces.clear()

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), 20_000):
            for found in self.tokenizer.encode_batch_fast(texts[start:start + 20_000],
                                                          add_special_tokens=False):
                yield np.array(found.ids, dtype=self.dtype).tobytes()

    def _encode_word(self, word: str, marks: str) -> bytes:
        """The ids of a word and of the punctuation behind it."""
        word = word.lower()
        ids = self.pieces.get(word)
        if ids is None:
            symbols = word if word.isascii() else word.encode().decode("latin-1").translate(SYMBOLS)
            found = [token.id for token in self.model.tokenize(symbols)]
            ids = self.pieces[word] = array(self.dtype.char, found).tobytes()
        if marks and marks not in self.pieces:
            self.pieces[marks] = next(self._encode([marks]))
        return ids + self.pieces[marks] if marks else ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The packed ids of each text."""
        for remembered in (self.known, self.pieces):
            if len(remembered) > REMEMBERED_CHUNKS:
                remembered.clear()
        chunks = [[t] if any(c in t for c in SEPARATORS) else t.split() for t in texts]
        others = []
        for chunk in set(chain.from_iterable(chunks)) - self.known.keys():
            if self.splits_words and (word := WORD.fullmatch(chunk)):
                self.known[chunk] = self._encode_word(*word.groups())
            else:
                others.append(chunk)
        self.known.update(zip(others, self._encode(others)))
        return [b"".join(map(self.known.__getitem__, c)) for c in chunks]


@lru_cache(maxsize=4)
def chunk_encoder(path: str) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkEncoder(path)


class SequenceFile:
    """Writes a run of ids as sequences of one length, a record batch at a time."""

    def __init__(self, folder: str, name: str, dtype: np.dtype, length: int):
        filesystem, root = pa.fs.FileSystem.from_uri(folder)
        self.length, self.dtype = length, dtype
        self.schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)),
                                 ("mask", pa.list_(pa.bool_(), length))])
        self.sink = filesystem.open_output_stream(f"{root}/{name}")
        self.writer = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[bytes] = []
        self.waiting_bytes = 0

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.waiting_bytes += len(ids)
        if self.waiting_bytes >= 4 * self.length * SEQUENCES_PER_BATCH * self.dtype.itemsize:
            self._flush()

    def _write(self, tokens: np.ndarray, mask: np.ndarray) -> None:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(values), type=field.type)
                   for values, field in zip((tokens, mask), self.schema)]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def _flush(self) -> None:
        ids = np.frombuffer(b"".join(self.waiting), dtype=self.dtype)
        size = self.length * SEQUENCES_PER_BATCH
        whole = len(ids) // size * size
        for start in range(0, whole, size):
            self._write(ids[start:start + size], np.ones(size, dtype=bool))
        self.waiting = [ids[whole:].tobytes()]
        self.waiting_bytes = len(self.waiting[0])

    def close(self) -> None:
        self._flush()
        rest = np.frombuffer(self.waiting[0], dtype=self.dtype)
        if len(rest):
            padding = -len(rest) % self.length
            self._write(np.pad(rest, (0, padding)),
                        np.arange(len(rest) + padding) < len(rest))
        self.writer.close()
        self.sink.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      length: int = SEQUENCE_LENGTH) -> None:
    """Write the ids of all documents, in ascending doc_id order, under ``folder``.

    ``end_id`` closes each document.  Null and empty texts are written as
    that id alone; rows that share a doc_id are all written, ordered by text,
    and a null doc_id comes first.  Other columns are ignored.  An empty
    table writes an empty index.  The tokenizer file must be readable under
    the same path on every node and drop white space between tokens.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, first = chunk_encoder(tokenizer_file), None, 0
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid.uuid4().hex[:12]}.arrow"
        for batch in batches:
            ids = batch.column(0).to_pylist()
            sizes = []
            for group in groups_by_size(batch.column(1).to_pylist()):
                for packed in encoder.encode(group):
                    out = out or SequenceFile(folder, name, encoder.dtype, length)
                    out.add(packed)
                    out.add(end)
                    sizes.append(len(packed) // encoder.dtype.itemsize + 1)
            starts = first + np.r_[0, np.cumsum(sizes, dtype=np.int64)]
            first = int(starts[-1])
            yield pa.record_batch({
                "doc_id": pa.array(ids, pa.int64()), "part": pa.array([part] * len(ids), pa.int32()),
                "file": pa.array([name] * len(ids), pa.string()),
                "first": pa.array(starts[:-1], pa.int64()),
                "n_tokens": pa.array(sizes, pa.int64())})
        if out:
            out.close()

    ordered.mapInArrow(pack, INDEX_SCHEMA).write.parquet(f"{folder}/index")


class SequenceReader:
    """Random access to the ids of one token file."""

    def __init__(self, folder: str, name: str):
        filesystem, root = pa.fs.FileSystem.from_uri(folder)
        path = f"{root}/{name}"
        local = isinstance(filesystem, pa.fs.LocalFileSystem)
        source = pa.memory_map(path) if local else filesystem.open_input_file(path)
        self.file = pa.ipc.open_file(source)
        self.length = self.file.schema.field("tokens").type.list_size

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Tokens (a view of the file's memory) and mask of one sequence."""
        batch = self.file.get_batch(number // SEQUENCES_PER_BATCH)
        at = number % SEQUENCES_PER_BATCH
        return (batch.column("tokens")[at].values.to_numpy(), batch.column("mask")[at].values)

    def ids(self, first: int, count: int) -> Iterator[np.ndarray]:
        """The ids from ``first`` on, in pieces of at most a record batch."""
        size = self.length * SEQUENCES_PER_BATCH
        while count:
            batch, at = divmod(first, size)
            held = self.file.get_batch(batch).column("tokens").flatten().to_numpy()
            piece = held[at:at + count]
            yield piece
            first, count = first + len(piece), count - len(piece)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document's ids back: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it, over all files;
    ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit integers.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    # One row per file, so the window over files stays small.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (index.groupBy("part", "file").agg(F.sum("n_tokens").alias("size"))
             .select("file", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = reader = None
        for batch in batches:
            sums = []
            for file, first, count in zip(*(batch.column(c).to_pylist()
                                            for c in ("file", "first", "n_tokens"))):
                if file != name:
                    name, reader = file, SequenceReader(folder, file)
                crc = 0
                for piece in reader.ids(first, count):
                    crc = zlib.crc32(piece.astype("<u4").tobytes(), crc)
                sums.append(crc)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "file": batch.column("file"),
                "first": batch.column("first"), "n_tokens": batch.column("n_tokens"),
                "ids_crc32": pa.array(sums, pa.int64())})

    read = index.select("doc_id", "file", "first", "n_tokens").mapInArrow(
        check, "doc_id long, file string, first long, n_tokens long, ids_crc32 long")
    return (read.join(files, "file")
            .select("doc_id", (F.col("before") + F.col("first")).alias("start"),
                    "n_tokens", "ids_crc32"))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None,
                   end_id: int = 2) -> DataFrame:
    """Write token files in a new folder of this run and read them back."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"],
                                  "word_bpe_49k.json")
    folder = run_dir(spark, "token-files")
    write_token_files(docs, folder, tokenizer_file, end_id)
    return read_token_files(spark, folder)


def document_token_files(spark: SparkSession, base: str) -> DataFrame:
    """All documents as token files, reported as read back from them."""
    return pack_documents(spark, spark.read.parquet(table_path(base, "documents")))
