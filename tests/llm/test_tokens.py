"""Token counts and token files against the tokenizers library itself."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridelake.llm.token_counts import count_document_tokens, merge_table
from ridelake.llm.token_files import (ChunkEncoder, SequenceReader, chunk_encoder,
                                      read_token_files, write_token_files)

SCHEMA = "doc_id long, text string, n_tokens string, file string"
PIECES = ["a", "aa", " ", "  ", "\n", "\t", "'s", "'", "ll", "é", "ß", "😀", "1", "٣", "Σ", "İ",
          "<|endoftext|>", "\x1c", "\x85", "\xa0", " ", "the", "%%%", "!", "\u0301", "中文",
          "\r\n", "<|", "x" * 30]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 25))) for _ in range(3000)] + [
        "a" * 20_001, "".join(rng.choices("abcdefgh", k=30_000))]


@pytest.fixture(scope="module")
def rows(spark, odd_texts):
    data = [(i, t, "x", "y") for i, t in enumerate(odd_texts[:200])]
    data += [(500, None, None, None), (501, "", None, None), (7, odd_texts[7], "x", "y"),
             (None, "no id", None, None)]
    return spark.createDataFrame(data, SCHEMA).repartition(3)


def tokenizer(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, Tokenizer.from_file(path)


def ids_of(library, texts):
    return [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_merging_counts_like_the_library(odd_texts):
    path, library = tokenizer("byte_bpe_50k.json")
    assert merge_table(path).count(odd_texts) == [len(i) for i in ids_of(library, odd_texts)]


def test_counts_per_document(rows):
    path, library = tokenizer("byte_bpe_50k.json")
    got = count_document_tokens(rows, path, token_limit=10).collect()
    assert len(got) == rows.count()
    expected = {r.doc_id: r.text or "" for r in rows.collect()}
    for row in got:
        text = expected[row.doc_id]
        tokens = len(ids_of(library, [text])[0])
        assert tuple(row) == (row.doc_id, len(text.encode()), tokens, tokens > 10)
    assert count_document_tokens(rows.limit(0), path).count() == 0


def test_chunks_encode_like_whole_texts(odd_texts):
    path, library = tokenizer("word_bpe_49k.json")
    encoder = chunk_encoder(path)
    got = [np.frombuffer(b, encoder.dtype).tolist() for b in encoder.encode(odd_texts)]
    assert got == ids_of(library, odd_texts)


def test_words_apart_from_punctuation_encode_like_whole_texts(monkeypatch):
    path, library = tokenizer("word_bpe_49k.json")
    encoder = ChunkEncoder(path)
    texts = [w + end for w in ("Word", "wORD", "Élan", "straße", "ÿ", "l'été", "Ωmega", "a<|endoftext|>")
             for end in ("", ",", "...", ")!?", "'s", ",'s", "_", "\u0301", "=\u0338", ",b")]
    whole = []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda chunks: encode(whole.extend(chunks) or chunks))
    got = [np.frombuffer(b, encoder.dtype).tolist() for b in encoder.encode(texts)]
    assert got == ids_of(library, texts)
    assert not {"Word", "Word,", "wORD...", "Élan)!?", "straße"} & set(whole)


def test_files_round_trip_in_document_order(spark, rows, tmp_path):
    path, library = tokenizer("word_bpe_49k.json")
    write_token_files(rows, f"file://{tmp_path}", path, end_id=2, length=8)
    got = sorted(read_token_files(spark, f"file://{tmp_path}").collect(), key=lambda r: r.start)
    ordered = sorted(((r.doc_id is not None, r.doc_id, r.text or "") for r in rows.collect()))
    start = 0
    for row, (_, doc_id, text) in zip(got, ordered, strict=True):
        ids = np.array(ids_of(library, [text])[0] + [2], dtype="<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_sequences_are_read_at_random(spark, tmp_path):
    path, library = tokenizer("word_bpe_49k.json")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        docs = spark.range(700).selectExpr("id AS doc_id", "concat('trip ', id) AS text")
        write_token_files(docs, str(tmp_path), path, end_id=2, length=4)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    name = next(n for n in os.listdir(tmp_path) if n.endswith(".arrow"))
    every = sum((i + [2] for i in ids_of(library, [f"trip {i}" for i in range(700)])), [])
    reader = SequenceReader(str(tmp_path), name)
    for number in (0, 129, 400, (len(every) - 1) // 4):
        tokens, mask = reader.sequence(number)
        held = every[4 * number:4 * number + 4]
        assert tokens.tolist()[:len(held)] == held
        assert mask.to_pylist() == [True] * len(held) + [False] * (4 - len(held))


def test_empty_table_writes_an_empty_index(spark, rows, tmp_path):
    path, _ = tokenizer("word_bpe_49k.json")
    write_token_files(rows.limit(0), str(tmp_path), path, end_id=2)
    assert read_token_files(spark, str(tmp_path)).count() == 0
