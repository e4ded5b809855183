"""Encoding, token files and packing against the tokenizers library itself."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from basketlens.llm import packing
from basketlens.llm.encoding import encoder, tokenizer_path
from basketlens.llm.packing import best_fit_decreasing, pack_documents, sequences_needed
from basketlens.llm.storage import shared_folder
from basketlens.llm.token_files import read_token_documents, read_token_file, write_token_files


def invented_texts() -> list[str | None]:
    """Made-up texts of many scripts, marks and kinds of white space."""
    rng = random.Random(6)
    parts = ["word", "Don't", "it's", " ", "  ", "\n\n", "\t", "\r\n", "é", "naïve", "汉字", "😀", "42", "3.14", "...", "(a)", " ", " ", "\x1c", "_x_", "don’t", "İ", "é", "'s", "<|endoftext|>", "ß"]
    texts: list[str | None] = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(300)]
    return texts + [None, "", " ", "long " * 20_000, "x" * 3000]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_same_ids_as_for_whole_texts(name, special_as_text):
    texts = invented_texts()
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = special_as_text
    whole = [tokenizer.encode(x or "", add_special_tokens=False).ids for x in texts]
    for first, counts, ids in encoder(tokenizer_path(name), special_as_text).encode(pa.array(texts)):
        ends = np.cumsum(counts)
        assert [ids[e - n : e].tolist() for e, n in zip(ends, counts)] == whole[first : first + len(counts)]


def test_token_files_hold_all_documents_in_order(spark):
    texts = invented_texts()
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    rows = [(i * 7 % 1009, x, 1) for i, x in enumerate(texts)]
    folder = shared_folder(spark, "tokens")
    files = write_token_files(spark.createDataFrame(rows, "doc_id long, text string, start int"), folder, tokenizer_path("byte_bpe_50k.json"), 0)
    start, wanted = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda x: x[0]):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        wanted.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    assert sorted(tuple(x) for x in read_token_documents(files).collect()) == wanted
    some = {x[0]: x[2] for x in wanted[10:200:50]}
    found = {int(d): int(n) for x in files.collect() for docs, counts, _ in read_token_file(x.file, some) for d, n in zip(docs, counts)}
    assert found == some


def test_damaged_file_is_noticed(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words to write down"), (None, "x"), (1, "x")], "doc_id long, text string").coalesce(1)
    files = write_token_files(docs, str(tmp_path / "files"), tokenizer_path("byte_bpe_50k.json"), 0)
    assert sorted((x.doc_id or 0) for x in read_token_documents(files).collect()) == [0, 1, 1]
    path = files.first().file
    raw = bytearray(open(path, "rb").read())
    raw[20] ^= 1  # corrupted on purpose
    open(path, "wb").write(raw)
    with pytest.raises(Exception):
        list(read_token_file(path))


def test_packing_is_gapless_and_close_to_the_bound(spark):
    texts = invented_texts() * 3
    tokenizer = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    rows = [(i, x, "x") for i, x in enumerate(texts)]
    found = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, piece string"), tokenizer_path("word_bpe_49k.json"), capacity=512).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for x in found:
        pieces[x.doc_id].append((x.piece, x.start, x.length, x.ids_crc32))
        sequences[x.sequence_id].append((x.offset, x.length))
    for doc_id, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert sorted(pieces[doc_id]) == [(i, s, len(ids[s : s + 512]), crc(ids[s : s + 512])) for i, s in enumerate(range(0, len(ids), 512))]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 512
    assert len(sequences) <= 1.01 * sequences_needed(np.array([x.length for x in found]), 512) + 1


@pytest.mark.parametrize("low,high", [(1, 1000), (250, 520), (330, 340)])
def test_partitions_exchange_pieces_until_the_bound(spark, monkeypatch, low, high):
    lengths = np.random.default_rng(low).integers(low, high, 3000)
    pieces = spark.createDataFrame([(i, 0, 0, int(n), i) for i, n in enumerate(lengths)], packing.PIECES)
    monkeypatch.setattr(packing, "PARTITION_PIECES", 200)
    found = packing.pack_pieces(pieces, 1000).collect()
    _, _, alone = best_fit_decreasing(lengths, 1000)
    sequences = defaultdict(int)
    for x in found:
        sequences[x.sequence_id] += x.length
    assert sorted(x.doc_id for x in found) == list(range(3000)) and max(sequences.values()) <= 1000
    assert len(sequences) <= len(alone) * 1.005 + 1


def test_rows_without_or_with_equal_ids_are_packed(spark):
    docs = spark.createDataFrame([(None, "a b"), (1, None), (1, "c"), (1, "c")], "doc_id long, text string")
    found = pack_documents(docs, tokenizer_path("word_bpe_49k.json")).collect()
    assert sorted((x.doc_id or 0, x.length) for x in found) == [(0, 3), (1, 1), (1, 2), (1, 2)]


def test_bound_holds_for_known_packings():
    assert sequences_needed(np.array([6, 6, 6, 4]), 10) > 2
    rng = np.random.default_rng(1)
    for _ in range(20):
        lengths = rng.integers(1, 101, 200)
        _, _, left = best_fit_decreasing(lengths, 100)
        assert sequences_needed(lengths, 100) <= len(left) + 1e-9 and (left >= 0).all()


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pack_documents(none, tokenizer_path("word_bpe_49k.json")).count() == 0
    assert read_token_documents(write_token_files(none, shared_folder(spark, "tokens"), tokenizer_path("byte_bpe_50k.json"), 0)).count() == 0
