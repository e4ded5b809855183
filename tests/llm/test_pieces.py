"""Piece encoding against a plain Viterbi search, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from basketlens.llm.encoding import tokenizer_path
from basketlens.llm.pieces import MARK, DoubleArrayTrie, PieceModel, document_pieces, encode_pieces, load_pieces

BYTES = [f"<0x{b:02X}>" for b in range(256)]


def small_model() -> tuple[PieceModel, dict[str, float]]:
    rng = random.Random(3)
    pieces = {MARK, "a", "b", "é", MARK * 2, MARK + "a", "ab", "ba", "abab", "éa", MARK + "bab", "bb", MARK + "éa"}
    scores = {p: -rng.uniform(1, 9) for p in sorted(pieces)}
    return PieceModel(["<unk>", *BYTES, *scores], [None] * 257 + list(scores.values())), scores


def best_score(text: str, scores: dict[str, float], unknown: float) -> float:
    text = MARK + text.replace(" ", MARK)
    best = [0.0] + [-np.inf] * len(text)
    for i in range(len(text)):
        best[i + 1] = max(best[i + 1], best[i] + unknown)
        for piece, score in scores.items():
            if text.startswith(piece, i):
                best[i + len(piece)] = max(best[i + len(piece)], best[i] + score)
    return best[-1]


def test_finds_the_likeliest_split():
    model, scores = small_model()
    rng = random.Random(4)
    texts = ["".join(rng.choice(["a", "b", "é", " ", "a", "b"]) for _ in range(rng.randrange(1, 30))) for _ in range(300)]
    texts += ["".join(rng.choice(["a", "b", "é", "\n", "汉"]) for _ in range(400)) for _ in range(5)]
    [(_, counts, ids)] = model.encode(pa.array(texts))
    assert [x.decode() for x in model.decode(counts, ids).to_pylist()] == texts
    byte = ids - 1  # byte pieces follow <unk>; the first of a character costs as much as an unknown one
    cost = np.where(byte >= 256, model.scores[ids], np.where((byte & 0xC0) == 0x80, 0, model.unknown))
    for text, n, end in zip(texts, counts, np.cumsum(counts)):
        assert abs(cost[end - n : end].sum() - best_score(text, scores, model.unknown)) < 1e-6


def test_trie_holds_exactly_its_strings():
    strings = [b"a", b"ab", b"abc", b"\xff", b"\x00z", b"b"]
    trie = DoubleArrayTrie(strings)

    def find(string: bytes) -> int:
        state = 0
        for byte in string:
            target = trie.base[state] + byte
            if trie.check[target] != state or trie.base[state] == 0:
                return -1
            state = target
        return trie.value[state]

    assert [find(x) for x in strings] == list(range(6))
    assert [find(x) for x in (b"ac", b"z", b"\xff\xff", b"\x00")] == [-1] * 4


def test_all_texts_are_restored(spark):
    texts = ["", None, " ", "  two  spaces ", "tab\tline\n\nend\r\n", "▁ mark", "\x00null\x00", "汉字 and 😀 é", "x" * 50_000, "word " * 30_000, "<0x41><s>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids", "2 as n_ids")
    found = encode_pieces(docs, load_pieces(tokenizer_path("piece_bpe_32k.model"))).orderBy("doc_id").collect()
    assert all(x.restored for x in found) and [len(x.ids) == x.n_ids for x in found] == [True] * len(texts)
    assert [x.n_ids for x in found[:3]] == [0, 0, 1]
    assert encode_pieces(docs.limit(0), small_model()[0]).count() == 0


def test_documents_come_with_their_pieces(spark, tmp_path):
    spark.createDataFrame([(1, "two words"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    one, two = document_pieces(spark, str(tmp_path)).orderBy("doc_id").collect()
    model = load_pieces(tokenizer_path("piece_bpe_32k.model"))
    assert model.decode(np.array([one.n_ids]), np.array(one.ids)).to_pylist() == [b"two words"]
    assert two.ids == []
