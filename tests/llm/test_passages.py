"""Repeated passages against a plain search over small documents."""

from __future__ import annotations

import hashlib
import random
import re

from basketlens.llm.passages import remove_repeated_passages, words_digest


def plain_search(docs: list[tuple[int, str | None]], width: int) -> dict[int, tuple[int, int, str]]:
    seen, gone, words = set(), {}, {}
    for doc_id, text in sorted(docs, key=lambda x: x[0]):
        words[doc_id] = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone[doc_id] = set()
        for i in range(len(words[doc_id]) - width + 1):
            window = tuple(words[doc_id][i : i + width])
            if window in seen:
                gone[doc_id].update(range(i, i + width))
            seen.add(window)
    kept = {k: " ".join(w for i, w in enumerate(v) if i not in gone[k]) for k, v in words.items()}
    return {k: (len(v), len(gone[k]), hashlib.sha256(kept[k].encode()).hexdigest()) for k, v in words.items()}


def invented_documents() -> list[tuple[int, str | None]]:
    """Made-up texts with shared passages, copies and odd rows."""
    rng = random.Random(5)
    word = lambda: rng.choice(["on", "An", "ünd", "la", "the", "x"]) + rng.choice(["a", "b", "é", "", "."]) + str(rng.randrange(9))
    shared = [[word() for _ in range(rng.randrange(8, 60))] for _ in range(6)]
    docs: list[tuple[int, str | None]] = []
    for i in range(80):
        words = [word() for _ in range(rng.randrange(40))]
        for passage in rng.sample(shared, rng.randrange(3)):
            cut = rng.randrange(5)
            at = rng.randrange(len(words) + 1)
            words[at:at] = passage[cut:]
        docs.append((i * 3, rng.choice([" ", "\n", "  \t"]).join(words)))
    docs += [(1000, docs[7][1]), (1001, docs[7][1]), (1002, None), (1003, ""), (1004, " \n "), (1005, "again " * 70), (1006, "two words")]
    return docs


def test_matches_a_plain_search(spark):
    docs = invented_documents()
    for width in (8, 20):
        found = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), width)
        found = found.select("record.doc_id", "n_words", "n_removed", words_digest(found.text)).collect()
        assert {r[0]: tuple(r[1:]) for r in found} == plain_search(docs, width)


def test_repeated_ids_clashing_columns_and_long_text(spark):
    long = " ".join(f"w{i}" for i in range(300_000))
    rows = [(1, "a b c d e f g h", 7, "x"), (1, "a b c d e f g h", 7, "x"), (None, "a b c d e f g h", 8, None), (2, long, 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block long, record string")
    found = remove_repeated_passages(docs, 6).orderBy("record.block", "n_removed").collect()
    assert [(r.record.block, r.n_words, r.n_removed) for r in found] == [(7, 8, 0), (7, 8, 8), (8, 8, 8), (9, 300_000, 0)]
    assert found[3].text == long


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string"), 20).count() == 0
