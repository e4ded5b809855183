"""Personal data against the patterns themselves, and masking.

All addresses, numbers and keys here are made up for the test.
"""

from __future__ import annotations

import random
import re

from basketlens.llm.personal_data import KINDS, certain_spans, find_personal_data, masked

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def valid(kind: int, text: str) -> bool:
    digits = [int(x) for x in text if x in "0123456789"]
    if kind == 1:
        return all(int(x) <= 255 for x in text.split("."))
    if kind == 2:
        doubled = [sum(divmod(2 * x, 10)) if i % 2 else x for i, x in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 10 <= len(digits) <= 15


def plain_search(text: str) -> list[tuple[int, int, int]]:
    return sorted((m.start(), kind, m.end()) for kind, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(kind, m[0]))


def test_certain_spans_match_the_patterns():
    rng = random.Random(1)
    parts = ["a", "b.c", "@", "@x.org", ".", "-", "+", " ", "1", "25", "300", "4111 1111 1111 1111", "+44 20 7946 0958", "10.0.0.1", "é", "(", ")", "%", "\n", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert certain_spans(text) == plain_search(text), text


def test_very_long_runs_of_digits():
    cases = {
        "0" * 6000 + ".1.1.1": [(0, 1, 6006)],
        "1" * 6000 + ".1.1.1": [],
        "1.1.1." + "0" * 6000 + "7 8.8.8." + "9" * 5000: [(0, 1, 6007)],
        "+" + "1" * 9000: [],
        "4" * 7000: [],
    }
    for text, spans in cases.items():
        assert certain_spans(text) == spans


def test_documents(spark):
    key = "ghp_" + "a1B2c3D4e5F6" * 3
    texts = [f"mail me@shop.example or call (020) 7946 0958, token {key} today {i}" for i in range(40)]
    texts += ["an ordinary sentence about chapter 12"] * 40 + [None, "", "+1 202 555 0147 " * 5000]
    docs = spark.createDataFrame([(i, x, "x") for i, x in enumerate(texts)], "doc_id long, text string, spans string")
    found = {x.record.doc_id: x for x in find_personal_data(docs, mask=True).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row = found[i]
        assert row.record.spans == "x"
        assert [(s.start, KINDS.index(s.kind), s.end) for s in row.spans if s.certain] == plain_search(text or "")
    assert found[3].text == "mail <email> or call <phone>, token <secret> today 3"
    assert found[50].text == texts[50] and found[80].text is None and found[81].text == ""
    assert found[82].text == "<phone> " * 5000


def test_keys_of_any_length_are_found(spark):
    rng = random.Random(3)
    made_up = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    safe = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_"
    texts = [f"token {made_up('0123456789abcdef', n)} today" for n in (32, 64, 128, 129, 256, 4096) for _ in range(10)]
    texts += [f"key eyJ{made_up(safe, 20)}.eyJ{made_up(safe, 300)}.{made_up(safe, 342)} today" for _ in range(10)]
    texts += [f"see chapter on-the-well-known-habits-of-birds-{i} today" for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {x.record.doc_id: x.text for x in find_personal_data(docs, mask=True).collect()}
    assert any(certain_spans(x) for x in texts[:60])  # digits within a key that make a valid card number
    for i in range(60):
        assert found[i] == "token <secret> today", texts[i]
    for i in range(60, 70):
        assert found[i] == "key <secret>.<secret>.<secret> today", texts[i]
    assert [found[i] for i in range(70, 130)] == texts[70:]


def test_overlapping_spans_are_masked_once():
    assert masked("ab cd ef", [(3, 1, 5), (0, 0, 4)]) == "<email> ef"


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
