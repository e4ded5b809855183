"""License notices and phrases against a plain comparison of all blocks."""

from __future__ import annotations

import random
import re

from basketlens.llm import licenses
from basketlens.llm.licenses import NOTICES, PHRASES, REACHES, license_blocks, scan_licenses


def split(text) -> list[str]:
    lower = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def compare_all_blocks(text, percent=90) -> set[tuple]:
    words, found = split(text), set()
    for label, wording in NOTICES:
        notice = split(wording)
        reach = next(r for r in REACHES if len(notice) <= r + 1)
        for first in range(0, max(len(words) - reach, 1), reach):
            shared = len(set(notice) & set(words[first : first + 2 * reach]))
            if words and 100 * shared >= percent * len(set(notice)):
                found.add((first, 2 * reach, label, round(shared / len(set(notice)), 9)))
    return found


def invented_texts() -> list:
    """Texts made up for the test: notices whole, with changed words, and apart."""
    rng = random.Random(4)
    filler = "the shop sells mit und license of a is gift to under with software any Straße 10 x y z".split()
    texts = [None, "", " .,\n", "CC BY", "cc by cc-by", "General  Public\nLicense", "all rights Reserved. All rights reserved",
             "cc byé", "CC BY-NC 4.0", "licensed under cc by nc 4 0", "ALL RIGHTS", "İ all rights reserved"]
    for label, wording in NOTICES * 6:
        words = wording.split()
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            words[rng.randrange(len(words))] = "other"
        before, after = ([rng.choice(filler) for _ in range(rng.choice([0, 3, 20, 200]))] for _ in range(2))
        texts.append(" ".join(before + words + after))
    return texts + ["word " * 30_000 + "Released under the MIT License."]


def test_blocks_match_a_comparison_with_every_notice(spark):
    texts = invented_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: set() for i in range(len(texts))}
    for x in license_blocks(docs).collect():
        block = (x.first_word, x.n_words, x.label, round(x.containment, 9))
        found[x.doc_id].add(block)
    assert found == {i: compare_all_blocks(text) for i, text in enumerate(texts)}
    assert sum(map(bool, found.values())) > len(NOTICES)


def test_documents_match_plain_counts(spark):
    texts = invented_texts()
    docs = spark.createDataFrame([(i, x, "z") for i, x in enumerate(texts)], "doc_id long, text string, labels string")
    for x in scan_licenses(docs).collect():
        words, places, base = split(texts[x.doc_id]), [], set()
        for phrase, label in PHRASES:
            parts = phrase.split()
            at = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
            places, base = places + at, base | ({label} if at else set())
        blocks = compare_all_blocks(texts[x.doc_id])
        assert (x.n_words, x.n_base) == (len(words), len(places)), x
        assert (x.first_word, x.last_word) == ((min(places), max(places)) if places else (None, None))
        assert x.base_labels == ",".join(sorted(base)) and x.labels == ",".join(sorted(base | {b[2] for b in blocks}))
        assert abs(x.score - (1 if base else max((b[3] for b in blocks), default=0))) < 1e-6


def test_repeated_and_missing_ids_and_empty_table(spark):
    text = "Released under the MIT License."
    docs = spark.createDataFrame([(3, text), (3, text), (3, "b"), (None, text), (None, None)], "doc_id long, text string")
    found = sorted((x.doc_id or 0, x.labels) for x in scan_licenses(docs).collect())
    assert found == [(0, ""), (0, "mit"), (3, ""), (3, "mit"), (3, "mit")]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_main_path_has_no_python(spark):
    docs = spark.createDataFrame([(1, "x")], "doc_id long, text string").selectExpr("doc_id", "text")
    plan = licenses.scan_licenses(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "InArrow" not in plan and "InPandas" not in plan
