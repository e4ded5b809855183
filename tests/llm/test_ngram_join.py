"""Groups of similar documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from basketlens.llm import ngram_join
from basketlens.llm.ngram_join import ngram_jaccard_components


def smallest_reachable(ids: list, links: list[tuple]) -> dict:
    label = {x: x for x in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def compare_all(docs: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, tuple[int, int]]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    grams = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        grams[doc_id] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    order = sorted((x for x in grams if grams[x]), key=lambda x: len(grams[x]))
    links = []
    for i, a in enumerate(order):
        for b in order[i + 1 :]:
            if percent * len(grams[b]) > 100 * len(grams[a]):
                break
            common = len(grams[a] & grams[b])
            if 100 * common >= percent * (len(grams[a]) + len(grams[b]) - common):
                links.append((a, b))
    label = smallest_reachable(list(grams), links)
    return {x: (len(grams[x]), label[x]) for x in grams}


def invented_documents() -> list[tuple[int, str | None]]:
    """Made-up texts: copies with a few changed words, chains of them, odd rows."""
    rng = random.Random(8)
    word = lambda: rng.choice("aBcdéfgh") + str(rng.randrange(40))
    docs: list[tuple[int, str | None]] = []
    for size in (1, 2, 3, 5, 12, 30, 60, 200, 900):
        for _ in range(3):
            words = [word() for _ in range(size)]
            for _ in range(8):
                docs.append((7 * len(docs) + 5, " ".join(words)))
                for _ in range(rng.randrange(1 + size // 40 + (size > 9))):
                    words[rng.randrange(len(words))] = word()
    docs += [(1, None), (2, ""), (3, " \t\n"), (4, docs[30][1].upper().replace("É", "é")), (10**6, "same " * 500), (10**6 + 1, "same " * 40)]
    return docs


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_matches_a_comparison_of_all_pairs(spark, width, percent):
    docs = invented_documents()
    rows = spark.createDataFrame([(*x, 1, "x") for x in docs], "doc_id long, text string, set_id int, component string")
    found = ngram_jaccard_components(rows, width, percent).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == compare_all(docs, width, percent)


def test_groups_of_many_blocks(spark, monkeypatch):
    for name, value in {"BLOCK_SETS": 10, "PILOT_SETS": 2, "FEW": 3}.items():
        monkeypatch.setattr(ngram_join, name, value)
    rng = random.Random(9)
    docs = []
    for _ in range(3):  # chains in which only neighbours are similar
        words = [f"w{rng.randrange(10**6)}" for _ in range(80)]
        for _ in range(60):
            docs.append((len(docs), " ".join(words)))
            for _ in range(rng.randrange(1, 4)):
                words[rng.randrange(80)] = f"w{rng.randrange(10**6)}"
    found = ngram_jaccard_components(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == compare_all(docs, 5, 80)


def test_repeated_and_missing_ids(spark):
    rows = [(5, "a b c d e f"), (5, "a b c d e f"), (5, "other words than those above here"), (None, "a b c d e f"), (9, None), (9, None)]
    found = ngram_jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((x.doc_id or 0, x.n_shingles, x.component_id) for x in found) == [(0, 2, 5), (5, 2, 5), (5, 2, 5), (5, 2, 5), (9, 0, 9), (9, 0, 9)]


def test_rows_without_an_id_link_others(spark):
    words = [f"w{i}" for i in range(60)]
    near = lambda *changed: " ".join("new" + w if i in changed else w for i, w in enumerate(words))
    rows = [(1, near()), (None, near(0, 20)), (2, near(0, 20, 40, 59)), (3, "something else altogether stands here")]
    found = ngram_jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), percent=75).collect()
    assert {x.doc_id: x.component_id for x in found} == {1: 1, None: 1, 2: 1, 3: 3}
    assert compare_all([x for x in rows if x[0]], 5, 75)[2][1] == 2  # without that row they are apart


def test_empty_table(spark):
    assert ngram_jaccard_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0
