"""Finding personal data with voting labellers and a trained span classifier.

Addresses, numbers and keys that match a strict pattern are always found. Text
that only resembles them is a candidate: labellers of three sorts (patterns,
lists of telling words and key beginnings, and the surrounding words) vote on
each candidate. Expectation-maximisation over the counts of vote patterns
estimates how reliable they are, and the resulting probabilities train a linear
classifier that decides on every candidate.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.storage import parallelism, stored
from basketlens.llm.weak_labels import VoteModel, fit_votes
from basketlens.plans.io import table_path

#: Kinds of spans; spans with one start are listed in this order.
KINDS = ("email", "ip", "card", "phone", "secret")
#: Candidates, about, that the classifier is trained on.
TRAINING_SPANS = 20_000
#: Hash places of neighbouring words.
PLACES = 256
#: Length from which on the classifier treats candidates as equally long.
LONG = 128

Span = tuple[int, int, int]  # start, number of the kind, end

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: What resembles personal data, by number of the kind.
_RESEMBLES = {
    3: re.compile(r"(?<![\w+.(-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ -])[0-9]{3,4}[ -][0-9]{3,4}(?![\w-])"),
    4: re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}"),
}
_KEY_SHAPES = re.compile(r"AKIA[0-9A-Z]{16}|[0-9a-f]{16,}|gh[pousr]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]+|sk-[A-Za-z0-9]{20,}")
_TELLING_BEFORE = re.compile(r"(?:password|passwd|pwd|token|secret|key|credential|phone|tel|call|fax|mobile)\W{0,5}$", re.I)
_KEY_STARTS = ("AKIA", "ghp_", "gho_", "xox", "sk-", "eyJ")
_HARMLESS_BEFORE = re.compile(r"(?:version|isbn|issn|licen[cs]e|page|figure|table|chapter|section|sha|commit|md5)\W{0,5}$", re.I)


def _luhn(digits: str) -> bool:
    doubled = (int(x) * 2 for x in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(x - 9 if x > 9 else x for x in doubled)) % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """Spans that match a strict pattern, by start and kind.

    Each kind takes its leftmost matches that don't overlap. Numbers must have
    parts up to 255 (ip), 14 to 19 digits with a valid check digit (card) or 10
    to 15 digits (phone).
    """
    found: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, 0, free))
        at = text.find("@", free)
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            parts = [x.lstrip("0") or "0" for x in m[0].split(".")]
            if all(len(x) <= 3 and int(x) <= 255 for x in parts):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            for m in _PHONE.finditer(text):
                if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                    found.append((m.start(), 3, m.end()))
    return sorted(found)


def _within_word(text: str, span: Span) -> bool:
    """Whether a card number is a stretch of digits next to a letter, as in a long key."""
    start, kind, end = span
    return kind == 2 and " " not in text[start:end] and (text[max(0, start - 1) : start] + text[end : end + 1]).upper().isupper()


def candidate_spans(text: str, certain: list[Span]) -> list[Span]:
    """Spans that resemble personal data and overlap no certain one.

    Digits within a word that happen to make a valid card number don't rule
    out the word.
    """
    if not _DIGIT.search(text):
        return []
    taken, found = [x for x in certain if not _within_word(text, x)], []
    for kind, pattern in _RESEMBLES.items():
        for m in pattern.finditer(text):
            if _DIGIT.search(m[0]) and (kind != 4 or re.search("[A-Za-z]", m[0])):
                found.append((m.start(), kind, m.end()))
    if not found:
        return found
    ends = np.maximum.accumulate([x[2] for x in taken]) if taken else np.zeros(0, int)
    starts = np.array([x[0] for x in taken], int)
    before = np.searchsorted(starts, [x[2] for x in found])  # certain spans that start before the end
    return sorted(x for x, n in zip(found, before) if not n or ends[n - 1] <= x[0])


def span_votes(text: str, span: Span) -> list[int]:
    """One vote per labeller: 1 for personal data, -1 against, 0 for neither."""
    start, kind, end = span
    value, before = text[start:end], text[max(0, start - 24) : start]
    letters, digits = sum(map(str.isalpha, value)), sum(map(str.isdigit, value))
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(value, value[1:]))
    pattern = 1 if kind == 3 or _KEY_SHAPES.fullmatch(value) else 0
    listed = 1 if value.startswith(_KEY_STARTS) or _TELLING_BEFORE.search(before) else 0
    context = -1 if _HARMLESS_BEFORE.search(before) else 0
    mixture = 0 if kind == 3 else 1 if turns >= 3 or len(set(value)) >= 14 else -1
    wordlike = -1 if letters > 3 * digits and turns <= 2 else 0
    return [pattern, listed, context, mixture, wordlike]


def span_features(text: str, span: Span, votes: list[int]) -> np.ndarray:
    """Votes, shape and hashed neighbouring words of a candidate."""
    start, kind, end = span
    value = text[start:end]
    length = min(len(value), LONG)
    shape = [kind == 3, kind == 4, length / 64, sum(map(str.isdigit, value)) / len(value), len(set(value)) / length, value.isupper()]
    out = np.zeros(len(votes) + len(shape) + PLACES)
    out[: len(votes) + len(shape)] = [*votes, *shape]
    for side, words in (("<", text[max(0, start - 24) : start].split()[-1:]), (">", text[end : end + 24].split()[:1])):
        for word in words:
            out[len(votes) + len(shape) + zlib.crc32(f"{side}{word.lower()}".encode()) % PLACES] = 0.3
    return out


def _texts(batch: pa.RecordBatch):
    for i in range(len(batch)):  # one text at a time, however long
        yield batch["text"][i].as_py() or ""


def _vote_patterns(batches):
    for batch in batches:
        votes = [span_votes(text, x) for text in _texts(batch) for x in candidate_spans(text, certain_spans(text))]
        if votes:
            rows, counts = np.unique(votes, axis=0, return_counts=True)
            yield pa.record_batch({"votes": pa.array(rows.tolist(), pa.list_(pa.int64())), "n": counts})


def _examples(model: VoteModel, share: float):
    def run(batches):
        for batch in batches:
            features, votes = [], []
            for text in _texts(batch):
                for span in candidate_spans(text, certain_spans(text)):
                    if zlib.crc32(f"{span}{text[span[0] : span[2]]}".encode()) < share * 2**32:
                        votes.append(span_votes(text, span))
                        features.append(span_features(text, span, votes[-1]).tolist())
            if votes:
                yield pa.record_batch({"features": pa.array(features, pa.list_(pa.float64())), "personal": model.posterior(np.array(votes))})
    return run


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets.

    Overlapping spans are masked as one, under the kind of the first.
    """
    parts, upto = [], 0
    for start, kind, end in sorted(spans):
        if start >= upto:
            parts += [text[upto:start], f"<{KINDS[kind]}>"]
        upto = max(upto, end)
    return "".join([*parts, text[upto:]])


def _found(weights: np.ndarray, intercept: float, mask: bool):
    def run(batches):
        for batch in batches:
            all_spans, texts = [], []
            for text in _texts(batch):
                certain = certain_spans(text)
                more = [x for x in candidate_spans(text, certain) if span_features(text, x, span_votes(text, x)) @ weights + intercept >= 0] if len(weights) else []
                all_spans.append([{"kind": KINDS[k], "start": s, "end": e, "certain": c} for s, k, e, c in sorted([(*x, True) for x in certain] + [(*x, False) for x in more])])
                if mask:
                    texts.append(masked(text, certain + more))
            columns = {"record": batch["record"], "spans": pa.array(all_spans, SPANS)}
            if mask:
                columns["text"] = pa.compute.if_else(batch["text"].is_null(), None, pa.array(texts, pa.string()))
            yield pa.record_batch(columns)
    return run


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())]))


def find_personal_data(docs: DataFrame, mask: bool = False, training_spans: int = TRAINING_SPANS) -> DataFrame:
    """Add to each document the spans that hold personal data.

    Returns ``record`` (the input row without its text, as a struct) and
    ``spans``: an array of ``kind`` (one of KINDS), ``start`` and ``end`` in
    code points, end exclusive, and ``certain`` (true for strict patterns).
    With ``mask``, also ``text`` with the spans masked (see :func:`masked`).
    Certain spans of different kinds may overlap, and a key may hold a card number. Labeller reliabilities come
    from all documents; the classifier is trained on about ``training_spans``
    candidates. Null and empty texts have no spans; an empty table gives an
    empty result.
    """
    text = F.col("text").cast("string").alias("text")
    patterns = docs.select(text).mapInArrow(_vote_patterns, "votes array<long>, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    weights, intercept = np.zeros(0), 0.0
    if patterns:  # at most one row per combination of votes
        counts = np.array([x.n for x in patterns])
        model = fit_votes(np.array([x.votes for x in patterns]), counts)
        examples = stored(docs.select(text).mapInArrow(_examples(model, training_spans / counts.sum()), "features array<double>, personal double"), "span-examples")
        both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("personal").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("personal")).alias("weight"))))
        training = examples.select(array_to_vector("features").alias("features"), both.alias("x")).select("features", "x.label", (F.col("x.weight") + 1e-6).alias("weight"))
        fitted = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=40).fit(training.coalesce(parallelism(docs.sparkSession)))
        weights, intercept = fitted.coefficients.toArray(), fitted.intercept
    rows = docs.select(F.struct(*(F.col(f"`{x}`") for x in docs.columns if x != "text")).alias("record"), text)
    spans = "array<struct<kind: string, start: bigint, end: bigint, certain: boolean>>"
    return rows.mapInArrow(_found(weights, intercept, mask), f"record {rows.schema['record'].dataType.simpleString()}, spans {spans}{', text string' if mask else ''}")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def documents_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of certain spans and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = find_personal_data(docs)
    certain = F.filter("spans", lambda x: x.certain)
    count = lambda kind: F.size(F.filter(certain, lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in KINDS[:4]]
    return found.select("record.doc_id", *counts, F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
