"""A quality classifier trained without labels.

Simple labellers each recognise one sign of worthless text, such as shouting or
repeated words. They overlap and err. Expectation-maximisation over the counts
of their vote patterns estimates how reliable each one is, and the resulting
probabilities train a linear model on hashed character sequences, which then
judges every document, also where no labeller speaks up.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.storage import parallelism, stored
from basketlens.llm.weak_labels import VoteModel, fit_votes
from basketlens.llm.words import Words, text_slices, window_hashes
from basketlens.plans.io import table_path

#: Hash places of three-byte sequences.
PLACES = 1024
#: The linear model judges character frequencies, which say little about a short
#: text. The labellers' odds therefore count as much as this many words.
PRIOR_WORDS = 10
#: Documents, about, that the linear model is trained on.
TRAINING_DOCUMENTS = 10_000

_KIND = np.zeros(256, np.int64)  # 1 capital, 2 small letter, 3 sentence mark, 4 other mark, 5 digit
_KIND[65:91], _KIND[97:123], _KIND[48:58] = 1, 2, 5
_KIND[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = 4
_KIND[[ord(x) for x in ".,;:'\"-()?"]] = 3

#: Each sign of worthless text with the share from which its labeller votes.
SIGNS = {
    "capitals among ASCII letters": 0.5,
    "words that end in an unusual mark": 0.25,
    "unusual marks among characters": 0.06,
    "words without letters or digits": 0.15,
    "words that repeat the one before": 0.15,
    "share of the commonest word": 0.3,
    "word pairs that stood before": 0.5,
}


def _equal_runs(values: np.ndarray, row: np.ndarray) -> np.ndarray:
    """First places of equal values within each row, once values are sorted."""
    values = values[np.lexsort((values, row))]
    new = np.ones(len(row), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return np.flatnonzero(new)


def text_signs(words: Words) -> np.ndarray:
    """The shares named in SIGNS, one row per text."""
    n = len(words.count)
    row, size = words.row, np.maximum(words.count, 1)
    byte_row = np.repeat(np.arange(n), np.diff(words.offsets))
    kind = _KIND[words.data]
    counts = np.bincount(byte_row * 6 + kind, minlength=6 * n).reshape(n, 6)
    per_word = lambda flag: np.bincount(row[flag], minlength=n) / size
    marked = kind[words.end - 1] == 4 if len(row) else np.zeros(0, bool)
    plain = np.concatenate([[0], np.cumsum((kind == 3) | (kind == 4))])
    bare = plain[words.end] - plain[words.start] == words.end - words.start
    hashed = words.hashes(lower_ascii=True)
    again = np.zeros(len(row), bool)
    again[1:] = (hashed[1:] == hashed[:-1]) & (row[1:] == row[:-1])
    runs = _equal_runs(hashed, row)
    most = np.zeros(n)
    np.maximum.at(most, row[runs], np.diff(np.append(runs, len(row))))
    pairs = _equal_runs(window_hashes(hashed, 2), row[1:])
    return np.stack([
        counts[:, 1] / (counts[:, 1] + counts[:, 2] + 5),  # a few letters are not shouting
        per_word(marked),
        counts[:, 4] / np.maximum(np.diff(words.offsets), 1),
        per_word(bare),
        per_word(again),
        np.where(words.count >= 20, most / size, 0),
        np.where(words.count >= 20, 1 - np.bincount(row[1:][pairs], minlength=n) / size, 0),
    ], 1)


def sign_votes(signs: np.ndarray) -> np.ndarray:
    return (signs >= list(SIGNS.values())).astype(np.int64)


def text_features(words: Words, signs: np.ndarray) -> np.ndarray:
    """Root frequencies of hashed three-byte sequences, then the signs."""
    n, data = len(words.count), words.data.astype(np.int64)
    place = (data[:-2] * 961 + data[1:-1] * 31 + data[2:]) * 40503 >> 6 & PLACES - 1
    row = np.repeat(np.arange(n), np.diff(words.offsets))
    inside = row[2:] == row[:-2]
    counts = np.bincount((row[2:] * PLACES + place)[inside], minlength=n * PLACES).reshape(n, PLACES)
    return np.hstack([np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)), np.sqrt(signs)])


def _vote_patterns(batches):
    """How many texts got each combination of votes, as a number in base two."""
    for batch in batches:
        for first, end in text_slices(batch["text"]):
            words = Words(batch["text"].slice(first, end - first))
            pattern = sign_votes(text_signs(words)) @ (1 << np.arange(len(SIGNS)))
            names, counts = np.unique(pattern[words.count > 0], return_counts=True)
            yield pa.record_batch({"pattern": names, "n": counts})


def _votes_of(patterns: np.ndarray) -> np.ndarray:
    return patterns[:, None] >> np.arange(len(SIGNS)) & 1


def _examples(model: VoteModel):
    def run(batches):
        for batch in batches:
            for first, end in text_slices(batch["text"]):
                words = Words(batch["text"].slice(first, end - first))
                signs = text_signs(words)
                used = words.count > 0
                features = text_features(words, signs)[used]
                ends = pa.array(np.arange(len(features) + 1) * features.shape[1], pa.int32())
                yield pa.record_batch({"features": pa.ListArray.from_arrays(ends, pa.array(features.ravel())), "worthless": model.posterior(sign_votes(signs))[used]})
    return run


def _scores(model: VoteModel, weights: np.ndarray, intercept: float, place: int):
    """Scores of records whose text is field number ``place``."""
    def run(batches):
        for batch in batches:
            text = pa.compute.struct_field(batch["record"], place).cast(pa.string())
            for first, end in text_slices(text):
                words = Words(text.slice(first, end - first))
                signs = text_signs(words)
                voted = np.clip(model.posterior(sign_votes(signs)), 1e-9, 1 - 1e-9)
                odds = words.count * (text_features(words, signs) @ weights + intercept) + PRIOR_WORDS * np.log(voted / (1 - voted))
                odds = np.clip(odds / (words.count + PRIOR_WORDS), -700, 700)
                quality = np.where(words.count > 0, 1 / (1 + np.exp(odds)), 0.0)
                yield pa.record_batch({"record": batch["record"].slice(first, end - first), "quality": quality})
    return run


def score_quality(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Add to each document the probability that it is worth keeping.

    Returns ``record`` (the input row as a struct) and ``quality`` from 0 to
    1. The labellers' reliabilities come from all documents; the linear model
    is trained on about ``training_documents`` of them, chosen by a hash of
    ``doc_id``. Null, empty and blank texts get quality 0. An empty table
    gives an empty result.
    """
    text = F.col("text").cast("string").alias("text")
    patterns = docs.select(text).mapInArrow(_vote_patterns, "pattern long, n long").groupBy("pattern").agg(F.sum("n").alias("n"))
    counted = np.array(patterns.collect(), np.int64).reshape(-1, 2)  # at most 2 ** len(SIGNS) rows
    record = docs.select(F.struct("*").alias("record"))
    schema = f"record {record.schema['record'].dataType.simpleString()}, quality double"
    if not len(counted):
        return record.withColumn("quality", F.lit(0.0))
    model = fit_votes(_votes_of(counted[:, 0]), counted[:, 1])
    share = min(1.0, training_documents / int(counted[:, 1].sum()))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(2**40)) < int(share * 2**40)
    sample = docs.where(chosen).select(text)
    examples = stored(sample.mapInArrow(_examples(model), "features array<double>, worthless double"), "quality-examples")
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("worthless").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("worthless")).alias("weight"))))
    training = examples.select(array_to_vector("features").alias("features"), both.alias("x")).select("features", "x.label", "x.weight").where("weight > 1e-6")
    fitted = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=40).fit(training.coalesce(parallelism(docs.sparkSession)))
    place = [name.lower() for name in docs.columns].index("text")
    return record.mapInArrow(_scores(model, fitted.coefficients.toArray(), fitted.intercept, place), schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, and whether it is good enough to train on."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    scored = score_quality(docs)
    return scored.select("record.doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))
