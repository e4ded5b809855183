"""Preparing a text corpus for training, from raw documents to packed sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. All but
the last return the columns of ``docs``, so stages can be left out or used
alone. Between two stages the table is written and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.encoding import tokenizer_path
from basketlens.llm.ngram_join import ngram_jaccard_components
from basketlens.llm.packing import pack_documents
from basketlens.llm.passages import remove_repeated_passages
from basketlens.llm.personal_data import find_personal_data
from basketlens.llm.quality import score_quality
from basketlens.llm.storage import stored
from basketlens.plans.io import table_path


def _with_new_text(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``text`` from ``found`` and its length."""
    value = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*(value.get(name, F.col(f"record.`{name}`")).alias(name) for name in docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return score_quality(docs).where("quality >= 0.5").select("record.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths
    of its five-word sequences. Of rows that repeat another one stays, and so
    does a document without an id."""
    groups = ngram_jaccard_components(docs)
    # plain keys, null for no document, so that one shuffle serves the join and the removal of repeats
    key = {"_known": F.col("doc_id").isNotNull(), "_id": F.coalesce("doc_id", F.lit(0))}
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).withColumns(key).select(*key)
    kept = docs.withColumns(key).join(first, [*key], "left_semi")
    return kept.dropDuplicates([*key, "text"]).select(*docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without runs of fifty words that stand earlier in the corpus.
    A document of which nothing is left goes."""
    found = remove_repeated_passages(docs)
    return _with_new_text(found.where("n_removed < n_words"), docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind, such as ``<email>``."""
    return _with_new_text(find_personal_data(docs, mask=True), docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 4096."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", remove_repeats),
    ("personal data", mask_personal_data),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass all documents through the stages."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
