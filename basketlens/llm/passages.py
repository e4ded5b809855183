"""Removing passages that repeat an earlier document or an earlier place.

A passage repeats when ``width`` consecutive words also start earlier. Every
such window holds at least one anchor phrase: of its five-word phrases the one
with the smallest hash, which is the same wherever the window stands.

1. Anchor phrases that occur more than once are confirmed by comparing them.
2. Documents are dealt into blocks. Each block compiles the confirmed phrases
   of its own documents into an Aho-Corasick automaton and streams all its
   texts through it. Only windows around a located phrase can repeat.
3. These windows meet by hash, the first place of each keeps its words, and
   the words that the other places cover are removed.

A phrase or window that stands in very many documents is sent once per block,
so no task receives more for it than there are blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.storage import parallelism, stored
from basketlens.llm.words import Words, mix, text_slices, window_hashes
from basketlens.plans.io import table_path

#: Words of an anchor phrase.
PHRASE_WORDS = 5
#: Text bytes of a block, which one task holds with its automaton.
BLOCK_BYTES = 4_000_000
_SALT = np.uint64(0x2545F4914F6CDD1D)
_ENTRY = [("window", "<u8"), ("doc", "<i8")]
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _sliding(pick, values: np.ndarray, n: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``n`` values."""
    span = 1
    while span < n:
        step = min(span, n - span)
        values = pick(values[:-step], values[step:])
        span += step
    return values


def _window_starts(words: Words, width: int) -> np.ndarray:
    """Whether a window of one document starts at each word."""
    row = words.row
    starts = np.zeros(len(row), bool)
    if len(row) >= width:
        starts[: len(row) - width + 1] = row[: len(row) - width + 1] == row[width - 1 :]
    return starts


def _anchors(words: Words, width: int, phrase: int) -> np.ndarray:
    """First words of the phrases that have the smallest hash in some window."""
    starts = _window_starts(words, width)
    if not starts.any():
        return np.zeros(0, np.int64)
    grams = window_hashes(words.hashes(), phrase) | np.uint64(1)
    inside = width - phrase + 1
    low = np.where(starts[: len(grams) - inside + 1], _sliding(np.minimum, grams, inside), np.uint64(0))
    edge = np.zeros(inside - 1, np.uint64)
    return np.flatnonzero(_sliding(np.maximum, np.concatenate([edge, low, edge]), inside) == grams)


def _joined(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words with one space before each and one at the end, and where
    each word begins in that."""
    length = words.end - words.start
    start = np.cumsum(length + 1) - length
    out = np.full(int(length.sum()) + len(length) + 1, 0x20, np.uint8)
    shift = np.repeat(start - words.start, length)
    place = np.arange(len(shift)) + np.repeat(start - (np.cumsum(length) - length), length)
    out[place] = words.data[place - shift]
    return out, start


def _phrases(width: int, phrase: int, buckets: int):
    """Anchor phrases with their block, packed by bucket."""
    def run(batches):
        for batch in batches:
            blocks = batch["block"].to_numpy()
            for first, end in text_slices(batch["text"]):
                words = Words(batch["text"].slice(first, end - first))
                at = _anchors(words, width, phrase)
                if not len(at):
                    continue
                data, start = _joined(words)
                length = start[at + phrase - 1] + (words.end - words.start)[at + phrase - 1] - start[at]
                ends = np.cumsum(length)
                offsets = np.concatenate([[0], ends])
                chars = data[np.arange(ends[-1]) + np.repeat(start[at] - offsets[:-1], length)]
                text = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(chars)])
                found = pa.table({"phrase": text, "block": blocks[first + words.row[at]], "hash": window_hashes(words.hashes(), phrase)[at]})
                found = found.group_by(["phrase", "block", "hash"], use_threads=False).aggregate([([], "count_all")])
                bucket = (found["hash"].to_numpy() >> np.uint64(20)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                found = found.take(pa.array(order)).combine_chunks()
                names, offsets = np.unique(bucket[order], return_index=True)
                offsets = pa.array(np.append(offsets, len(order)), pa.int32())
                packed = lambda x: pa.ListArray.from_arrays(offsets, x.chunk(0) if isinstance(x, pa.ChunkedArray) else x)
                yield pa.record_batch({"bucket": pa.array(names.astype(np.int64)), "phrases": packed(found["phrase"]), "blocks": packed(found["block"]), "counts": packed(found["count_all"])})
    return run


def _confirmed(packs: pa.Table) -> pa.Table:
    """Phrases that occur more than once, for each block that holds them."""
    flat = pa.table({"phrase": pc.list_flatten(packs["phrases"]), "block": pc.list_flatten(packs["blocks"]), "n": pc.list_flatten(packs["counts"])})
    coded = flat["phrase"].combine_chunks().dictionary_encode()
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    number = coded.indices.to_numpy()
    often = np.bincount(number, flat["n"].to_numpy()) > 1
    keep = often[number]
    pair = np.unique(np.stack([flat["block"].to_numpy()[keep], number[keep]], 1), axis=0)
    blocks, offsets = np.unique(pair[:, 0], return_index=True)
    offsets = pa.array(np.append(offsets, len(pair)), pa.int32())
    return pa.table({"block": pa.array(blocks, pa.int64()), "phrases": pa.ListArray.from_arrays(offsets, coded.dictionary.take(pa.array(pair[:, 1])))})


class _Block:
    """Documents of a block in the order in which places count as earlier."""

    def __init__(self, docs: pa.Table, width: int):
        docs = docs.append_column("order", docs["doc_id"].fill_null(2**63 - 1))
        self.docs = docs.sort_by([("order", "ascending"), ("text", "ascending")]).combine_chunks()
        text = self.docs["text"]
        self.texts = text.chunk(0) if text.num_chunks else pa.array([], pa.string())
        self.words = Words(self.texts)
        self.doc = self.docs["order"].to_numpy()[self.words.row]
        self.width = width

    def windows(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of the windows that start at ``at``."""
        hashed = self.words.hashes()
        return window_hashes(hashed, self.width)[at], window_hashes(hashed ^ _SALT, self.width)[at]


def _locate(phrases: list[bytes], phrase: int, block: _Block) -> np.ndarray:
    """First words of the windows around all occurrences of ``phrases``."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for text in phrases:
        automaton.add_word(f" {text.decode('latin-1')} ")  # one character per byte
    if not len(automaton):
        return np.zeros(0, np.int64)
    automaton.make_automaton()
    data, start = _joined(block.words)
    last = np.fromiter((end for end, _ in automaton.iter(data.tobytes().decode("latin-1"))), np.int64)
    first = np.searchsorted(start, last, side="right") - phrase
    near = np.zeros(len(start) + 1, np.int64)
    np.add.at(near, np.maximum(first - (block.width - phrase), 0), 1)
    np.add.at(near, first + 1, -1)
    return np.flatnonzero((np.cumsum(near)[:-1] > 0) & _window_starts(block.words, block.width))


def _candidates(width: int, phrase: int, buckets: int):
    """Windows around located phrases: their places for the block itself, and
    the first of each in the block, packed by bucket, for all others."""
    def run(key, docs: pa.Table, phrases: pa.Table) -> pa.Table:
        out = {"bucket": [], "block": [], "payload": []}
        if len(docs) and len(phrases):
            block = _Block(docs, width)
            at = _locate(pc.list_flatten(phrases["phrases"]).to_pylist(), phrase, block)
            if len(at):
                window, other = block.windows(at)
                _, first = np.unique(window, return_index=True)
                bucket = other[first] % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                entry = np.rec.fromarrays([window[first], block.doc[at[first]]], dtype=_ENTRY)[order]
                names, cuts = np.unique(bucket[order], return_index=True)
                located = np.zeros(len(block.doc), bool)
                located[at] = True
                out["bucket"] = [-1, *names.tolist()]
                out["block"] = [key[0].as_py()] * len(out["bucket"])
                out["payload"] = [np.packbits(located).tobytes(), *(x.tobytes() for x in np.split(entry, cuts[1:]))]
        return pa.table(out, pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("payload", pa.binary())]))
    return run


def _repeats(packs: pa.Table) -> pa.Table:
    """For each block the windows that start in an earlier document elsewhere."""
    payload = packs["payload"].to_pylist()
    entry = np.frombuffer(b"".join(payload), _ENTRY)
    block = np.repeat(packs["block"].to_numpy(), [len(x) // 16 for x in payload])
    order = np.lexsort((entry["doc"], entry["window"]))
    window, block = entry["window"][order], block[order]
    later = np.zeros(len(window), bool)
    np.equal(window[1:], window[:-1], out=later[1:])
    window, block = window[later], block[later]
    order = np.argsort(block, kind="stable")
    names, cuts = np.unique(block[order], return_index=True)
    parts = np.split(window[order], cuts[1:]) if len(names) else []
    return pa.table({"bucket": np.full(len(names), packs["bucket"][0].as_py()), "block": names, "payload": pa.array([x.tobytes() for x in parts], pa.binary())})


def _without_words(block: _Block, gone: np.ndarray) -> pa.Array:
    """The block's texts without the words ``gone`` and the space after them."""
    words, size = block.words, len(block.words.data)
    row_end = words.offsets[1:][words.row]
    next_start = np.minimum(np.append(words.start[1:], size), row_end)
    change = np.zeros(size + 1, np.int8)
    np.add.at(change, words.start[gone], 1)
    np.add.at(change, next_start[gone], -1)
    keep = np.cumsum(change[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(keep)])[words.offsets]
    data = pa.py_buffer(np.ascontiguousarray(words.data[keep]))
    text = pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), data])
    return pc.if_else(pc.is_null(block.texts), pa.scalar(None, pa.string()), text)


def _cleaned(width: int):
    """Documents without the words of windows that start earlier."""
    def run(key, docs: pa.Table, notes: pa.Table) -> pa.Table:
        block = _Block(docs, width)
        gone = np.zeros(len(block.doc) + 1, np.int64)
        located = notes.filter(pc.equal(notes["bucket"], -1))["payload"].to_pylist()
        if located and len(docs):
            at = np.flatnonzero(np.unpackbits(np.frombuffer(located[0], np.uint8), count=len(block.doc)))
            window, _ = block.windows(at)
            again = np.ones(len(at), bool)
            again[np.unique(window, return_index=True)[1]] = False
            told = notes.filter(pc.not_equal(notes["bucket"], -1))["payload"].to_pylist()
            again |= np.isin(window, np.frombuffer(b"".join(told), np.uint64))
            np.add.at(gone, at[again], 1)
            np.add.at(gone, at[again] + width, -1)
        gone = np.cumsum(gone)[:-1] > 0
        removed = np.bincount(block.words.row[gone], minlength=len(block.texts))
        return pa.table({"record": block.docs["record"], "text": _without_words(block, gone), "n_words": block.words.count.astype(np.int64), "n_removed": removed.astype(np.int64)})
    return run


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """Documents without the passages that also start earlier.

    A word goes when it lies in ``width`` consecutive words that also start in
    a document with a smaller ``doc_id`` or earlier in the same one. Words are
    separated by ASCII white space and compared as they are. All comparisons
    use the input, not what is left. Returns ``record`` (the input row as a
    struct), ``text`` (what is left, white space as it was), ``n_words`` and
    ``n_removed``. A null text stays null and has no words; among rows with
    one ``doc_id`` the order of their texts decides, and a null ``doc_id``
    comes last. An empty table gives an empty result.
    """
    spark, phrase = docs.sparkSession, min(PHRASE_WORDS, width)
    parts = parallelism(spark)
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    blocks = max(parts, -(-size // BLOCK_BYTES))
    row = docs.select(F.struct(*(F.col(f"`{x}`") for x in docs.columns if x != "text")).alias("record"), "text").select(
        "record", F.col("text").cast("string").alias("text"), F.col("record.doc_id").cast("long").alias("doc_id"))
    dealt = row.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("long"))
    plain = dealt.select("block", "doc_id", "text")
    confirmed = (
        plain.select("block", "text").mapInArrow(_phrases(width, phrase, parts), "bucket long, phrases array<binary>, blocks array<long>, counts array<long>")
        .groupBy("bucket").applyInArrow(_confirmed, "block long, phrases array<binary>")
    )
    notes = "bucket long, block long, payload binary"
    candidates = stored(plain.groupBy("block").cogroup(confirmed.groupBy("block")).applyInArrow(_candidates(width, phrase, parts), notes), "passages")
    repeats = candidates.where("bucket >= 0").groupBy("bucket").applyInArrow(_repeats, notes)
    told = candidates.where("bucket < 0").union(repeats)
    record = row.schema["record"].dataType.simpleString()
    return dealt.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(_cleaned(width), f"record {record}, text string, n_words long, n_removed long")


def words_digest(text: Column) -> Column:
    """SHA-256 of a text's words joined by single spaces."""
    return F.sha2(F.btrim(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")), 256)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without repeated runs of twenty words."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeated_passages(docs, width=20).select("record.doc_id", "n_words", "n_removed", words_digest(F.col("text")).alias("kept_sha256"))
