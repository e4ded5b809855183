"""Encoding text into the likeliest sequence of vocabulary pieces, and back.

Every piece has a log probability. The Viterbi algorithm finds the split of a
word with the highest sum, walking all pieces that begin at a place at once
through a trie held in two arrays. It runs over many distinct words side by
side. Characters outside the vocabulary become byte pieces, so every text can
be restored exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.encoding import tokenizer_path
from basketlens.llm.words import string_buffers, text_slices
from basketlens.plans.io import table_path

#: Stands for a space inside pieces.
MARK = "▁"
#: Text bytes encoded at a time, and bytes of distinct words searched at once.
SLICE_BYTES, SEARCH_BYTES = 8_000_000, 1_000_000
#: Longer words are searched one by one.
LONG_WORD = 200


class DoubleArrayTrie:
    """Byte strings in two arrays: from state s, byte b leads to t = base[s] + b
    if check[t] is s. ``value[t]`` is the number of the string that ends in t,
    or -1. State 0 is the root."""

    def __init__(self, strings: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = {}
        for number, string in enumerate(strings):
            node = 0
            for byte in string:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            if string:
                ends[node] = number
        size = 4 * len(children) + 1024
        used = np.zeros(size, bool)
        used[0] = True
        base, check, value = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
        place, waiting, hole, front = {0: 0}, [0], 257, 1
        for node in waiting:  # breadth first; grows while it is read
            codes = np.array(sorted(children[node]), np.int64)
            if not len(codes):
                continue
            if len(codes) == 1:  # fits into any hole
                while used[hole]:
                    hole += 1
                at = hole - int(codes[0])
            else:
                at = front = self._room(used, codes, front)
            base[place[node]] = at
            for code in codes.tolist():
                child = children[node][code]
                place[child] = at + code
                used[at + code], check[at + code], value[at + code] = True, place[node], ends.get(child, -1)
                waiting.append(child)
        last = int(np.flatnonzero(used)[-1]) + 257
        self.base, self.check, self.value = base[:last], check[:last], value[:last]

    @staticmethod
    def _room(used: np.ndarray, codes: np.ndarray, start: int) -> int:
        """The first base from ``start`` whose places for ``codes`` are free."""
        while True:
            bases = np.arange(start, start + 64)
            free = ~used[bases[:, None] + codes].any(1)
            if free.any():
                return int(bases[free.argmax()])
            start += 64


class PieceModel:
    """Pieces with log probabilities; a piece's id is its place in ``pieces``.

    Pieces named ``<0x00>`` to ``<0xFF>`` stand for single bytes and must all
    be there. Other pieces in angle brackets with score None are never used.
    """

    def __init__(self, pieces: list[str], scores: list[float | None]):
        self.byte_ids = np.array([pieces.index(f"<0x{b:02X}>") for b in range(256)])
        strings = [p.replace(MARK, " ").encode() if s is not None else b"" for p, s in zip(pieces, scores)]
        for b, i in enumerate(self.byte_ids):
            strings[i] = b""
        self.trie = DoubleArrayTrie(strings)
        self.plain = [x.tolist() for x in (self.trie.base, self.trie.check, self.trie.value)]
        self.scores = np.array([0.0 if s is None else s for s in scores])
        for b, i in enumerate(self.byte_ids):
            strings[i] = bytes([b])
        self.unknown = float(self.scores.min()) - 10
        self.text = np.frombuffer(b"".join(strings), np.uint8)
        self.ends = np.cumsum([len(x) for x in strings])
        self.starts = self.ends - [len(x) for x in strings]
        used = [x for x, s in zip(strings, scores) if s is not None and len(x) > 1]
        #: whether words may be cut before a space that follows something else
        self.spaces_lead = not any(b" " in x.lstrip(b" ") for x in used)
        alone = np.ones(256, bool)
        alone[np.frombuffer(b"".join(used), np.uint8)] = False
        alone[128:] = False
        self.alone = alone  # ASCII characters that are in no longer piece

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For slices of ``texts``: first row, ids per text, and all ids. A
        text is read with a space before it; null and empty texts have no ids."""
        for first, end in text_slices(texts, SLICE_BYTES):
            yield first, *self._encode(texts.slice(first, end - first))

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = string_buffers(texts)
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        lengths = np.diff(offsets)
        led = lengths > 0
        if not led.any():
            return np.zeros(len(texts), np.int64), np.zeros(0, np.int64)
        data = np.insert(data, offsets[:-1][led], 0x20)
        offsets = np.concatenate([[0], np.cumsum(lengths + led)])
        cut = np.zeros(len(data) + 1, bool)
        before, here = data[:-1], data[1:]
        if self.spaces_lead:
            cut[1:-1] = (here == 0x20) & (before != 0x20)
        cut[1:-1] |= self.alone[here] | self.alone[before]
        cut[offsets] = True
        at = np.flatnonzero(cut)
        words = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]).dictionary_encode()
        counts, ids = self.split(words.dictionary)
        number = words.indices.to_numpy()
        length = counts[number]
        ends = np.cumsum(length)
        begin = np.cumsum(counts) - counts
        found = ids[np.arange(ends[-1]) + np.repeat(begin[number] - (ends - length), length)]
        return np.diff(np.concatenate([[0], ends])[np.searchsorted(at, offsets)]), found

    def split(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids per word, and all ids, of the likeliest splits."""
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8)
        sizes = np.diff(offsets)
        order = np.argsort(-sizes, kind="stable")
        counts, parts, owners, i = np.zeros(len(words), np.int64), [], [], 0
        while i < len(order) and sizes[order[i]] > LONG_WORD:
            ids = self._search_long(data[offsets[order[i]] : offsets[order[i] + 1]].tolist())
            owners.append(np.full(len(ids), order[i]))
            parts.append(ids)
            i += 1
        while i < len(order):
            j = i + max(1, SEARCH_BYTES // max(int(sizes[order[i]]), 1))
            chosen = order[i:j]
            owner, ids = self._search(data, offsets[:-1][chosen], sizes[chosen])
            owners.append(chosen[owner])
            parts.append(ids)
            i = j
        owner, ids = np.concatenate(owners), np.concatenate(parts)
        counts = np.bincount(owner, minlength=len(words))
        return counts, ids[np.argsort(owner, kind="stable")]

    def _search_long(self, word: list[int]) -> np.ndarray:
        """Ids of the likeliest split of one word, given as bytes."""
        base, check, value = self.plain
        best, came = [-np.inf] * (len(word) + 1), [(0, -1)] * (len(word) + 1)
        best[0] = 0.0
        for i, lead in enumerate(word):
            score = best[i]
            if score == -np.inf:
                continue
            j = i + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
            if score + self.unknown > best[j]:
                best[j], came[j] = score + self.unknown, (i, -1)
            state, j = 0, i
            while j < len(word) and base[state]:
                target = base[state] + word[j]
                if check[target] != state:
                    break
                state, j = target, j + 1
                if value[state] >= 0 and score + self.scores[value[state]] > best[j]:
                    best[j], came[j] = score + float(self.scores[value[state]]), (i, value[state])
        ids, at = [], len(word)
        while at:
            start, number = came[at]
            ids += [number] if number >= 0 else [int(self.byte_ids[b]) for b in reversed(word[start:at])]
            at = start
        return np.array(ids[::-1], np.int64)

    def _search(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word, id) of the pieces of words that are sorted from long to short."""
        trie, n, longest = self.trie, len(start), int(size[0])
        best = np.full((longest + 1, n), -np.inf)
        piece = np.full((longest + 1, n), -1, np.int32)
        step = np.zeros((longest + 1, n), np.int8)
        best[0] = 0
        for i in range(longest):
            word = np.flatnonzero(best[i, : np.searchsorted(-size, -i)] > -np.inf)
            score, lead = best[i, word], data[start[word] + i]
            width = 1 + (lead >= 0xC0).astype(np.int64) + (lead >= 0xE0) + (lead >= 0xF0)
            better = score + self.unknown > best[i + width, word]
            w = word[better]
            best[i + width[better], w], piece[i + width[better], w], step[i + width[better], w] = score[better] + self.unknown, -1, width[better]
            state, j = np.zeros(len(word), np.int32), i
            while len(word):
                target = trie.base[state] + data[start[word] + j]
                on = trie.check[target] == state
                on &= (trie.base[state] > 0) & (target > 0)
                word, score, state, j = word[on], score[on], target[on], j + 1
                number = trie.value[state]
                total = score + self.scores[number]
                better = (number >= 0) & (total > best[j, word])
                best[j, word[better]], piece[j, word[better]], step[j, word[better]] = total[better], number[better], j - i
                more = size[word] > j
                word, score, state = word[more], score[more], state[more]
        word, at, owners, ids = np.arange(n), size.copy(), [], []
        while len(word):  # from the ends back; byte pieces for unknown characters
            found, back = piece[at, word], step[at, word].astype(np.int64)
            known = found >= 0
            for k in range(4):
                raw = ~known & (back > k)
                owners.append(word[raw])
                ids.append(self.byte_ids[data[start[word[raw]] + at[raw] - 1 - k]])
            owners.append(word[known])
            ids.append(found[known])
            at = at - back
            word, at = word[at > 0], at[at > 0]
        owner, found = np.concatenate(owners)[::-1], np.concatenate(ids)[::-1]
        order = np.argsort(owner, kind="stable")
        return owner[order], found[order].astype(np.int64)

    def decode(self, counts: np.ndarray, ids: np.ndarray) -> pa.Array:
        """The texts, as bytes, that ``counts`` ids each stand for."""
        length = self.ends[ids] - self.starts[ids]
        ends = np.cumsum(length)
        size = int(ends[-1]) if len(ends) else 0
        data = self.text[np.arange(size) + np.repeat(self.starts[ids] - (ends - length), length)]
        offsets = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]
        first = offsets[:-1][counts > 0]  # the space put before each text
        data = np.delete(data, first)
        offsets = offsets - np.concatenate([[0], np.cumsum(counts > 0)])
        return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def load_pieces(path: str) -> PieceModel:
    """The vocabulary of a SentencePiece model file.

    The scores of a unigram model are log probabilities. Other models only
    order their pieces by how common they are, so by Zipf's law a piece gets
    minus the logarithm of its place.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    scores = [model.get_score(i) for i in range(size)]
    if any(s < -1000 for s in scores):
        scores = [-float(np.log(i + 1)) for i in range(size)]
    special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) or model.is_byte(i) for i in range(size)]
    return PieceModel([model.id_to_piece(i) for i in range(size)], [None if x else s for x, s in zip(special, scores)])


def encode_pieces(docs: DataFrame, model: PieceModel, keep_ids: bool = True) -> DataFrame:
    """Encode all texts and decode them again.

    Returns ``doc_id``, ``ids`` (null unless ``keep_ids``), ``n_ids``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers) and
    ``restored``: whether decoding gives the text back byte for byte. A null
    text counts as empty and has no ids. Further columns are ignored; an empty
    table gives an empty result.
    """
    def encode(batches):
        for batch in batches:
            for first, counts, ids in model.encode(batch["text"]):
                text = batch["text"].slice(first, len(counts)).fill_null("").cast(pa.binary())
                ends, raw = np.cumsum(counts), ids.astype("<u4")
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32())) if keep_ids else pa.nulls(len(counts), pa.list_(pa.int32()))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(first, len(counts)), "ids": lists, "n_ids": counts.astype(np.int64),
                    "ids_crc32": pa.array([zlib.crc32(raw[e - n : e]) for e, n in zip(ends, counts)], pa.int64()),
                    "restored": pa.compute.equal(model.decode(counts, ids), text),
                })

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(encode, "doc_id long, ids array<int>, n_ids long, ids_crc32 long, restored boolean")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of every document, and whether they give its text back."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return encode_pieces(docs, load_pieces(tokenizer_path("piece_bpe_32k.model")))
