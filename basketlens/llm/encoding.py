"""Fast encoding of many texts with the ``tokenizers`` library.

A byte-pair tokenizer first cuts a text into words and then merges inside each
word, so the same word always gives the same ids. Texts are therefore cut where
the tokenizer surely cuts as well, each distinct piece is encoded once per
task, and the ids are put together again with NumPy. The result is what
``encode_batch`` returns for the whole texts.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from basketlens.llm.words import string_buffers, text_slices

#: White space outside ASCII. Around it the safe cuts below are not known, so
#: such texts are encoded whole.
_RARE_SPACE = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
_LETTERS = [chr(x) for x in (*range(65, 91), *range(97, 123), *range(0xC0, 0x100)) if chr(x).isalpha()]
_PLAIN = re.compile(f" ?[{''.join(_LETTERS)}]+").fullmatch
#: Distinct pieces that a Python worker remembers before it starts anew.
_REMEMBERED = 500_000
#: Text bytes encoded at a time. Pieces are remembered between slices, so small
#: ones cost little time and keep the worker's memory low.
_SLICE_BYTES = 1_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK = np.zeros(256, bool)
_MARK[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=2)
def encoder(path: str, special_as_text: bool = False) -> "Encoder":
    """The worker's own encoder for ``path``; it keeps what earlier tasks learned."""
    return Encoder(path, special_as_text)


class Encoder:
    """Encodes Arrow string columns; ``path`` is a tokenizers JSON file of a
    byte-level or word-end BPE whose words never go on after white space.

    A special token written in a text, such as ``<|endoftext|>``, gives its own
    id, as in the library. With ``special_as_text`` it is ordinary text, so that
    no document can place such ids.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        #: texts that must be encoded whole
        self.whole = re.compile("|".join([_RARE_SPACE.pattern] + ([] if special_as_text else special)))
        # A piece of Latin letters is one word, so only the merges are left to do.
        split = lambda text: tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text)
        tokenizer = self.tokenizer
        self.merges = Tokenizer(tokenizer.model)
        self.symbols = {ord(x): split(x)[0][0] for x in _LETTERS} | {0x20: split(" a")[0][0][:-1]}
        self._forget()

    def _forget(self) -> None:
        self.seen: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.bounds = np.zeros(1, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        plain = [x for x in pieces if _PLAIN(x)]
        other = [x for x in pieces if not _PLAIN(x)]
        pieces = plain + other
        found = [x.ids for x in self.merges.encode_batch_fast([x.translate(self.symbols) for x in plain], add_special_tokens=False)]
        found += [x.ids for x in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(found), np.uint32)])
        self.seen.update(zip(pieces, range(len(self.seen), len(self.seen) + len(pieces))))

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For slices of ``texts``: first row, ids per text, and the ids of
        all texts one after the other. A null text has no ids."""
        for first, end in text_slices(texts, _SLICE_BYTES):
            part = texts.slice(first, end - first)
            yield first, *self._encode(part)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = string_buffers(texts)
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        if not len(data):
            return np.zeros(len(texts), np.int64), np.zeros(0, np.uint32)
        before, here = data[:-1], data[1:]
        # a word never runs on into white space, nor a letter into a mark
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (_SPACE[here] & ~_SPACE[before]) | (_MARK[here] & _LETTER[before])
        for row, text in enumerate(texts.to_pylist()):
            if text and self.whole.search(text):
                cut[offsets[row] : offsets[row + 1]] = False
        cut[offsets] = True
        at = np.flatnonzero(cut)
        strings = pa.Array.from_buffers(pa.string(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])
        coded = strings.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.seen) > _REMEMBERED:
            self._forget()
        self._learn([x for x in distinct if x not in self.seen])
        number = np.fromiter(map(self.seen.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        start, length = self.bounds[number], self.bounds[number + 1] - self.bounds[number]
        ends = np.cumsum(length)
        ids = self.ids[np.repeat(start - (ends - length), length) + np.arange(ends[-1])]
        upto = np.concatenate([[0], ends])[np.searchsorted(at, offsets)]
        return np.diff(upto), ids
