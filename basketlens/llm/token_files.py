"""Token ids in compressed files that can be read from any document.

A file is a series of independent zstandard frames, each with its checksum,
followed by two skippable frames: the first document of each frame, and the
seek table of zstandard's seekable format. Any zstandard tool can therefore
unpack a whole file, and a reader that wants a few documents unpacks only their
frames. A frame holds the number of documents (8 bytes), their ids (8 bytes
each), their token counts (4 bytes each) and all their tokens, 2 bytes each if
the vocabulary allows and else 4, little-endian throughout.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.encoding import encoder, tokenizer_path
from basketlens.llm.storage import parallelism, shared_folder, stored
from basketlens.plans.io import table_path

SKIPPABLE, SEEK_FRAME, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Tokens after which a frame ends.
FRAME_TOKENS = 250_000
#: Stands in a file for a document without an id.
NO_ID = -(2**63)


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if ":/" not in path:
        return pyarrow.fs.LocalFileSystem(), path
    scheme, rest = path.split(":", 1)
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{rest if rest.startswith('//') else '//' + rest}")


class TokenFileWriter:
    """Writes one file; ``width`` is the bytes per token, 2 or 4."""

    def __init__(self, path: str, width: int, frame_tokens: int = FRAME_TOKENS):
        filesystem, path = _open(path)
        self.stream, self.width, self.frame_tokens = filesystem.open_output_stream(path), width, frame_tokens
        self.pack = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.frames: list[tuple[int, int, int]] = []
        self.first: list[int] = []
        self.docs: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.tokens: list[np.ndarray] = []
        self.waiting = 0

    def add(self, doc_ids: np.ndarray, counts: np.ndarray, tokens: np.ndarray) -> None:
        """Add documents in ascending order of their ids."""
        ends, i = np.cumsum(counts), 0
        while i < len(counts):
            begin = int(ends[i] - counts[i])
            j = max(i + 1, int(np.searchsorted(ends, begin + self.frame_tokens - self.waiting, side="right")))
            self.docs.append(doc_ids[i:j])
            self.counts.append(counts[i:j])
            self.tokens.append(tokens[begin : ends[j - 1]])
            self.waiting += int(ends[j - 1]) - begin
            if self.waiting >= self.frame_tokens or j < len(counts):
                self._end_frame()
            i = j

    def _end_frame(self) -> None:
        if not self.docs:
            return
        docs, counts, tokens = (np.concatenate(x) for x in (self.docs, self.counts, self.tokens))
        raw = b"".join((struct.pack("<Q", len(docs)), docs.astype("<i8").tobytes(), counts.astype("<u4").tobytes(), tokens.astype(f"<u{self.width}").tobytes()))
        packed = self.pack.compress(raw)
        self.stream.write(packed)
        self.frames.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self.first.append(int(docs[0]))
        self.docs, self.counts, self.tokens, self.waiting = [], [], [], 0

    def close(self) -> None:
        self._end_frame()
        index = struct.pack("<I", self.width) + np.array(self.first, "<i8").tobytes()
        self.stream.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        self.frames.append((8 + len(index), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = b"".join(struct.pack("<III", *x) for x in self.frames) + struct.pack("<IBI", len(self.frames), 0x80, SEEKABLE)
        self.stream.write(struct.pack("<II", SEEK_FRAME, len(table)) + table)
        self.stream.close()


def read_token_file(path: str, wanted: Iterable[int] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, token counts, tokens) frame by frame.

    With ``wanted``, only frames that can hold those documents are read and
    unpacked, and only those documents returned. A damaged frame raises
    ValueError.
    """
    filesystem, path = _open(path)
    with filesystem.open_input_file(path) as file:
        size = file.size()
        count, _, magic = struct.unpack("<IBI", file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table = np.frombuffer(file.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3).astype(np.int64)
        start = np.cumsum(table[:, 0]) - table[:, 0]
        index = file.read_at(int(table[-1, 0]) - 8, int(start[-1]) + 8)
        width, first = struct.unpack("<I", index[:4])[0], np.frombuffer(index[4:], "<i8")
        wanted = None if wanted is None else np.unique(np.fromiter(wanted, np.int64))
        last = np.append(first[1:], 2**63 - 1)
        for i in range(count - 1):
            if wanted is not None and np.searchsorted(wanted, first[i]) == np.searchsorted(wanted, last[i], side="right"):
                continue
            raw = zstandard.ZstdDecompressor().decompress(file.read_at(int(table[i, 0]), int(start[i])), max_output_size=int(table[i, 1]))
            if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != table[i, 2]:
                raise ValueError(f"{path}: frame {i} does not match its checksum")
            n = struct.unpack_from("<Q", raw)[0]
            docs, counts = np.frombuffer(raw, "<i8", n, 8), np.frombuffer(raw, "<u4", n, 8 + 8 * n).astype(np.int64)
            tokens = np.frombuffer(raw, f"<u{width}", offset=8 + 12 * n)
            if wanted is not None:
                keep = np.isin(docs, wanted)
                docs, tokens, counts = docs[keep], tokens[np.repeat(keep, counts)], counts[keep]
            yield docs, counts, tokens


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, special_as_text: bool = False) -> DataFrame:
    """Encode all texts and write one file per partition, in ascending
    ``doc_id`` order within and across files.

    ``end_id`` follows each document. Returns the files: ``part`` (their
    order), ``file``, ``n_docs`` and ``n_tokens``. A task that runs again
    writes a new file, and only files listed here count. Null texts are
    empty, rows without an id come first, and repeated ids are kept.
    """
    def write(batches):
        writer, name, n_docs, n_tokens = None, f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.tokens", 0, 0
        encode = encoder(tokenizer, special_as_text)
        width = 2 if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else 4
        for batch in batches:
            ids = batch["doc_id"].fill_null(NO_ID).to_numpy()
            for first, counts, tokens in encode.encode(batch["text"]):
                if writer is None:
                    _open(folder)[0].create_dir(_open(folder)[1], recursive=True)
                    writer = TokenFileWriter(name, width)
                tokens = np.insert(tokens, np.cumsum(counts), end_id)
                writer.add(ids[first : first + len(counts)], counts + 1, tokens)
                n_docs, n_tokens = n_docs + len(counts), n_tokens + len(tokens)
        if writer is not None:
            writer.close()
            yield pa.record_batch({"part": [TaskContext.get().partitionId()], "file": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    parts = parallelism(docs.sparkSession)
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", F.crc32(F.col("text").cast("binary")))
    )
    return stored(ordered.mapInArrow(write, "part long, file string, n_docs long, n_tokens long"), "token-files")


def read_token_documents(files: DataFrame) -> DataFrame:
    """One row per document of the listed files: ``doc_id``, ``start`` (tokens
    of all documents before it), ``n_tokens`` and ``ids_crc32`` of its tokens
    as little-endian 32-bit numbers."""
    def read(batches):
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                for docs, counts, tokens in read_token_file(file):
                    wide, ends = tokens.astype("<u4"), np.cumsum(counts)
                    crc = [zlib.crc32(wide[e - n : e]) for e, n in zip(ends, counts)]
                    yield pa.record_batch({"doc_id": pa.array(docs, mask=docs == NO_ID), "start": start + ends - counts, "n_tokens": counts, "ids_crc32": pa.array(crc, pa.int64())})
                    start += int(ends[-1])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return placed.repartition(parallelism(files.sparkSession), "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to token files and describe what the files hold."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    files = write_token_files(docs, shared_folder(spark, "tokens"), tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return read_token_documents(files)
