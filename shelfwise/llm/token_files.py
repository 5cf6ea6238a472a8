"""Token ids in binary files with Elias-Fano coded document boundaries.

A file holds the ids of many documents as one array. Where each document starts
is a rising list of numbers, stored in about two bits a document plus the low
bits of each number, and any single boundary can be read without decoding the
others. Layout, all little-endian and padded to eight bytes:

* eight bytes ``TOKFILE1``, then eight unsigned 64-bit numbers: documents, ids,
  bytes an id, documents without an id of their own, and two spare zeros plus
  the byte lengths of the two coded lists;
* the ids;
* the boundaries (documents + 1 numbers), then the documents' ids (rising).
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import fresh_dir
from .common import Remembered, stored

MAGIC = b"TOKFILE1"

# Ids in a file before the writer starts the next one.
IDS_PER_FILE = 1 << 22

# Every so many boundaries, the place of one in the upper bits is written down.
SELECT_EVERY = 64

# White space and the letters and digits behind it, or else all up to the next
# white space. Byte-level BPE never joins what these cuts separate, so the parts
# are encoded independently.
_PARTS = re.compile(r"[^\S\x1c-\x1f]*[^\W_]+|[^\S\x1c-\x1f]*(?:\S|[\x1c-\x1f])+|[^\S\x1c-\x1f]+")


def _padded(data: bytes) -> bytes:
    return data + bytes(-len(data) % 8)


class EliasFano:
    """A list of numbers that never falls, in near-minimal space.

    Each number less the first is split: its low bits are packed side by side;
    its high bits are the number of zeros before its one in a bitmap.
    """

    def __init__(self, data: bytes | memoryview | pa.Buffer):
        head = np.frombuffer(data, np.uint64, 4)
        self.size, self.low_bits, self.first, n_high = (int(x) for x in head)
        at = 32
        self.samples = np.frombuffer(data, np.uint32, -(-self.size // SELECT_EVERY), at)
        at += -(-self.samples.nbytes // 8) * 8
        self.high = np.frombuffer(data, np.uint8, n_high, at)
        at += -(-n_high // 8) * 8
        self.low = np.frombuffer(data, np.uint8, -(-self.size * self.low_bits // 8), at)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.int64)
        n = len(values)
        rise = values.view(np.uint64) - values[:1].view(np.uint64)
        top = int(rise[-1]) if n else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        ones = (rise >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little")
        shifts = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((rise[:, None] >> shifts) & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        head = np.array([n, low_bits, int(values[0]) & (2**64 - 1) if n else 0, len(high)], np.uint64)
        return b"".join(_padded(x.tobytes()) for x in (head, ones[::SELECT_EVERY].astype(np.uint32), high, low))

    def _signed(self, value: int) -> int:
        value = (value + self.first) & (2**64 - 1)
        return value - 2**64 if value >= 2**63 else value

    def __getitem__(self, i: int) -> int:
        """The ``i``-th number, read without decoding the rest."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        at, left = int(self.samples[i // SELECT_EVERY]), i % SELECT_EVERY
        while left:  # go to the left-th one after the sampled place
            start = (at + 1) // 8
            bits = np.unpackbits(self.high[start:start + 32], bitorder="little")
            ones = np.flatnonzero(bits[at + 1 - start * 8:])
            if len(ones) >= left:
                at, left = at + 1 + int(ones[left - 1]), 0
            else:
                at, left = start * 8 + len(bits) - 1, left - len(ones)
        start = i * self.low_bits
        word = int.from_bytes(self.low[start // 8:(start + self.low_bits + 7) // 8].tobytes(), "little")
        low = (word >> (start % 8)) & ((1 << self.low_bits) - 1)
        return self._signed(((at - i) << self.low_bits) | low)

    def all(self) -> np.ndarray:
        """All numbers at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        out = (ones - np.arange(self.size)).astype(np.uint64) << np.uint64(self.low_bits)
        if self.low_bits:
            bits = np.unpackbits(self.low, bitorder="little", count=self.size * self.low_bits)
            bits = bits.reshape(self.size, self.low_bits).astype(np.uint64)
            out |= (bits << np.arange(self.low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
        return (out + np.uint64(self.first)).view(np.int64)


class TokenFile:
    """Reads the documents of one file from its bytes (or a memory map of it)."""

    def __init__(self, data: bytes | memoryview | pa.Buffer):
        data = memoryview(data)
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        docs, ids, width, self.n_unnamed, bounds_len, names_len, _, _ = (int(x) for x in np.frombuffer(data, np.uint64, 8, 8))
        at = 72
        self.ids = np.frombuffer(data, f"<u{width}", ids, at)
        at += -(-ids * width // 8) * 8
        self.bounds = EliasFano(data[at:at + bounds_len])
        self.names = EliasFano(data[at + bounds_len:at + bounds_len + names_len])
        self.n_docs = docs

    def document(self, i: int) -> np.ndarray:
        """Ids of the ``i``-th document."""
        return self.ids[self.bounds[i]:self.bounds[i + 1]]

    def doc_ids(self) -> list[int | None]:
        return [None] * self.n_unnamed + self.names.all().tolist()


def token_file_bytes(doc_ids: list[int | None], documents: list[bytes], width: int) -> bytes:
    """The file's bytes for documents whose ids are packed in ``width`` bytes each.

    ``doc_ids`` must not fall; nulls come first.
    """
    bounds = EliasFano.encode(np.cumsum([0, *(len(d) // width for d in documents)]))
    names = [d for d in doc_ids if d is not None]
    coded = EliasFano.encode(np.array(names, np.int64))
    ids = b"".join(documents)
    head = np.array([len(documents), len(ids) // width, width, len(doc_ids) - len(names), len(bounds), len(coded), 0, 0], np.uint64)
    return MAGIC + head.tobytes() + _padded(ids) + bounds + coded


class PartEncoder:
    """Encodes texts part by part, so that frequent parts are encoded once."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2" if vocabulary <= 1 << 16 else "<u4")
        self.border = next(iter(sorted((t.content, i) for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special)), None)
        self.parts = Remembered(self._encode_parts)

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Packed ids of each part.

        Many parts are encoded in one call: a special token between two texts
        keeps them apart, and its id shows where to cut.
        """
        if not self.border or any(self.border[0] in p for p in parts):
            codes = self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)
            return [np.array(c.ids, self.dtype).tobytes() for c in codes]
        packed: list[bytes] = []
        for first in range(0, len(parts), 4096):
            text = self.border[0].join([*parts[first:first + 4096], ""])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.dtype)
            data, width = ids.tobytes(), self.dtype.itemsize
            cuts = (np.flatnonzero(ids == self.border[1]) * width).tolist()
            packed += [data[a:b] for a, b in zip([0, *(c + width for c in cuts)], cuts)]
        return packed

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Packed ids of each text; none for null."""
        return [b"".join(ids) for ids in self.parts.of([_PARTS.findall(t) if t else [] for t in texts])]


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> PartEncoder:
    return PartEncoder(tokenizer_file)


def write_token_files(df: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 0, ids_per_file: int = IDS_PER_FILE, texts_at_once: int = 512) -> DataFrame:
    """Encode every whole text and write the ids to files, in ascending ``id_col`` order.

    Each document ends with ``end_id``. Returns the table of files in order:
    ``part``, ``seq``, ``path``, ``n_docs``, ``n_ids`` and ``first_id`` (ids in all files before
    it). Only files in that table count: a task that is lost or runs twice
    leaves files that no row names. Null texts count as empty; rows without an
    id come first; equal ids are ordered by text; an empty table gives no files.
    """
    spark = df.sparkSession
    folder = fresh_dir(spark, "token-files")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        part, seq = TaskContext.get().partitionId(), 0
        encoder = _encoder(tokenizer_file)
        names, documents, size, width = [], [], 0, encoder.dtype.itemsize

        def flush() -> pa.RecordBatch:
            name = f"{part:06d}-{seq:06d}-{uuid.uuid4().hex[:8]}.tok"
            with store.open_output_stream(f"{base}/{name}") as out:
                out.write(token_file_bytes(names, documents, width))
            return pa.RecordBatch.from_pylist([{
                "part": part, "seq": seq, "path": f"{folder}/{name}", "n_docs": len(names),
                "n_ids": size // width}], schema=schema)

        for batch in batches:
            for start in range(0, batch.num_rows, texts_at_once):
                some = batch.slice(start, texts_at_once)
                packed = encoder.encode(some.column(1).to_pylist())
                end = end_id.to_bytes(width, "little")
                for name, ids in zip(some.column(0).to_pylist(), packed):
                    names.append(name)
                    documents.append(ids + end)
                    size += len(ids) + width
                if size >= ids_per_file * width:
                    yield flush()
                    names, documents, size, seq = [], [], 0, seq + 1
        if names:
            yield flush()

    schema = pa.schema([("part", pa.int64()), ("seq", pa.int64()), ("path", pa.string()), ("n_docs", pa.int64()),
                        ("n_ids", pa.int64())])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
               .repartitionByRange(parts, F.col("id").asc_nulls_first())
               .sortWithinPartitions(F.col("id").asc_nulls_first(), "text"))
    files = stored(ordered.mapInArrow(run, "part long, seq long, path string, n_docs long, n_ids long"), "token-file-list")
    before = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document of the files that ``write_token_files`` listed.

    ``start`` counts the ids of all documents before it; ``n_tokens`` its own
    ids; ``ids_crc32`` is the checksum of its ids as unsigned 32-bit numbers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as source:
                    file = TokenFile(source.read_buffer())
                bounds, ids = file.bounds.all(), file.ids.astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.doc_ids(), pa.int64()), pa.array(bounds[:-1] + row["first_id"]),
                     pa.array(np.diff(bounds)), pa.array(sums, pa.int64())],
                    [id_col, "start", "n_tokens", "ids_crc32"])

    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "first_id").repartition(parts).mapInArrow(
        run, f"`{id_col}` long, start long, n_tokens long, ids_crc32 long")
