"""Token-id files with constant-time access by document key.

Each file pair holds one range of keys in ascending order. ``<name>.ids`` has
nothing but the documents' token ids, little-endian, one document after the
other. ``<name>.index`` finds a document in it: a minimal perfect hash maps each
key to a slot of its own, which stores a fingerprint of the key and the numbers
of its documents, most often one; a list of offsets says where each document
begins. A key that the file lacks is recognised by its fingerprint, but for one
in four thousand million.

The hash has levels of bits. On each level a key sets one bit, and the keys that
share theirs with another go on to the next; a key's slot is the number of set
bits before its own.
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.llm.tables import stored
from innsight.llm.tokens import text_encoder
from innsight.llm.words import mix
from innsight.sources.store import new_run_dir

END_ID = 0
_BITS_PER_KEY = 2


def _bit_of(keys: np.ndarray, level: int, bits: int) -> np.ndarray:
    salt = np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    return (mix(keys + salt) % np.uint64(bits)).astype(np.int64)


class KeyIndex:
    """A minimal perfect hash of distinct 64-bit keys, with fingerprints and document positions.

    Document ``i`` has the ids ``borders[i]`` up to ``borders[i + 1]``.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays

    @classmethod
    def build(cls, keys: np.ndarray, first: np.ndarray, after: np.ndarray, borders: np.ndarray) -> KeyIndex:
        """Index ``keys``, each of which has the documents ``first`` up to ``after``."""
        rest, words, sizes = keys, [], []
        while len(rest):
            bits = 64 * max(1, -(-len(rest) * _BITS_PER_KEY // 64))
            bit = _bit_of(rest, len(sizes), bits)
            alone = np.bincount(bit, minlength=bits) == 1
            words.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(bits)
            rest = rest[~alone[bit]]
        words = np.concatenate(words) if words else np.zeros(0, "<u8")
        before = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
        index = cls({"words": words, "before": before, "sizes": np.array(sizes, np.int64), "borders": borders})
        slot = index._slots(keys)
        for name, values in (("fingerprints", cls._fingerprints(keys)), ("first", first), ("after", after)):
            index.arrays[name] = np.empty_like(values)
            index.arrays[name][slot] = values
        return index

    @staticmethod
    def _fingerprints(keys: np.ndarray) -> np.ndarray:
        return (mix(~keys) >> np.uint64(32)).astype("<u4")

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 for a key that no level has."""
        words, before = self.arrays["words"], self.arrays["before"]
        slots, rest, base = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, bits in enumerate(self.arrays["sizes"]):
            bit = base + _bit_of(keys[rest], level, int(bits))
            word, low = words[bit >> 6], (bit & 63).astype(np.uint64)
            found = (word >> low) & np.uint64(1) == 1
            rank = before[bit >> 6] + np.bitwise_count(word & ((np.uint64(1) << low) - np.uint64(1)))
            slots[rest[found]] = rank[found]
            rest, base = rest[~found], base + int(bits)
        return slots

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's first document and the one after its last; equal for a key that is not in the index."""
        slots = self._slots(keys)
        known = slots >= 0
        known[known] = self.arrays["fingerprints"][slots[known]] == self._fingerprints(keys[known])
        return tuple(np.where(known, self.arrays[name][slots] if len(self.arrays[name]) else 0, 0) for name in ("first", "after"))

    def to_bytes(self) -> bytes:
        np.savez(buffer := io.BytesIO(), **self.arrays)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> KeyIndex:
        with np.load(io.BytesIO(data)) as file:
            return cls(dict(file))


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI and the path in it."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri("file://" + path.removeprefix("file:") if path.startswith("file:/") and not path.startswith("file://") else path)


def _write(folder: str, tokenizer: str):
    """Write a task's documents, which come in ascending order of their keys, to one file pair.

    A task that runs twice writes two pairs; only the one it reports is read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        end = np.array([END_ID], encoder.id_type).tobytes()
        name = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        store, path = _store(name)
        keys, sizes, out = [], [], None
        for batch in batches:
            if out is None:
                store.create_dir(path.rpartition("/")[0])
                out = store.open_output_stream(f"{path}.ids")
            for text in batch["text"]:
                ids = encoder.encode(text.as_py() or "")
                out.write(ids.tobytes() + end)
                sizes.append(len(ids) + 1)
            keys.append(batch["doc_id"].to_numpy(zero_copy_only=False))
        if out is None:
            return
        out.close()
        distinct, first, count = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
        index = KeyIndex.build(distinct.view(np.uint64), first, first + count, np.concatenate([[0], np.cumsum(sizes)]))
        with store.open_output_stream(f"{path}.index") as file:
            file.write(index.to_bytes())
        for low in range(0, len(distinct), 10_000):
            some = distinct[low : low + 10_000]
            yield pa.record_batch([pa.array(some), pa.array([name] * len(some))], names=["doc_id", "file"])

    return run


def write_token_files(documents: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Encode whole texts with a byte-level BPE tokenizer into token-id files under ``folder``.

    ``documents`` has ``doc_id`` (an integer) and ``text``; a null text is empty.
    Every document ends with id 0. Documents stand in ascending order of their
    ids over all files, and each file becomes one of Spark's shuffle partitions.
    Rows that repeat a ``doc_id`` are documents of their own, one after the other;
    rows without one could not be asked for and are left out. Returns the catalogue:
    one row per ``doc_id`` with its ``file``. ``folder`` is a path or URI that
    all executors can write.
    """
    ordered = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(_write(folder, tokenizer), "doc_id long, file string"), "token-catalogue")


def _read(id_type: str):
    """Look up a file's documents by their keys and read their ids."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        store, path = _store(key[0].as_py())
        with store.open_input_stream(f"{path}.index") as file:
            index = KeyIndex.from_bytes(file.read())
        keys = np.sort(table["doc_id"].to_numpy())
        first, after = index.find(keys.view(np.uint64))
        documents = np.repeat(first - np.cumsum(after - first) + after - first, after - first) + np.arange((after - first).sum())
        keys, begins, ends = np.repeat(keys, after - first), index.arrays["borders"][documents], index.arrays["borders"][documents + 1]
        size, sums = np.dtype(id_type).itemsize, []
        with store.open_input_file(f"{path}.ids") as file:
            for begin, end in zip(begins.tolist(), ends.tolist()):
                ids = np.frombuffer(file.read_at((end - begin) * size, begin * size), id_type)
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
        return pa.table({"doc_id": keys, "file": [key[0].as_py()] * len(keys), "begin": begins, "n_tokens": ends - begins, "ids_crc32": pa.array(sums, pa.int64())})

    return run


def read_token_files(catalogue: DataFrame, tokenizer: str) -> DataFrame:
    """Check the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, from its ids as stored.

    ``start`` counts the ids of all documents before it; the checksum is that of
    the ids as little-endian 32-bit integers.
    """
    id_type = text_encoder(tokenizer).id_type.str
    found = catalogue.groupBy("file").applyInArrow(_read(id_type), "doc_id long, file string, begin long, n_tokens long, ids_crc32 long")
    found = stored(found, "token-files")
    files = found.groupBy("file").agg(F.min("doc_id").alias("first"), F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("first")) - F.col("tokens")
    return found.join(files.select("file", before.alias("before")), "file").select(
        "doc_id", (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_output(documents: DataFrame, tokenizer: str, folder: str | None = None) -> DataFrame:
    """Write token-id files, in a new folder of the cluster's shared one unless given, and read them back."""
    folder = folder or new_run_dir(documents.sparkSession, "token-ids")
    return read_token_files(write_token_files(documents, tokenizer, folder), tokenizer)
