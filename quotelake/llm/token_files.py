"""Write tokenised documents as flat binary files and read them back through memory maps.

Format, below one folder in shared storage, per part:

* ``part-N-A.ids``: the token ids of its documents one after the other, each document closed
  by the end id, as unsigned little-endian integers of 2 bytes (4 where the vocabulary needs them);
* ``part-N-A.offsets``: where each document starts within the part, in ids, and the part's
  length at the end, as 64-bit integers;
* ``part-N-A.docs``: the document ids, as 64-bit integers (``NO_ID`` for null).

``manifest/`` (Parquet) names the files that count, one row per part in the order of the
documents (by id, unless other columns are given), with ``token_base`` and ``doc_base``: the ids and documents of all earlier
parts, by prefix sums over the parts. A document's place in the whole corpus is its offset
plus its part's base. Attempts of a task write files of their own and only a finished
attempt reaches the manifest, so lost executors and repeated tasks do no harm.

Null texts are empty documents (the end id alone). Rows that repeat a document id stay
separate documents, ordered by text hash. An empty table gives an empty manifest.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.executors import ship_by_value
from quotelake.llm.byte_arrays import Hashes, flat_ranges, text_slices

ship_by_value(__name__)

NO_ID = -(2**63)
PART = "part long, file string, id_bytes int, n_docs long, n_tokens long"
DOCUMENT = "doc_id long, start long, n_tokens long, ids_crc32 long"
KNOWN_WORDS = 2_000_000
PLACES = 1 << 21  # of the table in which most of them are looked up
_READY: dict[int, "WordEncoder"] = {}

# Byte classes for cutting text into pieces that tokenise alone: 0 white space, 1 ASCII letters
# and digits, 2 ASCII punctuation except ' (contractions) and | (special tokens), 3 all else.
_CLASS = np.full(256, 3, np.uint8)
_CLASS[33:127] = 2
_CLASS[[39, 124]] = 3
_CLASS[48:58] = _CLASS[65:91] = _CLASS[97:123] = 1
_CLASS[[9, 10, 13, 32]] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def local_path(url: str) -> str:
    """The file path of a folder in shared storage; memory maps need storage that is mounted."""
    parsed = urlparse(url)
    if parsed.scheme not in ("", "file"):
        raise ValueError(f"token files are memory-mapped, so they need a mounted shared folder, not {url}")
    return parsed.path


class WordEncoder:
    """Encodes whole texts with a lower-casing tokenizer that drops white space, each distinct piece once.

    Such a tokenizer never joins characters across white space or between a letter and
    punctuation, so a text's ids are those of its pieces in order. Pieces already seen are
    found by hash: most in a table addressed by the hash's last bits, those that share a place
    there in sorted arrays. The tokenizers library encodes only the new ones.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.keys, self.at = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)
        self.place_keys, self.place_at = np.zeros(PLACES, np.uint64), np.full(PLACES, -1, np.int32)

    def learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter((i for e in encoded for i in e), np.uint32, int(lengths.sum()))
        at = np.concatenate((self.at, np.arange(len(keys)) + len(self.starts) - 1))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, ids))
        place = keys % np.uint64(PLACES)
        self.place_keys[place], self.place_at[place] = keys, at[len(self.at):]
        keys = np.concatenate((self.keys, keys))
        order = np.argsort(keys, kind="stable")
        self.keys, self.at = keys[order], at[order]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each piece, or -1 if it is new."""
        place = keys % np.uint64(PLACES)
        at = np.where(self.place_keys[place] == keys, self.place_at[place], -1).astype(np.int64)
        rest = np.flatnonzero(at < 0)
        if len(rest) and len(self.keys):
            near = np.minimum(np.searchsorted(self.keys, keys[rest]), len(self.keys) - 1)
            at[rest] = np.where(self.keys[near] == keys[rest], self.at[near], -1)
        return at

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, number of ids of each text)."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        raw = data.tobytes()
        if b"<|" not in raw:  # special tokens are matched before letters are lowered
            data = _LOWER[data]
            raw = data.tobytes()
        kind = _CLASS[data]
        letter = kind == 1
        # Latin letters with accents: a byte 0xC3 and another that isn't the multiplication or division sign
        accented = np.zeros(len(data), bool)
        accented[1:] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = ((letter[:-1] | accented[:-1]) & (kind[1:] == 2)) | ((kind[:-1] == 2) & letter[1:])
        cut[1:-1] |= (kind[:-1] == 0) != (kind[1:] == 0)
        cut[offsets] = True
        cut[0] = cut[-1] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        full = kind[starts] != 0
        starts, ends = starts[full], ends[full]
        keys = Hashes(data).spans(starts, ends)
        at = self.find(keys)
        rest = np.flatnonzero(at < 0)
        if len(rest):
            unique, first = np.unique(keys[rest], return_index=True)
            if len(self.keys) + len(unique) > KNOWN_WORDS:  # start afresh, with all pieces of these texts
                self.forget()
                rest = np.arange(len(keys))
                unique, first = np.unique(keys, return_index=True)
            first = rest[first]
            self.learn(unique, [raw[s:e].decode() for s, e in zip(starts[first], ends[first])])
            at[rest] = self.find(keys[rest])
        lengths = self.starts[at + 1] - self.starts[at]
        ids = self.ids[flat_ranges(self.starts[at], lengths)]
        before = np.concatenate(([0], np.cumsum(lengths)))
        return ids, np.diff(before[np.searchsorted(starts, offsets)])


def _close(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put the end id behind each document's ids."""
    ends = np.cumsum(counts + 1)
    out = np.full(int(ends[-1]), end_id, np.uint32)
    own = np.ones(len(out), bool)
    own[ends - 1] = False
    out[own] = ids
    return out, counts + 1


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2,
                      id_column: str = "doc_id", text_column: str = "text", order: Sequence[str] = ()) -> DataFrame:
    """Encode every document, write the files below ``folder`` and return the manifest.

    ``tokenizer_file`` is a definition of the tokenizers library whose normaliser lowers case
    and whose pre-tokenizer drops white space; it is read once, here, and sent to the tasks.
    Documents are sorted by the columns of ``order``, then by id, and dealt by range, so a part
    is a run of neighbouring documents and only the parts' totals are added up across the corpus.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    root, run = local_path(folder), uuid.uuid4().hex

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if run not in _READY:
            _READY.setdefault("definition", definition.value)
            _READY[run] = _READY.setdefault("encoder", WordEncoder(definition.value)) \
                if _READY["definition"] == definition.value else WordEncoder(definition.value)
        encoder = _READY[run]
        kind = np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 2**16 and end_id < 2**16 else "<u4")
        task = TaskContext.get()
        os.makedirs(root, exist_ok=True)
        name = f"{root}/part-{task.partitionId():06d}-{task.taskAttemptId()}"
        n_docs = n_tokens = 0
        with open(f"{name}.ids", "wb") as ids_file, open(f"{name}.offsets", "wb") as offsets_file, \
                open(f"{name}.docs", "wb") as docs_file:
            for batch in batches:
                docs_file.write(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                for _, _, data, offsets in text_slices(batch.column(1)):
                    ids, counts = _close(*encoder.encode(data, offsets), end_id)
                    ids_file.write(ids.astype(kind).tobytes())
                    offsets_file.write((n_tokens + np.cumsum(counts) - counts).astype("<i8").tobytes())
                    n_docs, n_tokens = n_docs + len(counts), n_tokens + len(ids)
            offsets_file.write(np.array([n_tokens], "<i8").tobytes())
        if n_docs:
            yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "file": name, "id_bytes": kind.itemsize,
                                               "n_docs": n_docs, "n_tokens": n_tokens}],
                                             pa.schema([("part", pa.int64()), ("file", pa.string()),
                                                        ("id_bytes", pa.int32()), ("n_docs", pa.int64()),
                                                        ("n_tokens", pa.int64())]))

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"),
                       *(F.col(c).alias(f"order_{i}") for i, c in enumerate(order)))
    keys = [*(f"order_{i}" for i in range(len(order))), "id", "tie"]
    ordered = (rows.withColumn("tie", F.xxhash64("text")).repartitionByRange(*keys)
               .sortWithinPartitions(*keys).select("id", "text"))
    ordered.mapInArrow(write, PART).write.parquet(f"{folder}/parts")
    parts = spark.read.schema(PART).parquet(f"{folder}/parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per part, not per document
    manifest = (parts.withColumn("token_base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
                .withColumn("doc_base", F.coalesce(F.sum("n_docs").over(before), F.lit(0))))
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(PART + ", token_base long, doc_base long").parquet(f"{folder}/manifest")


def token_digests(manifest: DataFrame) -> DataFrame:
    """Read the files back: each document's id, start in the corpus, length and checksum of its ids.

    ``ids_crc32`` is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                ids = np.memmap(f"{part['file']}.ids", f"<u{part['id_bytes']}", "r")
                offsets = np.fromfile(f"{part['file']}.offsets", "<i8")
                docs = np.fromfile(f"{part['file']}.docs", "<i8")
                for first in range(0, len(docs), 10_000):
                    own = docs[first: first + 10_000]
                    at = offsets[first: first + len(own) + 1]
                    sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(at[:-1], at[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, mask=own == NO_ID), pa.array(at[:-1] + part["token_base"]),
                         pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    # A task for each file; without a number, adaptive execution would put these few rows into one task.
    parts = manifest.select("file", "id_bytes", "token_base").repartition(max(1, manifest.count()), "file")
    return parts.mapInArrow(read, DOCUMENT)
