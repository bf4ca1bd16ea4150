"""Store a corpus as compressed token ids on shared storage, in ascending ``doc_id`` order.

A dataset is a folder with shard files under ``shards/`` and a Parquet table ``manifest/`` that
lists them in order. A shard is a sequence of little-endian 64-bit integers:

=================  ====================================================================
words              the concatenated token ids of all documents, in Simple-8b blocks
block offsets      the starting word of each block, followed by the total word count
document ids       one per document
document offsets   the starting token of each document, followed by the total token count
trailer            block count, document count, CRC-32 of all preceding bytes, ``MAGIC``
=================  ====================================================================
"""

from __future__ import annotations

import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from packhouse import skew
from packhouse.functions import ragged
from packhouse.llm import batches, simple8b
from packhouse.llm.tokens import CHUNK_BYTES, ID_TYPE, make_text_encoder
from packhouse.runtime import ScratchTable, get_task_count
from packhouse.sources import filesystem

MAGIC = int.from_bytes(b"PKHS8B01", "little")

_INTEGER = np.dtype("<i8")
_TRAILER_LENGTH = 4
_SHARDS = (
    "task long, part long, file string, first_doc_id long, n_docs long, n_tokens long"
)
_DOCUMENTS = "doc_id long, start long, n_tokens long, ids binary"
_IDS_PER_BATCH = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = 1 << 24,
) -> None:
    """Tokenize the texts and write them as a new dataset in ``folder``.

    Each row becomes one document terminated by ``end_id``; null text is treated as empty. Rows
    with the same ``doc_id`` are ordered by text hash. Rows with a null ``doc_id`` cannot be
    ordered and are dropped. A shard is closed once it reaches about ``shard_tokens`` tokens.

    Each task attempt writes uniquely named files. The manifest is written last and lists only
    files from attempts that Spark accepted, so executor loss cannot drop or duplicate tokens.
    """
    spark = docs.sparkSession
    root = filesystem.locate(spark, folder)
    if filesystem.exists(f"{root}/manifest"):
        raise FileExistsError(f"{folder} already holds a dataset")
    filesystem.make_folder(f"{root}/shards")
    batches.limit_arrow_batches(spark)
    encode = make_text_encoder(spark, tokenizer_path, end_id)

    def build_shards(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[_ShardWriter]:
        shard = _ShardWriter()
        for batch in record_batches:
            for chunk in batches.chunk_slices(batch["text"], CHUNK_BYTES):
                shard.add(
                    batch["doc_id"][chunk].to_numpy(), *encode(batch["text"][chunk])
                )
                if shard.n_tokens >= shard_tokens:
                    yield shard
                    shard = _ShardWriter()
        if shard.n_tokens:
            yield shard

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for part, shard in enumerate(build_shards(record_batches)):
            shard_path = f"shards/{partition_id:06}-{part:04}-{uuid.uuid4().hex}.s8b"
            filesystem.write_atomic(f"{root}/{shard_path}", shard.contents())
            entry = {"task": partition_id, "part": part, "file": shard_path}
            yield pa.RecordBatch.from_pylist([entry | shard.summary()])

    # Sort before tokenizing: the texts are smaller to shuffle than their token ids.
    sorted_docs = (
        docs.selectExpr("CAST(doc_id AS long) AS doc_id", "coalesce(text, '') AS text")
        .filter("doc_id IS NOT NULL")
        .repartitionByRange(get_task_count(spark), "doc_id", xxhash64("text"))
        .sortWithinPartitions("doc_id", xxhash64("text"))
    )
    shards = ScratchTable(sorted_docs.mapInArrow(write_partition, _SHARDS))
    shard_offsets = skew.apply_ordered_window(
        shards.rows, [], ["task", "part"], end=skew.running_sum("n_tokens")
    )
    manifest = shard_offsets.selectExpr(
        "file", "first_doc_id", "n_docs", "end - n_tokens AS start", "n_tokens"
    )
    manifest.write.parquet(f"{root}/manifest")
    shards.release()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the dataset, and ``ids`` holds its token ids as
    little-endian uint32. A truncated or corrupted shard raises an error.
    """
    root = filesystem.locate(spark, folder)

    def read_partition(
        manifest_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in manifest_batches:
            for entry in batch.to_pylist():
                with filesystem.open_file(f"{root}/{entry['file']}") as stream:
                    shard = ShardReader(stream)
                    shard.verify()
                    yield from shard.documents(entry["start"])

    manifest = spark.read.schema("file string, start long").parquet(f"{root}/manifest")
    return manifest.repartitionByRange(get_task_count(spark), "start").mapInArrow(
        read_partition, _DOCUMENTS
    )


class _ShardWriter:
    """Buffers one shard in memory, encoding each block as soon as it is full."""

    def __init__(self):
        self.n_tokens = 0
        self._words = []
        self._block_sizes = []
        self._doc_ids = []
        self._lengths = []
        self._waiting = np.empty(0, ID_TYPE)

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(np.diff(offsets))
        self.n_tokens += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        self._encode(len(self._waiting) - len(self._waiting) % simple8b.IDS_PER_BLOCK)

    def _encode(self, count: int) -> None:
        words, block_offsets = simple8b.encode(self._waiting[:count])
        self._words.append(words.view(np.int64))
        self._block_sizes.append(np.diff(block_offsets))
        self._waiting = self._waiting[count:]

    def contents(self) -> Iterator[bytes]:
        self._encode(len(self._waiting))
        block_offsets = ragged.bounds_of(np.concatenate(self._block_sizes))
        doc_offsets = ragged.bounds_of(np.concatenate(self._lengths))
        counts = [len(block_offsets) - 1, len(doc_offsets) - 1]
        checksum = 0
        for section in (
            *self._words,
            block_offsets,
            *self._doc_ids,
            doc_offsets,
            counts,
        ):
            data = np.asarray(section, _INTEGER).tobytes()
            checksum = zlib.crc32(data, checksum)
            yield data
        yield np.array([checksum, MAGIC], _INTEGER).tobytes()

    def summary(self) -> dict[str, int]:
        return {
            "first_doc_id": int(self._doc_ids[0][0]),
            "n_docs": sum(map(len, self._doc_ids)),
            "n_tokens": self.n_tokens,
        }


class ShardReader:
    """Provides random access to the token ids in an open shard file."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._length, extra_bytes = divmod(
            stream.seek(0, io.SEEK_END), _INTEGER.itemsize
        )
        trailer_start = self._length - _TRAILER_LENGTH
        if (
            extra_bytes
            or trailer_start < 0
            or self._integers(self._length - 1, 1)[0] != MAGIC
        ):
            raise ValueError("not a complete token shard")
        n_blocks, n_docs, self._checksum, _ = self._integers(
            trailer_start, _TRAILER_LENGTH
        ).tolist()
        index_length = n_blocks + 2 * n_docs + 2
        self._block_bounds, self.doc_ids, self.doc_bounds = np.split(
            self._integers(trailer_start - index_length, index_length),
            [n_blocks + 1, n_blocks + 1 + n_docs],
        )

    def verify(self) -> None:
        """Raise ``ValueError`` if the file does not match its stored checksum."""
        checksum, payload_length = 0, self._length - 2
        for start in range(0, payload_length, _IDS_PER_BATCH):
            checksum = zlib.crc32(
                self._integers(start, min(_IDS_PER_BATCH, payload_length - start)),
                checksum,
            )
        if checksum != self._checksum:
            raise ValueError("the token shard does not match its checksum")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        start_block = start // simple8b.IDS_PER_BLOCK
        stop_block = -(-stop // simple8b.IDS_PER_BLOCK)
        offsets = self._block_bounds[start_block : stop_block + 1]
        words = self._integers(offsets[0], offsets[-1] - offsets[0]).view("<u8")
        n_skipped = start_block * simple8b.IDS_PER_BLOCK
        n_ids = (
            min(stop_block * simple8b.IDS_PER_BLOCK, self.doc_bounds[-1]) - n_skipped
        )
        return simple8b.decode(words, offsets - offsets[0], n_ids)[
            start - n_skipped : stop - n_skipped
        ]

    def documents(self, shard_start: int) -> Iterator[pa.RecordBatch]:
        """Yield documents in bounded batches, given the shard's token offset in the dataset."""
        start_doc = 0
        while start_doc < len(self.doc_ids):
            stop_doc = np.searchsorted(
                self.doc_bounds[:-1], self.doc_bounds[start_doc] + _IDS_PER_BATCH
            )
            offsets = self.doc_bounds[start_doc : stop_doc + 1]
            ids = self.ids(offsets[0], offsets[-1]).astype(ID_TYPE, copy=False)
            yield pa.record_batch(
                {
                    "doc_id": self.doc_ids[start_doc:stop_doc],
                    "start": shard_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ragged.to_binary_array(ids, offsets - offsets[0]).cast(
                        pa.binary()
                    ),
                }
            )
            start_doc = stop_doc

    def _integers(self, start: int, count: int) -> np.ndarray:
        self._stream.seek(start * _INTEGER.itemsize)
        return np.frombuffer(self._stream.read(count * _INTEGER.itemsize), _INTEGER)
