"""Store token ids in files of length-delimited, checksummed records, with a separate index for shuffled reads.

Record layout (little-endian)::

    payload length (8 bytes) | masked CRC-32 of those bytes (4) | payload | masked CRC-32 of the payload (4)

The payload contains the ``doc_id`` (8 bytes), the token id width (1) and the token ids. The length has its own
checksum, so a reader never trusts a corrupt length. Checksums are masked with a rotation and an addition,
because a CRC over data with embedded unmasked CRCs detects errors poorly.

A dataset is a directory containing ``records/part-*.rec``, in ascending ``doc_id`` order, and the Parquet table
``index``. The index is committed last, so its presence marks the dataset as complete.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayrank.errors import DataQualityError, WayrankError
from wayrank.llm.arrays import lengths_to_offsets, to_binary_array
from wayrank.llm.documents import choose_num_partitions, select_texts
from wayrank.llm.files import qualify_path, get_filesystem
from wayrank.llm.tokens import SLICE_BYTES, Encoder
from wayrank.llm.words import slice_by_bytes
from wayrank.operators.ordering import add_range_partitioned_total
from wayrank.operators.skew import broadcast_if_small
from wayrank.session import broadcast_with_code
from wayrank.sources import storage

FILE_TEXT_BYTES = 128 << 20

_INDEX_SCHEMA = (
    "doc_id long, file int, position long, n_tokens long, tokens_before long"
)
_LENGTH = "<Q"
_CHECKSUM = "<I"
_PAYLOAD_HEAD = "<qB"
_MASK_DELTA = 0xA282EAD8
_READ_BATCH_SIZE = 256


def masked_checksum(content: bytes) -> bytes:
    crc = zlib.crc32(content)
    return struct.pack(_CHECKSUM, ((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def frame_record(doc_id: int, ids: np.ndarray) -> bytes:
    payload = struct.pack(_PAYLOAD_HEAD, doc_id, ids.itemsize) + ids.tobytes()
    length = struct.pack(_LENGTH, len(payload))
    return length + masked_checksum(length) + payload + masked_checksum(payload)


def read_record(file: BinaryIO) -> tuple[int, np.ndarray]:
    """Read the ``doc_id`` and token ids at the current file position. Raises if the record is corrupt or truncated."""
    (length,) = struct.unpack(_LENGTH, _read_checked(file, struct.calcsize(_LENGTH)))
    payload = _read_checked(file, length)
    doc_id, width = struct.unpack_from(_PAYLOAD_HEAD, payload)
    return doc_id, np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_PAYLOAD_HEAD)
    )


def _read_checked(file: BinaryIO, size: int) -> bytes:
    content = file.read(size + struct.calcsize(_CHECKSUM))
    if content[size:] != masked_checksum(content[:size]):
        raise DataQualityError(
            f"the record before byte {file.tell()} is damaged or cut short"
        )
    return content[:size]


def write_records(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    file_text_bytes: int = FILE_TEXT_BYTES,
) -> None:
    """Write a new dataset at ``path`` with one record per document: its token ids followed by ``end_id``.

    Each task writes one ``doc_id`` range to a temporary file and renames it on completion. Retries are
    idempotent and write the same bytes. A null or empty text encodes to just ``end_id``. Rows with the same id
    each get a record, ordered by text. Rows with a null id are dropped, and other columns are ignored.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    if storage.list_names(spark, path):
        raise WayrankError(f"{path} is not empty")
    num_files = choose_num_partitions(
        spark, texts.agg(F.sum(F.octet_length("text"))).first()[0], file_text_bytes
    )
    encoder = broadcast_with_code(spark, Encoder(tokenizer))
    write_partition = partial(
        _write_file, dataset=qualify_path(spark, path), encoder=encoder, end_id=end_id
    )
    sorted_texts = texts.repartitionByRange(num_files, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    sorted_texts.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
        f"{path}/index"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read each record's ``doc_id``, ``file``, byte ``position``, ``n_tokens`` and global token offset ``start``."""
    index = spark.read.schema(_INDEX_SCHEMA).parquet(
        storage.require_path(spark, f"{path}/index", "record index")
    )
    tokens_per_file = index.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    file_offsets = add_range_partitioned_total(
        tokens_per_file, "through", ["file"], weight="size"
    ).selectExpr("file", "through - size AS earlier")
    with_offsets = index.join(broadcast_if_small(file_offsets), "file")
    return with_offsets.selectExpr(
        "doc_id", "file", "position", "n_tokens", "earlier + tokens_before AS start"
    )


def read_records(entries: DataFrame, path: str) -> DataFrame:
    """Fetch and verify the records referenced by the given index entries, preserving their order.

    Returns ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).
    """
    read_partition = partial(
        _fetch_records, dataset=qualify_path(entries.sparkSession, path)
    )
    locations = entries.select("file", "position", "doc_id", "n_tokens", "start")
    return locations.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Read all records in an order determined by ``seed``. Only the index is shuffled; records are read by seeking."""
    return read_records(
        read_index(spark, path).orderBy(F.xxhash64("start", F.lit(seed))), path
    )


def _file_name(root: str, file_id: int) -> str:
    return f"{root}/records/part-{file_id:07d}.rec"


def _write_file(
    batches: Iterator[pa.RecordBatch], dataset: str, encoder: Broadcast, end_id: int
):
    file_system, root = get_filesystem(dataset)
    file_id = TaskContext.get().partitionId()
    temp_path = f"{root}/records/_{uuid.uuid4().hex}"
    tokens_written = 0
    file_system.create_dir(f"{root}/records")
    with file_system.open_output_stream(temp_path) as file:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
                doc_ids = batch["doc_id"][row_slice]
                ids, offsets = encoder.value.encode(batch["text"][row_slice], end_id)
                records = list(
                    map(frame_record, doc_ids.to_pylist(), np.split(ids, offsets[1:-1]))
                )
                entries = {
                    "doc_id": doc_ids,
                    "file": np.full(len(records), file_id, np.int32),
                    "position": file.tell()
                    + lengths_to_offsets([*map(len, records)])[:-1],
                    "n_tokens": np.diff(offsets),
                    "tokens_before": tokens_written + offsets[:-1],
                }
                file.write(b"".join(records))
                tokens_written += len(ids)
                yield pa.record_batch(entries)
    file_system.move(temp_path, _file_name(root, file_id))


def _fetch_records(
    batches: Iterator[pa.RecordBatch], dataset: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = get_filesystem(dataset)
    entries = (entry for batch in batches for entry in batch.to_pylist())

    def iter_records() -> Iterator[tuple]:
        for file_id, file_entries in groupby(entries, lambda entry: entry["file"]):
            with file_system.open_input_file(_file_name(root, file_id)) as file:
                for entry in file_entries:
                    file.seek(entry["position"])
                    doc_id, ids = read_record(file)
                    if (doc_id, len(ids)) != (entry["doc_id"], entry["n_tokens"]):
                        raise DataQualityError(
                            f"{_file_name(root, file_id)} does not match the index"
                        )
                    yield doc_id, entry["start"], ids

    records = iter_records()
    while chunk := list(islice(records, _READ_BATCH_SIZE)):
        doc_ids, starts, ids = zip(*chunk)
        token_counts = [*map(len, ids)]
        packed_ids = to_binary_array(
            np.concatenate(ids).astype("<u4"), lengths_to_offsets(token_counts)
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": starts,
                "n_tokens": token_counts,
                "ids": packed_ids,
            }
        )
