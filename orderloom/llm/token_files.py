"""Compressed shards of token ids that support random access during training.

Documents are range-partitioned by ``doc_id``, and each task writes its own shards. A shard is
little-endian and has the following layout:

    blocks       the documents' concatenated token ids, as patched frame-of-reference blocks (see ``pfor``)
    block index  the start offset of each block and the end offset of the last (8 bytes each)
    documents    per document: doc_id (8 bytes), doc_id null flag (1), token count (8)
    footer       block count (8 bytes), document count (8), magic bytes (8)

The manifest lists each shard's ``file``, ``n_docs``, ``n_tokens`` and ``start``, its global token offset.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import lengths_to_offsets, chunk_ranges, split_batches
from orderloom.llm.corpus import ROW_KEY, row_key, text_bytes, working_space
from orderloom.llm.pfor import BLOCK_SIZE, pack, unpack
from orderloom.llm.task_files import (
    create_file,
    repartition_by_file,
    open_file,
    part_name,
    read_manifest,
    resolve_output_folder,
    write_manifest,
)
from orderloom.llm.tokenizing import TextEncoder
from orderloom.operators.ordering import with_running_sums
from orderloom.sources.files import Folder

_MAGIC = b"TOKPFOR1"
_FOOTER = "<QQ8s"
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<i8")])

_TEXT_BYTES_PER_BATCH = 2 << 20
_IDS_PER_BATCH = 1 << 18


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    percentile: float = 95,
    shard_tokens: int = 1 << 26,
    special_strings_as_text: bool = False,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the token ids in ``doc_id`` order, and return the manifest.

    ``folder`` must be unpublished and shared by all executors. ``tokenizer_file`` is a ``tokenizers`` JSON file
    and only needs to be readable on the driver. Each block is packed at the bit width of its ``percentile``.
    Shards roll over at a document boundary soon after ``shard_tokens`` tokens. Special tokens that appear
    literally in a text are encoded as their special ids unless ``special_strings_as_text`` is set.

    Null or empty text encodes to just ``end_id``, and null document ids sort last. Every row is written,
    including duplicates; different texts with the same id are ordered by hash. Other columns are ignored.
    Empty input produces no shards.
    """
    if not 0 < percentile <= 100:
        raise ValueError("The percentile lies above 0 and up to 100.")
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, folder)
    encoder = TextEncoder(
        Path(tokenizer_file).read_text(encoding="utf-8"), special_strings_as_text
    )
    # Workers keep broadcast values between tasks, so this dict lets each one reuse its warmed-up encoder.
    encoder_cache = spark.sparkContext.broadcast({})

    def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_encoder = encoder_cache.value.setdefault("encoder", encoder)
        encoded_batches = (
            _encode(batch, worker_encoder, end_id)
            for batch in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH)
        )
        for file_index, first_batch in enumerate(encoded_batches):
            name = part_name(file_index, ".pfor")
            with create_file(folder, name) as stream:
                n_docs, n_tokens = _write_shard(
                    stream,
                    chain([first_batch], encoded_batches),
                    percentile,
                    shard_tokens,
                )
            yield pa.record_batch(
                {"file": [name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
            )

    texts = docs.select(
        *row_key(),
        F.col("doc_id").isNull().alias("is_null"),
        text_bytes().alias("text"),
    )
    # Use the source partition id as a tiebreaker so that heavily duplicated rows can be split across ranges.
    partitioned_texts = texts.withColumn(
        "origin", F.spark_partition_id()
    ).repartitionByRange(*ROW_KEY, "origin")
    sorted_texts = partitioned_texts.sortWithinPartitions(*ROW_KEY)
    with working_space(spark) as scratch:
        shards = scratch.materialize(
            sorted_texts.mapInArrow(
                write_shards, "file string, n_docs long, n_tokens long"
            )
        )
        encoder_cache.destroy()
        shards_with_offsets = with_running_sums(
            shards, ["file"], {"end": F.col("n_tokens")}
        )
        write_manifest(
            shards_with_offsets.selectExpr(
                "file", "n_docs", "n_tokens", "end - n_tokens AS start"
            ),
            folder,
        )
    return read_manifest(spark, folder)


def _encode(
    batch: pa.RecordBatch, encoder: TextEncoder, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, bounds = encoder.encode(batch["text"])
    documents = np.empty(len(batch), _DOCUMENT)
    documents["doc_id"], documents["is_null"] = batch["_id"].to_numpy(), batch[
        "is_null"
    ].to_numpy(False)
    documents["n_tokens"] = np.diff(bounds) + 1
    return documents, np.insert(ids, bounds[1:], end_id)


def _write_shard(
    stream: pa.NativeFile,
    encoded_batches: Iterable[tuple[np.ndarray, np.ndarray]],
    percentile: float,
    shard_tokens: int,
) -> tuple[int, int]:
    """Write from ``encoded_batches`` until the shard is full, and return its document and token counts."""
    block_sizes = []
    document_batches = []
    n_tokens = 0
    pending_ids = np.empty(0, np.uint32)

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), _IDS_PER_BATCH):
            data, bounds = pack(ids[start : start + _IDS_PER_BATCH], percentile)
            stream.write(data)
            block_sizes.append(np.diff(bounds))

    for documents, ids in encoded_batches:
        document_batches.append(documents)
        n_tokens += len(ids)
        pending_ids = np.concatenate([pending_ids, ids])
        full_blocks, pending_ids = np.split(
            pending_ids, [len(pending_ids) - len(pending_ids) % BLOCK_SIZE]
        )
        write_blocks(full_blocks)
        if n_tokens >= shard_tokens:
            break
    write_blocks(pending_ids)
    sizes = np.concatenate(block_sizes)
    documents = np.concatenate(document_batches)
    stream.write(lengths_to_offsets(sizes).astype("<i8").tobytes())
    stream.write(documents.tobytes())
    stream.write(struct.pack(_FOOTER, len(sizes), len(documents), _MAGIC))
    return len(documents), n_tokens


class TokenShard:
    """Random-access shard reader. ``documents`` holds per-document metadata and ``bounds`` their token offsets."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_start = file.size() - struct.calcsize(_FOOTER)
        if (
            footer_start < 0
            or file.read_at(len(_MAGIC), file.size() - len(_MAGIC)) != _MAGIC
        ):
            raise ValueError("The file is no token shard, or is cut short.")
        n_blocks, n_docs, _ = struct.unpack(
            _FOOTER, file.read_at(struct.calcsize(_FOOTER), footer_start)
        )
        index_bytes = 8 * (n_blocks + 1)
        document_bytes = _DOCUMENT.itemsize * n_docs
        metadata = file.read_at(
            index_bytes + document_bytes, footer_start - document_bytes - index_bytes
        )
        self._block_starts = np.frombuffer(metadata, "<i8", n_blocks + 1)
        self.documents = np.frombuffer(metadata, _DOCUMENT, n_docs, index_bytes)
        self.bounds = lengths_to_offsets(self.documents["n_tokens"])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, reading only the blocks that contain them."""
        offsets = self._block_starts[start // BLOCK_SIZE : -(-end // BLOCK_SIZE) + 1]
        data = np.frombuffer(
            self._file.read_at(int(offsets[-1] - offsets[0]), int(offsets[0])), np.uint8
        )
        return unpack(data, offsets[:-1] - offsets[0])[start % BLOCK_SIZE :][
            : end - start
        ]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of shards into one row per document, with ``doc_id``, ``start``, ``ids`` and ``ids_crc32``.

    ``start`` is the global token offset. The checksum covers the token ids as little-endian 32-bit integers.
    """
    shards = repartition_by_file(
        read_manifest(spark, folder).select("file", "start"), "start"
    )
    read_partition = partial(_read_shards, folder=Folder(spark, folder).path)
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, ids array<int>, ids_crc32 long"
    )


def _read_shards(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for manifest_entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{folder}/{manifest_entry['file']}") as file:
            shard = TokenShard(file)
            for start, end in chunk_ranges(shard.bounds, _IDS_PER_BATCH):
                documents, bounds = (
                    shard.documents[start:end],
                    shard.bounds[start : end + 1],
                )
                ids, offsets = shard.ids(bounds[0], bounds[-1]), bounds - bounds[0]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(
                            documents["doc_id"].copy(), mask=documents["is_null"].copy()
                        ),
                        "start": manifest_entry["start"] + bounds[:-1],
                        "ids": pa.ListArray.from_arrays(
                            offsets.astype(np.int32), ids.view(np.int32)
                        ),
                        "ids_crc32": [
                            zlib.crc32(doc_tokens)
                            for doc_tokens in np.split(ids, offsets[1:-1])
                        ],
                    }
                )
