"""Web archives (WARC 1.1): writing pages, normalising the compression, and reading records by offset.

An archive compressed as a single gzip stream is not splittable. ``normalise_archives`` decompresses such a
file once, rewrites each record as a separate gzip member, and writes a sidecar offset index. This allows
random access to individual records and lets multiple tasks read one archive in parallel.
"""

from __future__ import annotations

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.arrays import flatten_binary_array, split_batches
from orderloom.llm.corpus import broadcast_if_small, text_bytes, working_space
from orderloom.llm.task_files import (
    create_file,
    repartition_by_file,
    open_file,
    part_name,
    read_manifest,
    resolve_output_folder,
    write_manifest,
)
from orderloom.operators.keyed import join_dimension
from orderloom.session import materialize
from orderloom.sources.files import Folder

INDEX_SUFFIX = ".idx"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END, _BLANK_LINE = "\r\n", b"\r\n\r\n"
_EMPTY_LINES = (b"\r\n", b"\n")
_FOLD = re.compile(r"\n[ \t]+")
_VERSION_LINE_BYTES = 32
_GZIP_FRAMING = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    archive_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) and return each archive's ``path``.

    Each archive is a single gzip stream of up to roughly ``archive_bytes`` uncompressed bytes. Payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response record,
    and the others as revisit records that reference it and omit the payload.

    Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and whitespace in URLs is
    percent-encoded. Null ids sort last. Every row is written, and all rows tied for the smallest id are
    responses. Other columns are ignored. Empty input produces no archives.
    """
    spark = pages.sparkSession
    folder = resolve_output_folder(spark, folder)
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    typed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_bytes("html").alias("payload"),
    )
    hashed_pages = typed_pages.withColumn("digest", F.sha2("payload", 256))
    pages_by_digest = hashed_pages.filter(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    duplicates = pages_by_digest.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("copies")
    ).filter("copies > 1")
    with working_space(spark) as scratch:
        pages_with_refs = hashed_pages.join(
            broadcast_if_small(scratch.materialize(duplicates.drop("copies"))),
            "digest",
            "left",
        )
        pages_with_refs = pages_with_refs.withColumn(
            "refers_to", F.expr("if(page_id <=> first_id, NULL, first_id)")
        )
        write_partition = partial(
            _write_streams, folder=folder, archive_bytes=archive_bytes, level=level
        )
        write_manifest(
            pages_with_refs.select(
                _serialize_record(warc_date).alias("record")
            ).mapInArrow(write_partition, "file string"),
            folder,
        )
    return list_archives(spark, folder)


def _serialize_record(warc_date: str) -> Column:
    """Serialize a page as a binary WARC record, omitting header fields whose value is null."""
    is_revisit = F.col("refers_to").isNotNull()
    http_prefix = f"HTTP/1.1 200 OK{_LINE_END}Content-Type: text/html; charset=utf-8{_LINE_END}Content-Length: "
    http_header = F.concat(
        F.lit(http_prefix), F.length("payload"), F.lit(2 * _LINE_END)
    ).cast("binary")
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload"))
    target_uri = F.coalesce("url", F.lit("about:blank"))
    for char in " \t\r\n":
        target_uri = F.replace(target_uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": target_uri,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("refers_to")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("refers_to"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(block),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    header = F.concat_ws(_LINE_END, F.lit("WARC/1.1"), *lines).cast("binary")
    return F.concat(header, F.lit(_BLANK_LINE), block, F.lit(_BLANK_LINE))


def _record_id(id_column: str) -> Column:
    """Build a deterministic, name-based UUID so that a revisit can reference its response without a lookup."""
    name_hash = F.md5(F.concat_ws(" ", id_column, "digest"))
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-a$4-$5>"
    )


def _write_streams(
    batches: Iterable[pa.RecordBatch], folder: str, archive_bytes: int, level: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        flatten_binary_array(batch["record"])[0]
        for batch in split_batches(batches, "record", _CHUNK_BYTES)
    )
    for file_index, first_chunk in enumerate(chunks):
        name = part_name(file_index, ".warc.gz")
        compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
        uncompressed_bytes = 0
        with create_file(folder, name) as stream:
            for chunk in chain([first_chunk], chunks):
                stream.write(compressor.compress(chunk))
                uncompressed_bytes += len(chunk)
                if uncompressed_bytes >= archive_bytes:
                    break
            stream.write(compressor.flush())
        yield pa.record_batch({"file": [name]})


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest of a folder written or normalised by this module, with each archive's ``path``."""
    path = F.concat(F.lit(f"{Folder(spark, folder).path}/"), "file")
    return read_manifest(spark, folder).withColumn("path", path)


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the gzip archives at ``path`` into ``folder`` with one member per record, using one task per archive.

    Records are preserved byte for byte regardless of the source's gzip member boundaries, and are streamed so
    they need not fit in memory. Each output archive gets a sidecar JSON Lines index with every record's
    ``offset``, ``length``, ``type``, ``id`` and ``uri``. A truncated or malformed archive fails the job with an
    error naming the file. Returns each output archive's ``path``, ``source``, ``n_records`` and ``index_bytes``.
    """
    spark = archives.sparkSession
    folder = resolve_output_folder(spark, folder)

    def normalise_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file_index, source in enumerate(
            chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        ):
            name = part_name(file_index, ".warc.gz")
            with create_file(folder, name + INDEX_SUFFIX) as index, create_file(
                folder, name
            ) as target:
                try:
                    with open_file(source) as compressed, gzip.GzipFile(
                        fileobj=compressed, mode="rb"
                    ) as decompressed:
                        n_records = _rewrite_records(decompressed, target, index, level)
                except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as exc:
                    raise ValueError(
                        f"{source} is no sound gzip WARC archive: {exc}"
                    ) from exc
                entry = {
                    "file": name,
                    "source": source,
                    "n_records": n_records,
                    "index_bytes": index.tell(),
                }
            yield pa.RecordBatch.from_pylist([entry])

    sources = repartition_by_file(
        archives.select("path").filter("path IS NOT NULL"), "path"
    )
    write_manifest(
        sources.mapInArrow(
            normalise_partition,
            "file string, source string, n_records long, index_bytes long",
        ),
        folder,
    )
    return list_archives(spark, folder)


def _rewrite_records(
    source: BinaryIO, target: pa.NativeFile, index: pa.NativeFile, level: int
) -> int:
    n_records = 0
    while header := _read_header(source):
        fields = _fields(header)
        offset = target.tell()
        compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
        if not fields.get("content-length", "").isdigit():
            raise ValueError(f"record {n_records} states no length")
        target.write(compressor.compress(header))
        remaining = int(fields["content-length"])
        while remaining:
            chunk = source.read(min(remaining, _CHUNK_BYTES))
            if not chunk:
                raise ValueError(f"record {n_records} is cut short")
            target.write(compressor.compress(chunk))
            remaining -= len(chunk)
        target.write(compressor.compress(_BLANK_LINE) + compressor.flush())
        entry = {
            "offset": offset,
            "length": target.tell() - offset,
            "type": fields.get("warc-type"),
            "id": fields.get("warc-record-id"),
            "uri": fields.get("warc-target-uri"),
        }
        index.write(json.dumps(entry).encode() + b"\n")
        n_records += 1
    return n_records


def _read_header(source: BinaryIO) -> bytes:
    """Read the next record's header, including the trailing blank line. Return empty bytes at EOF.

    The version line is validated first to avoid reading an entire non-WARC file into memory as one header.
    """
    version = source.readline(_VERSION_LINE_BYTES)
    while version in _EMPTY_LINES:
        version = source.readline(_VERSION_LINE_BYTES)
    if not version:
        return b""
    if not (version.startswith(b"WARC/") and version.endswith(b"\n")):
        raise ValueError(f"a record starts with {version!r} instead of a version line")
    lines = [version]
    while lines[-1] not in _EMPTY_LINES:
        lines.append(source.readline())
        if not lines[-1]:
            raise ValueError("the last header is cut short")
    return b"".join(lines)


def _fields(header: bytes) -> dict[str, str]:
    """Parse the fields after a header's first line into a dict keyed by lowercase name, unfolding continuation lines."""
    unfolded = _FOLD.sub(" ", header.decode(errors="replace").replace(_LINE_END, "\n"))
    pairs = (line.partition(":") for line in unfolded.split("\n")[1:])
    return {name.lower(): value.strip(" \t\r") for name, colon, value in pairs if colon}


def read_records(archives: DataFrame, index_bytes_per_task: int = 4 << 20) -> DataFrame:
    """Read all records from normalised archives using their indexes, splitting large indexes across tasks.

    Each row has the record's ``path``, ``offset``, WARC ``fields``, ``http_fields`` (if its content block is an
    HTTP message) and ``payload``. Field names are lowercase.
    """
    split_starts = F.sequence(
        F.lit(0), F.col("index_bytes") - 1, F.lit(index_bytes_per_task)
    )
    splits = archives.filter("n_records > 0").select(
        "path", F.explode(split_starts).alias("first")
    )
    splits = repartition_by_file(
        splits.select(F.struct("path", "first").alias("part")), "part"
    ).select("part.*")
    schema = "path string, offset long, fields map<string, string>, http_fields map<string, string>, payload binary"
    return splits.mapInArrow(
        partial(_read_parts, index_bytes=index_bytes_per_task), schema
    )


def _read_parts(
    batches: Iterable[pa.RecordBatch], index_bytes: int
) -> Iterator[pa.RecordBatch]:
    map_type = pa.map_(pa.string(), pa.string())
    schema = pa.schema(
        {
            "path": pa.string(),
            "offset": pa.int64(),
            "fields": map_type,
            "http_fields": map_type,
            "payload": pa.binary(),
        }
    )
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = split["path"]
        with open_file(path) as archive:
            entries = _index_entries(
                path + INDEX_SUFFIX, split["first"], split["first"] + index_bytes
            )
            for _, chunk_entries in groupby(
                entries, lambda entry: entry["offset"] // _CHUNK_BYTES
            ):
                records = [
                    {
                        "path": path,
                        **fetch_record(archive, entry["offset"], entry["length"]),
                    }
                    for entry in chunk_entries
                ]
                yield pa.RecordBatch.from_pylist(records, schema)


def _index_entries(path: str, start: int, end: int) -> Iterator[dict]:
    """Yield the index entries whose lines begin in the byte range ``[start, end)``."""
    with open_file(path) as file:
        file.seek(max(start - 1, 0))
        reader = io.BufferedReader(file)
        position = start - 1 + len(reader.readline()) if start else 0
        while position < end and (line := reader.readline()):
            yield json.loads(line)
            position += len(line)


def fetch_record(archive: pa.NativeFile, offset: int, length: int) -> dict:
    """Fetch one record from a normalised archive, reading only its gzip member."""
    record = zlib.decompress(archive.read_at(length, offset), _GZIP_FRAMING)
    header, body = _split_header_and_body(record)
    fields = _fields(header)
    block = body[: int(fields["content-length"])]
    is_http = fields.get("content-type", "").startswith("application/http")
    http_header, payload = _split_header_and_body(block) if is_http else (b"", block)
    return {
        "offset": offset,
        "fields": fields,
        "http_fields": _fields(http_header),
        "payload": payload,
    }


def _split_header_and_body(message: bytes) -> tuple[bytes, bytes]:
    separator = re.search(rb"\n\r?\n", message)
    return (
        (message[: separator.start()], message[separator.end() :])
        if separator
        else (message, b"")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Set each revisit's ``payload`` to that of a response with the same digest, or null if there is none.

    Only responses referenced by a revisit are aggregated, and duplicates are combined map-side before the shuffle.
    """
    record_type = F.col("fields")["warc-type"]
    digest = F.col("fields")["warc-payload-digest"]
    is_revisit = record_type.eqNullSafe("revisit")
    revisits = materialize(
        records.filter(is_revisit).drop("payload").withColumn("digest", digest)
    )
    revisit_digests = broadcast_if_small(
        materialize(revisits.select("digest").dropna().distinct())
    )
    responses = records.filter(record_type == "response").select(
        digest.alias("digest"), "payload"
    )
    payloads_by_digest = join_dimension(
        responses, revisit_digests, ["digest"], "left_semi"
    ).groupBy("digest")
    resolved_revisits = join_dimension(
        revisits, payloads_by_digest.agg(F.min("payload").alias("payload")), ["digest"]
    )
    return records.filter(~is_revisit).unionByName(resolved_revisits.drop("digest"))


def archived_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to`` per page record.

    For responses, size and digest are computed from the payload as read. For revisits, they come from the
    headers, which describe the referenced payload.
    """
    fields = F.col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    declared_bytes = F.col("http_fields")["content-length"].try_cast("long")
    declared_digest = F.substring_index(fields["warc-payload-digest"], ":", -1)
    return records.filter(fields["warc-type"].isin("response", "revisit")).select(
        fields["page-id"].try_cast("long").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        fields["warc-type"].alias("record_type"),
        fields["refers-to-page-id"].try_cast("long").alias("refers_to"),
    )
