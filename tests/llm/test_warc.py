import gzip
import io
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from orderloom.llm import warc
from orderloom.llm.queries import page_archive
from tests.compare import assert_matches_reference_query
from tests.llm.corpora import sort_rows, generate_text, sha256, stored_rows, table

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})

# Synthetic records that simulate the output of a third-party crawler.
FOREIGN_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 9\r\n\r\nrobots: 1\r\n\r\n",
    b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: 14\r\n\r\n\r\n\r\nWARC/1.0\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
]


def expected_pages(rows: list[tuple]) -> list[tuple]:
    first_id_by_payload, pages = {}, []
    for page_id, _, html in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        payload = (html or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id != page_id
            else ("response", None)
        )
        pages.append((page_id, len(payload), sha256(payload), *type_and_ref))
    return sort_rows(pages)


def content(path: str) -> bytes:
    return Path(path.removeprefix("file:")).read_bytes()


def normalise(spark, folder: Path, compressed: bytes):
    (folder / "foreign.warc.gz").write_bytes(compressed)
    paths_df = spark.createDataFrame(
        pa.table({"path": [str(folder / "foreign.warc.gz"), None]})
    )
    return warc.normalise_archives(paths_df, str(folder / "normalised"))


def test_page_archive_matches_reference_on_stored_pages(spark, corpus_dir):
    archived_df = page_archive(spark, str(corpus_dir))
    assert sort_rows(archived_df) == expected_pages(
        stored_rows(corpus_dir, "pages", *SCHEMA.names)
    )
    assert_matches_reference_query(archived_df, "page_archive", corpus_dir)


def test_edge_case_pages_round_trip_through_write_normalise_and_read(
    spark, many_partitions, tmp_path
):
    # Synthetic pages, some of which contain injected WARC syntax.
    injected_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
    rows = [
        (3, "http://a.test/\r\nPage-ID: 1 é", injected_html),
        (2, None, injected_html),
        (2, None, injected_html),
        (None, "", injected_html),
    ]
    rows += [
        (4, "u", "é" * 50),
        (5, "u", "é" * 50),
        (6, "u", "x" * 99),
        (7, "u", "x" * 99),
        (8, "u", None),
        (9, "u", ""),
    ]
    rows += [
        (10, "u", generate_text(1, 400_000)),
        (None, "u", generate_text(2, 50)),
        *((n, "u", generate_text(3, 50)) for n in range(20, 90)),
    ]
    raw_archives_df = warc.write_archives(
        table(spark, SCHEMA, rows).coalesce(1), str(tmp_path / "a"), archive_bytes=1000
    )
    indexed_df = warc.normalise_archives(raw_archives_df, str(tmp_path / "b"))
    records_df = warc.read_records(indexed_df, index_bytes_per_task=997)
    assert sort_rows(warc.archived_pages(records_df)) == expected_pages(rows)
    pq.write_table(
        pa.table(list(zip(*rows)), schema=SCHEMA), tmp_path / "pages.parquet"
    )
    assert_matches_reference_query(
        warc.archived_pages(records_df), "page_archive", tmp_path
    )
    resolved_df = warc.resolve_revisits(records_df).selectExpr(
        "bigint(fields['page-id'])", "string(payload)"
    )
    assert sort_rows(resolved_df) == sort_rows(
        (page_id, html or "") for page_id, _, html in rows
    )

    archives = indexed_df.collect()
    assert len(archives) == 2
    assert all(
        gzip.decompress(content(row.path)) == gzip.decompress(content(row.source))
        for row in archives
    )
    headers = [
        row.fields
        for row in records_df.filter(
            "fields['warc-type'] = 'response' OR length(payload) = 0"
        ).collect()
    ]
    response_ids = {
        header["warc-record-id"]
        for header in headers
        if header["warc-type"] == "response"
    }
    assert len(headers) == len(rows)
    assert all(
        header["warc-refers-to"] in response_ids
        for header in headers
        if header["warc-type"] == "revisit"
    )


def test_each_record_is_written_as_an_indexed_gzip_member(spark, tmp_path):
    warc_bytes = b"".join(FOREIGN_RECORDS)
    indexed_df = normalise(
        spark, tmp_path, gzip.compress(warc_bytes[:70]) + gzip.compress(warc_bytes[70:])
    )
    (archive,) = indexed_df.collect()
    entries = [
        json.loads(line)
        for line in content(archive.path + warc.INDEX_SUFFIX).splitlines()
    ]
    members = [
        content(archive.path)[entry["offset"] :][: entry["length"]] for entry in entries
    ]
    assert [gzip.decompress(member) for member in members] == FOREIGN_RECORDS
    assert [entry["type"] for entry in entries] == ["warcinfo", "resource", "metadata"]
    payloads = [
        row.payload for row in warc.read_records(indexed_df).orderBy("offset").collect()
    ]
    assert payloads == [b"robots: 1", b"\r\n\r\nWARC/1.0\r\n", b""]


@pytest.mark.parametrize(
    "compressed",
    # Deliberately corrupted archives.
    [
        gzip.compress(FOREIGN_RECORDS[0])[:-12],
        gzip.compress(FOREIGN_RECORDS[0][:-8]),
        gzip.compress(b"GET /\r\n\r\n"),
    ],
    ids=["cut stream", "cut record", "no record"],
)
def test_corrupt_archive_raises_with_filename_and_leaves_no_part_files(
    spark, tmp_path, compressed
):
    with pytest.raises(PythonException, match="foreign.warc.gz is no sound"):
        normalise(spark, tmp_path, compressed)
    assert not list((tmp_path / "normalised").glob("part-*"))


@pytest.mark.parametrize("line_end", [b"", b"\n"])
def test_rejects_non_warc_file_after_reading_only_leading_bytes(line_end):
    source = io.BytesIO((b'{"text": "made up"}' + line_end) * 100_000)
    with pytest.raises(ValueError, match="version line"):
        warc._read_header(source)
    assert source.tell() < 100


def test_parses_folded_header_lines_as_continuations():
    # A synthetic record with a continuation line that looks like a new header field.
    header = b"WARC/1.0\r\nWARC-Type:\r\n\tresource\r\nNote: see\r\n  also: this\r\nContent-Length:\r\n 2\r\n"
    member = gzip.compress(header + b"\r\nok\r\n\r\n")
    record = warc.fetch_record(pa.BufferReader(member), 0, len(member))
    assert record["fields"] == {
        "warc-type": "resource",
        "note": "see also: this",
        "content-length": "2",
    }
    assert record["payload"] == b"ok"


def test_revisit_without_matching_response_has_null_payload(spark):
    rows = [
        (1, {"warc-type": "response"}, b"undigested"),
        (2, {"warc-type": "revisit"}, b""),
        (3, {"warc-type": "revisit", "warc-payload-digest": "elsewhere"}, b""),
        (4, {}, b"untyped"),
    ]
    schema = pa.schema(
        {
            "offset": pa.int64(),
            "fields": pa.map_(pa.string(), pa.string()),
            "payload": pa.binary(),
        }
    )
    records_df = table(spark, schema, rows).select(*schema.names)
    resolved_df = warc.resolve_revisits(records_df).drop("fields")
    assert sort_rows(resolved_df) == [
        (1, b"undigested"),
        (2, None),
        (3, None),
        (4, b"untyped"),
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    raw_archives_df = warc.write_archives(table(spark, SCHEMA, []), str(tmp_path / "a"))
    assert (
        warc.read_records(
            warc.normalise_archives(raw_archives_df, str(tmp_path / "b"))
        ).count()
        == 0
    )
