import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from orderloom.llm import pfor, tokenizing
from orderloom.llm.queries import TOKENIZER_FILE, token_export
from orderloom.llm.task_files import open_file
from orderloom.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.corpora import sort_rows, documents, make_edge_case_rows, stored_rows


@pytest.fixture(scope="module")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


def encode_with_reference_tokenizer(tokenizer_path: Path, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("percentile", [0.1, 50, 95, 100])
def test_pfor_round_trips_values_of_any_bit_width(percentile):
    rng = np.random.default_rng(6)
    samples = [
        rng.integers(0, 2**bits, 200) >> rng.integers(0, bits + 1, 200)
        for bits in range(33)
    ]
    values = np.concatenate(
        [*samples, [7] * 300, [0, 2**32 - 1] * 150, [2**32 - 1] * 5]
    ).astype(np.uint32)
    data, offsets = pfor.pack(values, percentile)
    assert np.array_equal(pfor.unpack(data, offsets[:-1])[: len(values)], values)
    assert np.array_equal(pfor.unpack(data, offsets[7:8]), values[7 * 128 : 8 * 128])


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    values = np.array([1000, 1001, 1002, 1003] * 32, np.uint32)
    values[4] = 1000 + (0x0102 << 2)
    data, _ = pfor.pack(values)
    assert data.tobytes() == b"\xe8\x03\0\0" + bytes([2, 1, 2]) + b"\xe4" * 32 + bytes(
        [4, 0x02, 0x01]
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED", 50)
    rng = random.Random(7)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0\u2003'.,!$)\"-<@[`{/:éàÿ×÷ªÀ²Zs7漢🙂",
        " ",
        "\n",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    encoder = tokenizing.TextEncoder((tokenizer_dir / name).read_text(encoding="utf-8"))
    ids, offsets = encoder.encode(pa.array(texts).cast(pa.binary()))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == encode_with_reference_tokenizer(tokenizer_dir / name, texts)


def test_token_export_matches_reference_on_stored_documents(
    spark, corpus_dir, tokenizer_dir
):
    doc_ids, texts = zip(
        *sorted(stored_rows(corpus_dir, "documents", "doc_id", "text"))
    )
    expected, start = [], 0
    for doc_id, ids in zip(
        doc_ids, encode_with_reference_tokenizer(tokenizer_dir / TOKENIZER_FILE, texts)
    ):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert sort_rows(token_export(spark, str(corpus_dir))) == sort_rows(expected)


def test_edge_case_rows_are_written_across_shards_in_id_order(
    spark, many_partitions, tmp_path, tokenizer_dir
):
    rows = [*make_edge_case_rows(), *((n, f"word {n} " * 80_000) for n in range(1, 5))]
    tokenizer_path = tokenizer_dir / TOKENIZER_FILE
    folder = str(tmp_path / "with space")
    manifest = write_token_files(
        documents(spark, rows), folder, str(tokenizer_path), end_id=9, shard_tokens=1000
    ).collect()
    actual = read_token_files(spark, folder).orderBy("start").collect()
    expected = [
        (row[0], [*ids, 9])
        for row, ids in zip(
            rows,
            encode_with_reference_tokenizer(tokenizer_path, [row[1] for row in rows]),
        )
    ]
    assert sort_rows((row.doc_id, row.ids) for row in actual) == sort_rows(expected)
    assert [row.doc_id for row in actual] == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
        None,
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([len(row.ids) for row in actual])[:-1],
    ]

    token_stream = np.concatenate([row.ids for row in actual])
    largest_shard = max(manifest, key=lambda shard: shard.n_tokens)
    assert len(manifest) > 3
    with open_file(f"{folder}/{largest_shard.file}") as shard:
        assert np.array_equal(
            TokenShard(shard).ids(1000, 1300),
            token_stream[largest_shard.start :][1000:1300],
        )


def test_files_from_failed_task_attempts_are_ignored(spark, tmp_path, tokenizer_dir):
    (tmp_path / "part-00000000-000000-0.pfor").write_bytes(
        b"made-up remains of a lost task"
    )
    write_token_files(
        documents(spark, [(1, None)]),
        str(tmp_path),
        str(tokenizer_dir / TOKENIZER_FILE),
        end_id=2,
    )
    assert sort_rows(read_token_files(spark, str(tmp_path)).drop("ids_crc32")) == [
        (1, 0, [2])
    ]


def test_empty_input_writes_no_shards(spark, tmp_path, tokenizer_dir):
    manifest_df = write_token_files(
        documents(spark, []),
        str(tmp_path),
        str(tokenizer_dir / TOKENIZER_FILE),
        end_id=2,
    )
    assert (
        manifest_df.count() == 0 and read_token_files(spark, str(tmp_path)).count() == 0
    )
