from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderloom.errors import ConcurrentWriteError
from orderloom.llm.task_files import write_manifest
from orderloom.session import materialize
from tests.llm.corpora import documents, generate_text


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text(-5, 30)]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    clean = [
        (n, generate_text(1000 + n, 400), "xx", ("a", "b", None)[n % 3])
        for n in range(60)
    ] + [(None, generate_text(6, 50_000))]
    unidentified = [
        (100, None),
        (101, "12 34", "xx"),
        (102, generate_text(1, 300, "αβγδεζηθικλμ")),
    ]
    duplicates = [(200, clean[0][1]), (201, clean[1][1].replace(" ", "\n")), clean[2]]
    contaminated = [
        (300, f"{generate_text(7, 100)} {generate_text(-5, 30)}", "xx", "a")
    ]
    docs, id_counts = (
        documents(spark, clean + unidentified + duplicates + contaminated),
        [],
    )
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == documents(spark, []).dtypes
        docs = materialize(stage(spark, docs, data_dir))
        id_counts.append(Counter(row.doc_id for row in docs.select("doc_id").collect()))
    assert id_counts[:3] == [
        Counter(row[0] for row in rows)
        for rows in (clean + duplicates + contaminated, clean + contaminated, clean)
    ]
    assert set(id_counts[3]) <= set(id_counts[2]) and max(id_counts[3].values()) == 2
    assert id_counts[4] == id_counts[3]


def test_run_produces_contiguous_token_stream(spark, data_root):
    stored = (
        corpus_pipeline.run(spark, str(data_root / "sf0.001"))
        .orderBy("start")
        .collect()
    )
    assert len(stored) > 200 and stored[0].start == 0
    assert all(
        a.start + a.n_tokens == b.start and a.doc_id <= b.doc_id
        for a, b in zip(stored, stored[1:])
    )


def test_rejects_already_published_output_before_reading_input(spark, tmp_path):
    write_manifest(spark.sql("SELECT 'earlier' AS file"), str(tmp_path))
    with pytest.raises(ConcurrentWriteError, match="published already"):
        corpus_pipeline.run(spark, str(tmp_path / "absent"), str(tmp_path))


def test_empty_corpus_returns_no_rows(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).count() == 0
