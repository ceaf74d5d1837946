from types import SimpleNamespace

import pytest

from orderloom.errors import ConcurrentWriteError, InvalidInputError
from orderloom.llm.task_files import (
    create_file,
    part_name,
    read_manifest,
    resolve_output_folder,
    write_manifest,
)
from tests.llm.corpora import sort_rows


def test_same_task_id_in_another_application_does_not_overwrite_files(
    tmp_path, monkeypatch
):
    task_context = SimpleNamespace(partitionId=lambda: 0, taskAttemptId=lambda: 7)
    monkeypatch.setattr("pyspark.TaskContext.get", lambda: task_context)
    for content in (b"first", b"second"):
        with create_file(str(tmp_path), part_name(0, ".bin")) as stream:
            stream.write(content)
    assert sorted(file.read_bytes() for file in tmp_path.iterdir()) == [
        b"first",
        b"second",
    ]


def test_only_first_concurrent_writer_publishes_manifest(spark, tmp_path):
    first_folder, second_folder = (
        resolve_output_folder(spark, str(tmp_path)) for _ in range(2)
    )
    write_manifest(spark.sql("SELECT 'first' AS file"), first_folder)
    with pytest.raises(ConcurrentWriteError, match="Another writer"):
        write_manifest(spark.sql("SELECT 'second' AS file"), second_folder)
    with pytest.raises(ConcurrentWriteError, match="published already"):
        resolve_output_folder(spark, str(tmp_path))
    assert sort_rows(read_manifest(spark, str(tmp_path))) == [("first",)]


def test_failed_job_publishes_no_manifest_and_can_be_retried(spark, tmp_path):
    failing_df = spark.range(1, numPartitions=1).selectExpr(
        "string(raise_error('made-up fault')) AS file"
    )
    with pytest.raises(Exception, match="made-up fault"):
        write_manifest(failing_df, str(tmp_path))
    with pytest.raises(InvalidInputError, match="No job has finished"):
        read_manifest(spark, str(tmp_path))
    write_manifest(
        spark.sql("SELECT 'again' AS file"), resolve_output_folder(spark, str(tmp_path))
    )
    assert sort_rows(read_manifest(spark, str(tmp_path))) == [("again",)]
