"""Build token shards from raw documents: language filtering, near-deduplication, decontamination, mixing, tokenization.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages except the
last preserve their input columns, regardless of column names. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.language import drop_unidentified, fit_language_model
from orderloom.llm.mixing import mix_documents
from orderloom.llm.queries import MIX_RECIPE, corpus_table, export_tokens
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.llm.task_files import resolve_output_folder
from orderloom.session import ScratchSpace, build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts that match no language or have no letters."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id (nulls last) per group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least 5% benchmark text. Documents with no words are kept."""
    return drop_contaminated(
        docs, corpus_table(spark, sf_dir, "benchmark"), window_words=13, min_percent=5
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target weight, preserving document ids."""
    return mix_documents(docs, MIX_RECIPE)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token shards and return their locations. Null text counts as empty."""
    return export_tokens(docs, folder)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet in shared storage.

    Token shards are written to ``folder``, which defaults to a new directory in shared storage. An
    already published output directory is rejected before the first stage starts.
    """
    folder = folder and resolve_output_folder(spark, folder)
    *selection_stages, (_, output_stage) = STAGES
    docs = corpus_table(spark, sf_dir, "documents")
    with ExitStack() as scratch_stack:
        for _, stage in selection_stages:
            # Exiting the block deletes the stage's input, so at most two copies of the corpus exist at a time.
            with scratch_stack.pop_all():
                docs = scratch_stack.enter_context(ScratchSpace(spark)).materialize(
                    stage(spark, docs, sf_dir)
                )
        return output_stage(spark, docs, sf_dir, folder)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn a folder's documents into token shards for training."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the token shards, which all executors share"
    )
    arguments = parser.parse_args()
    written = run(
        build_session("corpus pipeline"), arguments.data_dir, arguments.output
    )
    written.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()
