"""Queries that run the corpus operators with production settings on full tables in a data directory."""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.errors import ConfigurationError
from orderloom.llm import (
    decontamination,
    language,
    mixing,
    neighbours,
    repeats,
    simhash,
    token_files,
    urls,
    warc,
)
from orderloom.session import ScratchSpace, get_shared_folder
from orderloom.sources.tables import table_path

log = logging.getLogger(__name__)

URL_RULES = (
    urls.Rule(urls.BLOCK, "net", "/"),
    urls.Rule(urls.ALLOW, "example.net", "/en/"),
    urls.Rule(urls.BLOCK, "example.com", "/de/"),
    urls.Rule(urls.ALLOW, "org", "/fr/"),
)
MIX_RECIPE = mixing.MixConfig(weights=(3, 1, 2), volume=1.5, max_copies=2)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(embeddings),
        embeddings.filter("vec_id % 50 = 0"),
        count=5,
    )


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more; return each document's removal counts and output digest."""
    return repeats.remove_repeats(
        corpus_table(spark, data_dir, "documents"), window=100
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the URL rules, falling back to host reputation."""
    return urls.classify_pages(corpus_table(spark, data_dir, "pages"), URL_RULES)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        corpus_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 13-gram overlap with the benchmark and a digest of the matched item ids."""
    documents, benchmark = (
        corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.benchmark_overlap(
        documents, benchmark, window_words=13, min_percent=5
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def export_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents as token shards, then read back each document's offset, token count and checksum.

    ``folder`` defaults to a new path in the shared folder, and ``tokenizer_dir`` to the ``TOKENIZER_DIR``
    environment variable.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}."
        )
    folder = folder or _new_output_folder(docs.sparkSession, "tokens")
    token_files.write_token_files(
        docs, folder, os.path.join(tokenizer_dir, TOKENIZER_FILE), END_OF_DOCUMENT
    )
    exported = token_files.read_token_files(docs.sparkSession, folder)
    return exported.selectExpr(
        "doc_id", "start", "bigint(size(ids)) AS n_tokens", "ids_crc32"
    )


def token_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole corpus as token shards and return each document's location in them."""
    return export_tokens(corpus_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, normalise and index the archives, and return the archived pages."""
    with ScratchSpace(spark) as scratch:
        streams = warc.write_archives(
            corpus_table(spark, data_dir, "pages"),
            scratch.new_path(),
            min_revisit_bytes=100,
        )
        indexed = warc.normalise_archives(
            streams, _new_output_folder(spark, "archives")
        )
    return warc.archived_pages(warc.read_records(indexed))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document for a data mix 1.5 times the size of the corpus."""
    return mixing.plan_mix(corpus_table(spark, data_dir, "documents"), MIX_RECIPE)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    documents = corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language.fit_language_model(documents.filter("NOT held_out"))
    predictions = documents.withColumn("found", language.identify_language(model))
    return predictions.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.rejected"
    )


def _new_output_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder for output that persists after the application exits."""
    folder = f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"
    log.info("Writing %s to %s", label, folder)
    return folder
