import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.llm import language
from orderloom.llm.queries import corpus_table, language_predictions
from tests.llm.corpora import (
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)

# Synthetic languages. The second is written in two scripts.
ALPHABETS = [("aa", "aeiklmn"), ("bb", "ourstvw"), ("bb", "абвгдеж")]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 3 + n % 200, ALPHABETS[n % 3][1]), ALPHABETS[n % 3][0])
        for n in range(600)
    ]
    rows += [
        *make_edge_case_rows(),
        (1, None, "cc"),
        (2, "123 ?", "cc"),
        *[rows[30]] * 300,
    ]
    return language.fit_language_model(documents(spark, rows), sample_size=100)


def predict_languages(spark, model, texts: list) -> list:
    df = documents(spark, list(enumerate(texts))).select(
        "doc_id", language.identify_language(model).alias("found")
    )
    return [row.found for row in sorted(df.collect())]


def test_identifies_held_out_documents_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels = dict(stored_rows(corpus_dir, "documents", "doc_id", "lang"))
    predictions = language_predictions(spark, str(corpus_dir)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    assert len(predictions) == len(labels) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.97
    )
    assert np.mean([row.rejected for row in predictions]) < 0.01

    corrupted_label = F.expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)")
    docs = corpus_table(spark, str(corpus_dir), "documents").withColumn(
        "lang", corrupted_label
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert sort_rows(language_predictions(spark, str(tmp_path))) == sort_rows(
        predictions
    )


def test_fits_separate_centroids_for_each_script_of_a_language(spark, model):
    assert sorted(set(model.owners)) == ["aa", "bb"]
    predictions = predict_languages(
        spark,
        model,
        [generate_text(-1, 150, alphabet).upper() for _, alphabet in ALPHABETS],
    )
    assert [row.lang for row in predictions] == ["aa", "bb", "bb"]
    assert min(row.score for row in predictions) > 0.8


def test_rejects_unknown_language_but_accepts_short_long_and_repetitive_texts(
    spark, model
):
    texts = [
        generate_text(1, 100, "αβγδεζη"),
        "kalem",
        "mine lake " * 500,
        generate_text(2, 300_000, "aeiklmn"),
    ]
    predictions = predict_languages(spark, model, texts)
    assert [row.rejected for row in predictions] == [True, False, False, False]
    assert predictions[0].lang in model.owners and {
        row.lang for row in predictions[1:]
    } == {"aa"}


def test_texts_without_letters_are_undetermined(spark, model):
    assert set(
        map(tuple, predict_languages(spark, model, [None, "", " \n", "12 + 3² 🙂\x00"]))
    ) == {("und", 0.0, 0.0, True)}


def test_drop_unidentified_preserves_schema_and_duplicate_rows(spark, model):
    docs = documents(
        spark,
        [
            (None, "kalem"),
            (1, "worst"),
            (1, "worst"),
            (2, None),
            (3, generate_text(1, 100, "αβγδεζη")),
        ],
    )
    identified = language.drop_unidentified(docs, model)
    assert identified.dtypes == docs.dtypes and sort_rows(
        identified.select("doc_id")
    ) == [(1,), (1,), (None,)]


def test_ngram_counts_are_independent_of_block_size(monkeypatch):
    text = ("!" * 20 + generate_text(1, 80).replace("e", " 12345678, ")).encode()
    single_block_counts = language.count_ngrams(text)
    monkeypatch.setattr(language, "_BLOCK_CHARS", 7)
    assert np.array_equal(language.count_ngrams(text), single_block_counts)


def test_model_without_labels_returns_undetermined_and_rejects_nothing(spark):
    empty_model = language.fit_language_model(documents(spark, []))
    assert [
        tuple(row) for row in predict_languages(spark, empty_model, ["some words"])
    ] == [("und", 0.0, 1.0, False)]
    assert predict_languages(spark, empty_model, []) == []
