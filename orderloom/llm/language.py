"""Language identification using a nearest-centroid classifier over character n-gram TF-IDF vectors.

Each language is clustered into several centroids to cover its different scripts and registers.
A text is assigned the language of the centroid with the highest cosine similarity.

A text is rejected if it scores well below the baseline of that language's training texts. Short texts score
low against every centroid, so the baseline comes from texts with a similar number of distinct n-grams.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.errors import InvalidInputError
from orderloom.llm.corpus import text_bytes
from orderloom.operators.keyed import top_n_per_key

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
# Caps the size of the model, which is sent to every executor. Each centroid takes 256 KiB.
MAX_CENTROIDS = 1024

_SIZE_CLASSES = FEATURE_BITS + 2
_BLOCK_CHARS = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")

Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Per-feature ``idf``, unit-length ``centroids`` as matrix columns, and each centroid's language in ``owners``.

    ``usual_scores`` holds the baselines: mean cosine similarity to the nearest centroid, by language and size class.
    """

    idf: np.ndarray
    centroids: np.ndarray
    owners: list[str]
    usual_scores: dict[str, np.ndarray]


def fit_language_model(
    labelled: DataFrame, centroids_per_language: int = 4, sample_size: int = 1000
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

    Document frequencies and baseline scores are computed over all remaining rows. Centroids are fitted on a
    deterministic sample of at most ``sample_size`` distinct texts per language.
    """
    docs = labelled.select(
        F.col("lang").cast("string"), text_bytes().alias("text")
    ).filter("lang IS NOT NULL")
    docs = docs.filter(F.col("text").cast("string").rlike(r"\p{L}"))
    max_languages = MAX_CENTROIDS // centroids_per_language
    distinct_counts = (
        docs.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(distinct_counts) > max_languages:
        raise InvalidInputError(
            f"The labels name more than the {max_languages} languages that a model can hold."
        )
    if not distinct_counts:
        return LanguageModel(
            np.ones(FEATURES, np.float32), np.zeros((FEATURES, 0), np.float32), [], {}
        )

    idf = _inverse_document_frequencies(docs)

    def cluster(vectors: pa.Table) -> pa.Table:
        return _fit_centroids(vectors, centroids_per_language)

    vectors = _sample_vectors(docs, dict(distinct_counts), sample_size, idf)
    clusters = (
        vectors.groupBy("lang")
        .applyInArrow(cluster, "lang string, number long, centroid array<float>")
        .toArrow()
    )
    clusters = clusters.sort_by([("lang", "ascending"), ("number", "ascending")])
    centroids = (
        clusters["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    )
    model = LanguageModel(
        idf, np.ascontiguousarray(centroids.T), clusters["lang"].to_pylist(), {}
    )
    return replace(model, usual_scores=_compute_baseline_scores(docs, model))


def identify_language(model: LanguageModel, min_closeness: float = 0.4) -> Column:
    """Classify each row's full ``text``, returning a struct of ``lang``, ``score``, ``closeness`` and ``rejected``.

    ``score`` is the cosine similarity to the nearest centroid, and ties go to the language that sorts first.
    ``closeness`` is the score divided by the baseline. Texts below ``min_closeness`` are rejected but keep
    their predicted language. Texts that are null or have no letters are labelled ``und``, scored 0 and rejected.
    An empty model also labels all other texts ``und``, but does not reject them.
    """

    @F.arrow_udf("lang string, score double, closeness double, rejected boolean")
    def identify_languages(texts: pa.Array) -> pa.Array:
        predictions = [_predict_language(model, text.as_py()) for text in texts]
        closeness = np.array(
            [_normalise_score(model, *prediction) for prediction in predictions]
        )
        languages, scores = (
            [prediction[i] for prediction in predictions] for i in range(2)
        )
        columns = [
            pa.array(languages, pa.string()),
            pa.array(scores, pa.float64()),
            closeness,
            closeness < min_closeness,
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang", "score", "closeness", "rejected"]
        )

    return identify_languages(text_bytes())


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_closeness: float = 0.4
) -> DataFrame:
    """Drop rows that ``identify_language`` rejects, preserving all columns and remaining duplicates."""
    return docs.filter(~identify_language(model, min_closeness).rejected)


def _predict_language(model: LanguageModel, text: bytes) -> tuple[str, float, int]:
    """Return a text's language, score and size class (the bit length of its distinct n-gram count)."""
    features, weights = _tfidf_vector(text, model.idf)
    size_class = len(features).bit_length()
    if not size_class or not model.owners:
        return UNDETERMINED, 0.0, size_class
    similarities = weights @ model.centroids.take(features, axis=0)
    return (
        model.owners[similarities.argmax()],
        min(float(similarities.max()), 1.0),
        size_class,
    )


def _normalise_score(
    model: LanguageModel, language: str, score: float, size_class: int
) -> float:
    if not size_class:
        return 0.0
    baselines = model.usual_scores.get(language)
    return 1.0 if baselines is None else score / baselines[size_class]


def count_ngrams(text: bytes) -> Vector:
    """Return distinct n-gram hashes and their counts for a text's lowercased letters, with one space around words."""
    lowercased = text.decode(errors="replace").lower() + " "
    block_counts = []
    prefix = np.array([_SPACE], np.uint32)
    for start in range(0, len(lowercased), _BLOCK_CHARS):
        codes = np.frombuffer(
            lowercased[start : start + _BLOCK_CHARS].encode("utf-32-le"), np.uint32
        )
        codes = np.concatenate(
            [prefix, np.where(np.strings.isalpha(codes.view("U1")), codes, _SPACE)]
        )
        keep_mask = codes != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[0] = True
        codes = codes[keep_mask]
        if len(codes) > len(prefix):
            block_counts.append(
                np.unique(_hash_ngrams(codes, len(prefix)), return_counts=True)
            )
            prefix = codes[1 - MAX_NGRAM_SIZE :]
    if len(block_counts) == 1:
        return block_counts[0]
    totals = np.zeros(FEATURES, np.int64)
    for features, counts in block_counts:
        totals[features] += counts
    return np.flatnonzero(totals), totals[totals > 0]


def _hash_ngrams(codes: np.ndarray, prefix_len: int) -> np.ndarray:
    """Return the feature indices of all n-grams that end after the first ``prefix_len`` characters."""
    hashes_by_size = [codes * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_SIZE):
        prev_hashes = hashes_by_size[-1][:-1]
        hashes_by_size.append(
            ((prev_hashes ^ prev_hashes >> 15) + codes[offset:]) * _HASH_MULTIPLIER
        )
    return (
        np.concatenate(
            [
                hashes[max(prefix_len - offset, 0) :]
                for offset, hashes in enumerate(hashes_by_size)
            ]
        )
        >> 32 - FEATURE_BITS
    )


def _tfidf_vector(text: bytes, idf: np.ndarray) -> Vector:
    features, counts = count_ngrams(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, weights / np.sqrt(weights @ weights)


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compute a partition's document frequencies, with its total document count in one extra slot."""
        doc_counts = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            doc_counts[FEATURES] += len(batch)
            for text in batch["text"]:
                doc_counts[count_ngrams(text.as_py())[0]] += 1
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_counts),
                "documents": doc_counts[doc_counts > 0],
            }
        )

    partial_counts = docs.select("text").mapInArrow(
        count_documents, "feature long, documents long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_counts = np.zeros(FEATURES + 1)
    doc_counts[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (
        1 + np.log((1 + doc_counts[FEATURES]) / (1 + doc_counts[:FEATURES]))
    ).astype(np.float32)


def _sample_vectors(
    docs: DataFrame, distinct_counts: dict[str, int], sample_size: int, idf: np.ndarray
) -> DataFrame:
    """Sample each language's vectors by lowest text hash, vectorizing only about twice ``sample_size`` texts each."""
    fractions = F.map_from_arrays(
        F.lit(list(distinct_counts)),
        F.lit([2 * sample_size / max(n, 1) for n in distinct_counts.values()]),
    )
    hashed = docs.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 11) / 2**53
    )
    candidates = hashed.filter(F.col("draw") < fractions[F.col("lang")]).distinct()
    schema = "lang string, draw double, features array<int>, weights array<float>"
    return top_n_per_key(
        candidates.mapInArrow(partial(_add_vectors, idf=idf), schema),
        ["lang"],
        ["draw"],
        sample_size,
    )


def _add_vectors(
    batches: Iterable[pa.RecordBatch], idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [_tfidf_vector(text.as_py(), idf) for text in batch["text"]]
        features = pa.array(
            [features.astype(np.int32) for features, _ in vectors], pa.list_(pa.int32())
        )
        weights = pa.array([weights for _, weights in vectors], pa.list_(pa.float32()))
        yield pa.record_batch(
            {
                "lang": batch["lang"],
                "draw": batch["draw"],
                "features": features,
                "weights": weights,
            }
        )


def _fit_centroids(vectors: pa.Table, count: int) -> pa.Table:
    """Run spherical k-means on one language's sample until the mean cosine similarity converges."""
    vectors = vectors.sort_by("draw")
    feature_lists = vectors["features"].combine_chunks()
    row_indices = feature_lists.value_parent_indices().to_numpy()
    features = feature_lists.flatten().to_numpy()
    weights = vectors["weights"].combine_chunks().flatten().to_numpy()
    labels = np.arange(len(vectors)) % count
    objective = -1.0
    while True:
        sums = np.bincount(
            labels[row_indices] * FEATURES + features, weights, count * FEATURES
        ).reshape(count, FEATURES)
        centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), 1e-30
        )
        similarities = np.array(
            [
                np.bincount(row_indices, weights * centroid[features], len(vectors))
                for centroid in centroids
            ]
        )
        labels = similarities.argmax(axis=0)
        prev_objective = objective
        objective = similarities.max(axis=0).mean()
        if objective - prev_objective < 1e-4:
            break
    nonzero_centroids = list(centroids[centroids.any(axis=1)].astype(np.float32))
    return pa.table(
        {
            "lang": vectors["lang"][: len(nonzero_centroids)],
            "number": np.arange(len(nonzero_centroids)),
            "centroid": pa.array(nonzero_centroids, pa.list_(pa.float32())),
        }
    )


def _compute_baseline_scores(
    docs: DataFrame, model: LanguageModel
) -> dict[str, np.ndarray]:
    """Average scores by language and size class, linearly interpolating missing classes. No n-grams scores 0."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            _, scores, size_classes = zip(
                *(_predict_language(model, text.as_py()) for text in batch["text"])
            )
            yield pa.record_batch(
                {"lang": batch["lang"], "size_class": size_classes, "score": scores}
            )

    scored = docs.mapInArrow(
        score, "lang string, size_class long, score double"
    ).filter("score > 0")
    means_by_language: dict[str, dict[int, float]] = {}
    for language, size_class, mean in sorted(
        scored.groupBy("lang", "size_class").avg("score").collect()
    ):
        means_by_language.setdefault(language, {0: 0.0})[size_class] = mean
    return {
        language: np.interp(np.arange(_SIZE_CLASSES), list(means), list(means.values()))
        for language, means in means_by_language.items()
    }
