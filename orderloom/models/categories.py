"""Predict a product's category from its title and price using naive Bayes.

The model is a table of counts by term and category, applied with a join, so the vocabulary
can scale with the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.models.holdout import is_held_out
from orderloom.operators.enrichment import build_product_dimension
from orderloom.operators.keyed import join_dimension
from orderloom.session import materialize

SMOOTHING = 0.1


def propose_categories(products: DataFrame) -> DataFrame:
    """Return every product with its ``data_split`` and ``predicted_category``.

    Products that share no word or price bucket with the training set fall back to the most frequent category.
    """
    split = (
        F.when(F.isnull("category"), "unlabelled")
        .when(is_held_out(F.col("product_id")), "test")
        .otherwise("train")
    )
    catalogue = materialize(
        build_product_dimension(products).select(
            "product_id",
            "category",
            split.alias("data_split"),
            _extract_terms().alias("terms"),
        )
    )
    training = catalogue.filter("data_split = 'train'")
    term_counts = materialize(
        training.withColumn("term", F.explode("terms"))
        .groupBy("term", "category")
        .count()
    )
    class_stats = training.groupBy("category").agg(
        F.count("*").alias("members"), F.sum(F.size("terms")).alias("length")
    )
    vocab_size = term_counts.agg(F.count_distinct("term")).scalar()

    # Score every term as unseen in the category, then add the log-likelihood gain for the observed terms.
    terms = catalogue.select(
        "product_id",
        F.size("terms").alias("term_count"),
        F.explode("terms").alias("term"),
    )
    gains = (
        join_dimension(terms, term_counts, ["term"], "inner")
        .groupBy("product_id", "term_count", "category")
        .agg(F.sum(F.log1p(F.col("count") / SMOOTHING)).alias("gain"))
    )
    score = (
        F.ln("members")
        + F.col("gain")
        - F.col("term_count") * F.ln(F.col("length") / SMOOTHING + vocab_size)
    )
    scored = join_dimension(gains, class_stats, ["category"], "inner").withColumn(
        "score", F.rint(score * 1e9)
    )
    top_categories = scored.groupBy("product_id").agg(
        _top_category_by("score").alias("best")
    )
    prediction = F.coalesce(
        "best", class_stats.agg(_top_category_by("members")).scalar()
    )
    return catalogue.join(top_categories, "product_id", "left").select(
        "product_id", "category", "data_split", prediction.alias("predicted_category")
    )


def _top_category_by(score_col: str) -> Column:
    return F.min(F.struct(-F.col(score_col), "category"))["category"]


def _extract_terms() -> Column:
    """Extract the title's distinct words, its head noun (the last word before any comma) and a log2 price bucket."""
    title = F.lower(F.coalesce("title", F.lit("")))
    words = F.regexp_extract_all(title, F.lit(r"[\p{L}\p{N}]+"), 0)
    head_noun = F.try_element_at(
        F.regexp_extract_all(F.substring_index(title, ",", 1), F.lit(r"\p{L}+"), 0),
        F.lit(-1),
    )
    price_bucket = F.floor(F.log2(F.abs("price") + 1.0)).cast("string")
    derived_terms = F.array(
        F.concat(F.lit("head:"), head_noun), F.concat(F.lit("price:"), price_bucket)
    )
    return F.array_union(words, F.array_compact(derived_terms))
