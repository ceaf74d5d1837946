import math
import re
from collections import Counter

import numpy as np
import pytest

from orderloom.llm.mixing import MixConfig, mix_documents, plan_mix
from orderloom.llm.queries import MIX_RECIPE, source_mix
from tests.llm.corpora import (
    sort_rows,
    documents,
    make_edge_case_rows,
    generate_text,
    stored_rows,
)


def size(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_reference_targets(sizes: Counter) -> dict:
    weights = {
        name: (3, 1, 2)[i % 3]
        for i, name in enumerate(sorted(sizes, key=lambda n: (n is None, n or "")))
    }
    targets = {}
    while True:
        share = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            name for name, weight in weights.items() if weight * share > 2 * sizes[name]
        ]
        if not capped_sources:
            return targets | {name: weight * share for name, weight in weights.items()}
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            del weights[name]


def assert_meets_targets(plan: list, rows: list[tuple]) -> None:
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += size(text)
    assert sort_rows((row.doc_id, row.size, row.source) for row in plan) == sort_rows(
        (r[0], size(r[1]), r[3]) for r in rows
    )
    for source, target in compute_reference_targets(sizes).items():
        source_rows = [row for row in plan if row.source == source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def test_source_mix_meets_targets_on_stored_documents(spark, corpus_dir):
    rows = stored_rows(corpus_dir, "documents", "doc_id", "text", "lang", "source")
    assert_meets_targets(source_mix(spark, str(corpus_dir)).collect(), rows)


def test_mix_with_edge_cases_is_independent_of_partitioning(spark, many_partitions):
    sources = ["B", "a", "", None, "\uffff", "🙂", "hot", "hot", "hot"]
    rows = [(n, generate_text(n, 5 + n % 40), None, sources[n % 9]) for n in range(600)]
    rows += [
        *((*row, None, "a") for row in make_edge_case_rows()),
        (1, None, None, "blank"),
        *[(2, generate_text(2, 900), None, "same")] * 300,
    ]
    docs_df = documents(spark, rows)
    plan = plan_mix(docs_df, MIX_RECIPE).collect()
    assert_meets_targets(plan, rows)
    mixed_df = mix_documents(docs_df.repartition(3), MIX_RECIPE)
    assert mixed_df.dtypes == docs_df.dtypes
    assert sort_rows(mixed_df.select("doc_id", "source")) == sort_rows(
        (r.doc_id, r.source) for r in plan for _ in range(r.copies)
    )


def test_duplicate_rows_are_spread_across_partitions(spark, many_partitions):
    docs_df = documents(spark, [(1, "same words", None, "web")] * 10_000)
    mixed_df = mix_documents(docs_df, MixConfig([1], volume=1.5, max_copies=2))
    rows_per_partition = Counter(sort_rows(mixed_df.selectExpr("spark_partition_id()")))
    assert (
        rows_per_partition.total() == 15_000
        and max(rows_per_partition.values()) < 5_000
    )


def test_sampling_rates_match_inclusion_probabilities(spark):
    rows = [(n, "w " * (1, 2, 4, 20)[n % 4], None, "web") for n in range(8000)] + [
        (-1, "left out", None, "unnamed")
    ]
    config = MixConfig(
        {"web": 1}, volume=(2000 * 24.2) / (2000 * 27 + 2), size_exponent=1
    )
    plan = plan_mix(documents(spark, rows), config).collect()
    for word_count, probability in {1: 0.2, 2: 0.4, 4: 0.8, 20: 1.0}.items():
        matching_rows = [
            row for row in plan if row.size == word_count and row.source == "web"
        ]
        assert matching_rows[0].inclusion == pytest.approx(probability)
        assert np.mean([row.copies for row in matching_rows]) == pytest.approx(
            probability, abs=0.03
        )
    assert [row.copies for row in plan if row.source == "unnamed"] == [0]


@pytest.mark.parametrize(
    ("weights", "taken"),
    [({None: 3, "web": 1}, {None: 30, "web": 10}), ({None: 1}, {None: 40})],
)
def test_null_source_can_be_weighted(spark, weights, taken):
    rows = [(n, "word", None, (None, "web", "", "unnamed")[n % 4]) for n in range(160)]
    plan = plan_mix(documents(spark, rows), MixConfig(weights, volume=0.25)).collect()
    assert Counter(row.source for row in plan if row.taken) == taken


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), MIX_RECIPE).count() == 0


def test_config_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixConfig({"web": -1})


@pytest.mark.parametrize("amount", [math.nan, math.inf])
def test_config_rejects_non_finite_weight_or_volume(amount):
    with pytest.raises(ValueError, match="finite"):
        MixConfig([1, amount])
    with pytest.raises(ValueError, match="finite"):
        MixConfig([1], volume=amount)


def test_config_rejects_fractional_max_copies():
    with pytest.raises(ValueError, match="whole number"):
        MixConfig([1], max_copies=1.5)
