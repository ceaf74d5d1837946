import re

import pyarrow as pa

from orderloom.llm.decontamination import (
    benchmark_overlap,
    drop_contaminated,
    find_phrases,
    temporary_index,
)
from orderloom.llm.queries import contamination_report
from tests.compare import assert_matches_reference_query
from tests.llm.corpora import (
    sort_rows,
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    sha256,
    stored_rows,
    table,
)
from tests.sessions import event_log

SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    ngram_index = {}
    for item_id, text in items:
        tokens = words(text)
        for start in range(max(len(tokens) - 12, 1) if tokens else 0):
            ngram_index.setdefault(tokens[start : start + 13], set()).add(item_id)
    results = []
    for doc_id, text in rows:
        tokens = words(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(tokens) - length + 1):
                if tokens[start : start + length] in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[tokens[start : start + length]]
        results.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                sorted(matched_ids - {None}),
                bool(hit_positions) and 20 * len(hit_positions) >= len(tokens),
            )
        )
    return sort_rows(results)


def test_report_on_stored_documents_matches_reference_sql_and_brute_force(
    spark, corpus_dir
):
    rows = stored_rows(corpus_dir, "documents", "doc_id", "text")
    expected = brute_force_contamination(
        rows, stored_rows(corpus_dir, "benchmark", "item_id", "text")
    )
    assert any(row[-1] for row in expected)
    report = contamination_report(spark, str(corpus_dir))
    assert_matches_reference_query(report, "contamination_report", corpus_dir)
    assert sort_rows(report) == sort_rows(
        (
            *counts,
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            is_contaminated,
        )
        for *counts, item_ids, is_contaminated in expected
    )


def test_overlap_matches_brute_force_for_edge_case_items_and_documents(
    spark, many_partitions
):
    question = generate_text(1, 20)
    prefix_13, prefix_12 = (" ".join(question.split()[:count]) for count in (13, 12))
    items = [
        (10, question),
        (9, prefix_13),
        (9, prefix_13),
        (2, "ONE"),
        (3, "la " * 15),
        (None, "two, words"),
        (4, None),
    ]
    items += [(5, "?!"), (6, "ünï çödé"), (7, generate_text(905, 14))]
    rows = [
        *make_edge_case_rows(),
        (1, f"{prefix_13} {generate_text(2, 247)}"),
        (2, f"{prefix_13} {generate_text(2, 248)}"),
        (3, f"{prefix_12} gap {question.split()[12]}"),
        (4, question.replace(" ", "_\n").replace("a", "A")),
        (5, "la " * 40 + "di " + "la " * 12),
    ]
    expected = brute_force_contamination(rows, items)
    assert [row[-1] for row in expected if row[0] in (1, 2, 3)] == [True, False, False]
    assert (
        sort_rows(
            benchmark_overlap(documents(spark, rows), table(spark, SCHEMA, items))
        )
        == expected
    )


def test_slop_adds_proximity_matches_with_their_distance(spark):
    texts = [
        "the red rare fox",
        "red and rare old fox",
        "red a b rare fox",
        "red fox",
        "fox red",
    ]
    phrases = spark.sql("SELECT 7L AS phrase_id, array('red', 'rare', 'fox') AS terms")
    with temporary_index(documents(spark, list(enumerate(texts)))) as index:
        assert sort_rows(find_phrases(index, phrases, slop=1).drop("_variant")) == [
            (0, 7, 1, 3, 0),
            (1, 7, 0, 4, 1),
        ]


def test_phrase_search_shuffles_only_candidate_postings_and_drops_temp_table(
    spark, many_partitions, tmp_path
):
    rows = [(n, f"{generate_text(n, 5000)} red rare fox") for n in range(20)]
    docs = documents(spark, rows + rows).repartition(7)
    tables_before = spark.catalog.listTables()
    phrases = spark.sql("SELECT 7L AS phrase_id, array('red', 'rare', 'fox') AS terms")
    with event_log(spark, tmp_path) as events, temporary_index(docs) as index:
        matches = sort_rows(find_phrases(index, phrases).select("_id", "first"))
        shuffle_metrics = [
            task["Task Metrics"]["Shuffle Write Metrics"] for task in events("TaskEnd")
        ]
        plans = [
            query["physicalPlanDescription"] for query in events("SQLExecutionStart")
        ]
    assert matches == sort_rows((n, 5000) for n, _ in rows)
    assert (
        sum(metrics["Shuffle Records Written"] for metrics in shuffle_metrics)
        < 40 * 5000 / 50
    )
    indexing_plans = [plan for plan in plans if "SPARK_PARTITION_ID" in plan]
    assert indexing_plans and not any("Sort " in plan for plan in indexing_plans)
    assert spark.catalog.listTables() == tables_before


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 30)),
            (1, generate_text(2, 30)),
            (None, generate_text(1, 40)),
            (None, None),
            (3, "x"),
            (3, "x"),
        ],
    )
    clean_docs = drop_contaminated(
        docs, table(spark, SCHEMA, [(0, generate_text(1, 15))])
    )
    assert clean_docs.dtypes == docs.dtypes
    assert sort_rows(clean_docs.select("doc_id", "text")) == [
        (1, generate_text(2, 30)),
        (3, "x"),
        (3, "x"),
        (None, None),
    ]


def test_empty_benchmark_has_no_overlap(spark):
    assert sort_rows(
        benchmark_overlap(documents(spark, [(1, "a b")]), table(spark, SCHEMA, []))
    ) == [(1, 2, 0, [], False)]


def test_empty_corpus_returns_no_rows(spark):
    assert (
        benchmark_overlap(
            documents(spark, []), table(spark, SCHEMA, [(1, "a b")])
        ).count()
        == 0
    )
