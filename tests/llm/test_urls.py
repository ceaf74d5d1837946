import random
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.queries import URL_RULES, url_verdicts
from orderloom.llm.urls import ALLOW, BLOCK, Rule, classify_pages, propagate_trust
from tests.llm.corpora import sort_rows, lower_ascii, stored_rows, table

SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})
RULE_SCHEMA = pa.schema(dict.fromkeys(Rule._fields, pa.string()))


def test_longest_matching_rule_takes_precedence(spark):
    # Synthetic URLs.
    cases = [
        (
            1,
            "https://A.Example.NET/en/X?q=/de/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        (2, "https://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        (3, "https://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        (
            4,
            "x://example.com/de/?u=http://a.org/fr/",
            "example.com",
            "/de/",
            "example.com/de/",
            BLOCK,
        ),
        (5, "http://É.org/fr/a\nb", "É.org", "/fr/a\nb", "org/fr/", ALLOW),
        (6, "http://plain.net?to=/", "plain.net", "", None, ALLOW),
        (7, "http://planet/", "planet", "/", None, ALLOW),
        (7, "http://planet/", "planet", "/", None, ALLOW),
        (8, "example.net/de/", "", "", None, ALLOW),
        (None, None, "", "", None, ALLOW),
    ]
    pages_df = table(spark, SCHEMA, [case[:2] for case in cases])
    assert sort_rows(
        classify_pages(pages_df, URL_RULES).drop("trust", "distrust")
    ) == sort_rows((case[0], *case[2:]) for case in cases)


def test_rules_dataframe_and_list_produce_same_verdicts(spark, many_partitions):
    # Generate hosts and paths from a small alphabet so that rules overlap, tie and conflict.
    rng = random.Random(3)

    def generate_host(max_labels: int) -> str:
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))

    def generate_path(max_length: int) -> str:
        return f"/{''.join(rng.choices('x🙂/', k=max_length))}"[
            : rng.randint(0, max_length)
        ]

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), generate_host(3), generate_path(4))
        for _ in range(40)
    ]
    rules += [
        Rule(ALLOW, "tie.test"),
        Rule(BLOCK, "tie.test"),
        Rule(BLOCK, "upper.test"),
    ]
    urls = [f"http://{generate_host(4)}{generate_path(6)}" for _ in range(400)]
    urls += [
        None,
        "",
        "http://tie.test",
        "http://upper.test/",
        "http://unruled/",
        f"http://{'a.' * 50_000}b/x",
    ]
    pages_df = table(spark, SCHEMA, [*enumerate(urls), (None, urls[0]), (0, urls[0])])
    rules_df = table(
        spark,
        RULE_SCHEMA,
        [*rules[:-1], rules[0], (BLOCK, "UPPER.test", None), (BLOCK, None, "")],
    )
    list_result, df_result = (
        sort_rows(classify_pages(pages_df, rule_set).drop("trust", "distrust"))
        for rule_set in (rules, rules_df)
    )
    assert df_result == list_result
    assert len({rule for *_, rule, _ in list_result}) > 15


def test_handles_large_blocklist_for_single_host(spark):
    rules_df = (
        spark.range(100_000)
        .selectExpr("'block'", "'blogs.test'", "concat('/', id, '/')")
        .toDF(*Rule._fields)
    )
    pages_df = table(
        spark,
        SCHEMA,
        [(n, f"http://www.blogs.test/{n}/post") for n in (-1, 99_999, 100_000)],
    )
    classified_df = classify_pages(pages_df, rules_df).select(
        "page_id", "rule", "verdict"
    )
    assert sort_rows(classified_df) == sort_rows(
        [
            (-1, None, ALLOW),
            (99_999, "blogs.test/99999/", BLOCK),
            (100_000, None, ALLOW),
        ]
    )


def test_rejects_rule_with_invalid_verdict(spark):
    for rules in (
        [Rule("deny", "a.test")],
        table(spark, RULE_SCHEMA, [(ALLOW, "b.test"), (None, "a.test")]),
    ):
        with pytest.raises(ValueError, match="allow or block"):
            classify_pages(table(spark, SCHEMA, []), rules)


def test_url_verdicts_match_reference_on_stored_pages(spark, corpus_dir):
    rule_results, expected = [], []
    for page_id, url in stored_rows(corpus_dir, "pages", "page_id", "url"):
        host, path = lower_ascii(urlsplit(url).netloc), urlsplit(url).path
        matching_rules = [
            rule
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        ranked_matches = sorted(
            ((rule.host + rule.path, rule.verdict) for rule in matching_rules),
            key=lambda match: -len(match[0]),
        )
        rule_results.append(
            (page_id, host, path, *(ranked_matches or [(None, None)])[0])
        )
    # No stored page links to another host, so a host's trust and distrust scores depend only on its own pages.
    for *page, verdict in rule_results:
        host_verdicts = [row[-1] for row in rule_results if row[1] == page[1]]
        is_distrusted = host_verdicts.count(BLOCK) >= len(
            host_verdicts
        ) / 2 and host_verdicts.count(BLOCK) > host_verdicts.count(ALLOW)
        expected.append((*page, verdict or (BLOCK if is_distrusted else ALLOW)))
    assert sort_rows(
        url_verdicts(spark, str(corpus_dir)).drop("trust", "distrust")
    ) == sort_rows(expected)


def test_hosts_inherit_distrust_from_outbound_links_only(spark, many_partitions):
    # Synthetic sites.
    sites = {
        "spam": '<a href="http://victim.test/">',
        "farm": '<A class=x HREF = "HTTPS://Spam.test/buy">' + "<a " * 100_000,
        "feeder": "<a href=//farm.test>",
        "careful": '<a rel="nofollow" href="http://spam.test/"> <a href="/spam.test">',
        "trusted": "<a href='http://vouched.test'>",
        "vouched": '<a href="http://feeder.test">',
        "victim": None,
    }
    pages_df = table(
        spark,
        SCHEMA,
        [
            (n, f"http://{name}.test/", html)
            for n, (name, html) in enumerate(sites.items())
        ],
    )
    classified = (
        classify_pages(
            pages_df, [Rule(BLOCK, "spam.test"), Rule(ALLOW, "trusted.test")]
        )
        .orderBy("page_id")
        .collect()
    )
    assert [row.distrust for row in classified] == pytest.approx(
        [1, 0.85, 0.85**2, 0, 0.85**4, 0.85**3, 0]
    )
    assert [row.trust for row in classified] == pytest.approx(
        [0.85**4, 0.85**3, 0.85**2, 0, 1, 0.85, 0.85**5]
    )
    assert [row.verdict for row in classified] == [
        BLOCK,
        BLOCK,
        ALLOW,
        ALLOW,
        ALLOW,
        ALLOW,
        ALLOW,
    ]


def test_scores_solve_pagerank_equations_on_graph_with_cycles_and_hubs(
    spark, monkeypatch
):
    monkeypatch.setattr("orderloom.llm.urls.EDGES_PER_LANE", 2)
    rng = random.Random(4)
    edges = [(rng.randrange(12), rng.randrange(12)) for _ in range(40)]
    adjacency = np.array(
        [[(a, b) in edges and a != b for b in range(12)] for a in range(12)]
    )
    links_df = spark.createDataFrame(
        [*edges, (None, 3)], "source string, target string"
    )
    seeds_df = spark.createDataFrame(
        [("0", 1.0, None), ("5", 0.0, 0.5)],
        "host string, trust double, distrust double",
    )
    scores = {
        int(row.host): row
        for row in propagate_trust(
            links_df, seeds_df, damping=0.5, tolerance=1e-3
        ).collect()
    }
    for column, matrix, seed_vector in (
        ("trust", adjacency, np.eye(12)[0]),
        ("distrust", adjacency.T, np.eye(12)[5] / 2),
    ):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        actual = [scores[host][column] if host in scores else 0 for host in range(12)]
        assert actual == pytest.approx(
            np.linalg.solve(np.eye(12) - 0.5 * transition_matrix.T, seed_vector),
            abs=2e-3,
        )


def test_seed_scores_block_hosts_without_rules(spark):
    seeds_df = spark.createDataFrame(
        [("listed.test", 0.0, 1.0)], "host string, trust double, distrust double"
    )
    pages_df = table(
        spark, SCHEMA, [(1, "http://listed.test/a"), (2, "http://other.test/")]
    )
    assert sort_rows(
        classify_pages(pages_df, [], seeds_df).select("page_id", "rule", "verdict")
    ) == [(1, None, BLOCK), (2, None, ALLOW)]


def test_empty_input_returns_no_rows(spark):
    assert classify_pages(table(spark, SCHEMA, []), URL_RULES).count() == 0
    assert (
        classify_pages(table(spark, SCHEMA, []), table(spark, RULE_SCHEMA, [])).count()
        == 0
    )
