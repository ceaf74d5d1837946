"""URL filtering by rules and by score propagation over the host graph, using only Spark expressions.

Rules classify the pages they match, and those pages' hosts become seeds. Trust is personalised PageRank
from the trusted seeds along links (Gyöngyi et al., 2004). Distrust is computed the same way from the blocked
seeds on the reversed graph, so a host is penalised for its outbound links, not its inbound ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.corpus import lower_ascii, text_or_empty, working_space
from orderloom.operators.keyed import join_dimension
from orderloom.session import ScratchSpace, materialize, get_parallelism

ALLOW, BLOCK = "allow", "block"
EDGES_PER_LANE = 50_000

_NODE = ["is_trust", "host"]
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LINKED_HOST = r"""(?i)<a(?=\s)(?![^<>]*nofollow)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
_PARENT_DOMAIN = r"^[^.]++\.(.+\.[^.0-9]++)$"


class Rule(NamedTuple):
    """An allow or block rule for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule] | DataFrame,
    seeds: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule`` if any, the ``verdict``, and the host's
    ``trust`` and ``distrust``. The longest matching rule applies, and block rules win ties. An unmatched
    page is blocked if its host's distrust is at least ``threshold`` and exceeds its trust.

    Pass a small set of ``rules`` as a list to evaluate them during the page scan. Pass a blocklist of any size
    as a DataFrame with the fields of ``Rule`` to apply it with a join. In that DataFrame, null paths are
    treated as empty, hosts are case-insensitive, and rules without a host are ignored.

    A host's seed weights are the fractions of its pages that the rules allow and block. ``seeds`` adds any
    number of extra seeds, as in ``propagate_trust``. The graph has an edge for each link to another host,
    except ``nofollow`` links, and one from each domain to each of its subdomains.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and is allowed.
    Null HTML has no links. Every row is classified, including those with null or duplicate ids. Other columns
    are ignored. Empty input produces an empty result.
    """
    url = text_or_empty("url")
    parsed_pages = pages.select(
        "page_id",
        lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        F.array_distinct(
            F.regexp_extract_all(text_or_empty("html"), F.lit(_LINKED_HOST))
        ).alias("linked"),
    )
    if isinstance(rules, DataFrame):
        pages_with_rule = _join_longest_matching_rule(parsed_pages, rules)
    else:
        pages_with_rule = materialize(
            parsed_pages.withColumn(
                "fit", _longest_matching_rule(rules, F.col("host"), F.col("path"))
            )
        )
    pages_with_host = pages_with_rule.filter("host != ''")
    rule_seeds = pages_with_host.groupBy("host").agg(
        (F.count_if(F.col("fit.verdict") == ALLOW) / F.count("*")).alias("trust"),
        (F.count_if(F.col("fit.verdict") == BLOCK) / F.count("*")).alias("distrust"),
    )
    scores = propagate_trust(
        _host_edges(pages_with_host),
        (
            rule_seeds
            if seeds is None
            else rule_seeds.union(seeds.select(*rule_seeds.columns))
        ),
    )
    scored_pages = join_dimension(pages_with_rule, scores, ["host"]).fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (F.col("distrust") >= threshold) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce("fit.verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW))
    return scored_pages.select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return a struct column of the longest matching ``rule`` and its ``verdict``, or null if none matches."""
    best_match = F.when(
        F.lit(False), F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        _validate_verdict(rule.verdict)
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        best_match = best_match.when(
            is_match,
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
    return best_match


def _join_longest_matching_rule(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return materialized pages with a ``fit`` column equivalent to ``_longest_matching_rule``, using equi-joins.

    Each domain suffix of a URL is joined to the distinct path lengths of its rules, and the URL's path is
    truncated to each length to form the join key. Lookups per domain are therefore bounded by the URL's path
    length, even for a domain with a million rules.
    """
    rule_keys = ["domain", "prefix"]
    url_keys = ["host", "path"]
    normalised_rules = rules.select(
        lower_ascii(text_or_empty("host")),
        text_or_empty("path"),
        text_or_empty("verdict"),
    )
    normalised_rules = normalised_rules.toDF(*rule_keys, "verdict").filter(
        "domain != ''"
    )
    with working_space(pages.sparkSession) as scratch:
        normalised_rules = scratch.materialize(normalised_rules.distinct())
        invalid_verdict = F.when(~F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))
        verdict, max_labels = normalised_rules.agg(
            F.coalesce(F.min(invalid_verdict), F.lit(ALLOW)),
            F.max(_count_host_labels("domain")),
        ).first()
        _validate_verdict(verdict)

        pages = scratch.materialize(pages)
        depths = F.sequence(
            F.lit(1), F.least(_count_host_labels("host"), F.lit(max_labels or 1))
        )
        candidates = (
            pages.select(*url_keys).distinct().withColumn("depth", F.explode(depths))
        )
        candidates = candidates.selectExpr(
            *url_keys, "substring_index(host, '.', -depth) AS domain"
        )
        prefix_lengths = normalised_rules.select(
            "domain", F.length("prefix").alias("cut")
        ).distinct()
        candidates = join_dimension(
            candidates, prefix_lengths, ["domain"], "inner"
        ).filter("cut <= length(path)")
        matches = join_dimension(
            candidates.withColumn("prefix", F.left("path", "cut")),
            normalised_rules,
            rule_keys,
            "inner",
        )
        match_expr = "struct(concat(domain, prefix) AS rule, verdict)"
        precedence_expr = f"struct(-length(domain) - cut, verdict != '{BLOCK}', domain)"
        best_matches = matches.groupBy(*url_keys).agg(
            F.expr(f"min_by({match_expr}, {precedence_expr}) AS fit")
        )
        return materialize(join_dimension(pages, best_matches, url_keys))


def _count_host_labels(host_column: str) -> Column:
    return F.regexp_count(host_column, F.lit(r"\.")) + 1


def _validate_verdict(verdict: str) -> None:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {verdict!r}.")


def _host_edges(pages: DataFrame) -> DataFrame:
    link_edges = pages.select("host", F.explode("linked").alias("target")).select(
        "host", lower_ascii(F.col("target"))
    )
    subdomain_edges = pages.select(
        F.regexp_extract("host", _PARENT_DOMAIN, 1).alias("parent"), "host"
    ).filter("parent != ''")
    return link_edges.union(subdomain_edges).toDF("source", "target")


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` the seeds reach over ``source`` to ``target`` edges.

    ``seeds`` has the same columns as the result. A score is the host's seed weight plus ``damping`` times its
    neighbours' evenly split contributions: personalised PageRank, in units of one seed. Each iteration
    propagates only the previous iteration's deltas, until no host's delta exceeds ``tolerance``.

    Edges are deduplicated. Self-loops and edges with a null endpoint are ignored. Duplicate seeds are summed.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("Damping lies from 0 to under 1, and the tolerance above 0.")
    seed_weights = seeds.selectExpr(
        "host",
        "stack(2, true, double(trust), false, double(distrust)) AS (is_trust, amount)",
    )
    contributions = seed_weights.filter(
        "host IS NOT NULL AND amount > 0 AND amount < double('inf')"
    )
    with working_space(edges.sparkSession) as scratch, _prepare_propagation_step(
        edges, damping, scratch
    ) as propagate_step:
        deltas = []
        while True:
            deltas.append(
                scratch.materialize(
                    contributions.groupBy(*_NODE).agg(F.sum("amount").alias("amount"))
                )
            )
            if deltas[-1].filter(F.col("amount") > tolerance).isEmpty():
                break
            contributions = propagate_step(deltas[-1])
        totals = [
            F.expr("sum(if(is_trust, amount, 0)) AS trust"),
            F.expr("sum(if(is_trust, 0, amount)) AS distrust"),
        ]
        return materialize(reduce(DataFrame.union, deltas).groupBy("host").agg(*totals))


@contextmanager
def _prepare_propagation_step(
    edges: DataFrame, damping: float, scratch: ScratchSpace
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that propagates score deltas one hop: trust along the edges and distrust in reverse.

    Edges are partitioned once, so each iteration shuffles only the deltas. Edges of high-degree hosts are
    salted using the ``lane`` column to avoid skew.
    """
    distinct_edges = scratch.materialize(
        edges.select("source", "target").filter("source != target").distinct()
    )
    bidirectional_edges = distinct_edges.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (is_trust, host, receiver)"
    )
    degrees = bidirectional_edges.groupBy(*_NODE).agg(F.count("*").alias("degree"))
    source_nodes = scratch.materialize(
        degrees.withColumn("lanes", F.ceil(F.col("degree") / EDGES_PER_LANE))
    )
    join_keys = [*_NODE, "lane"]
    salted_edges = join_dimension(
        bidirectional_edges, source_nodes, _NODE, "inner"
    ).withColumn("lane", F.pmod(F.xxhash64("receiver"), "lanes"))
    adjacency = scratch.materialize(salted_edges.select(*join_keys, "receiver"))
    adjacency = (
        adjacency.repartition(get_parallelism(edges.sparkSession), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def propagate_step(deltas: DataFrame) -> DataFrame:
        contributions = deltas.join(source_nodes, _NODE).withColumn(
            "amount", damping * F.col("amount") / F.col("degree")
        )
        salted_contributions = contributions.withColumn(
            "lane", F.expr("explode(sequence(0L, lanes - 1))")
        )
        return adjacency.join(salted_contributions, join_keys).selectExpr(
            "is_trust", "receiver AS host", "amount"
        )

    try:
        yield propagate_step
    finally:
        adjacency.unpersist()
