"""Classify URLs by explicit rules and by host scores from the link graph, using only built-in functions.

Trust propagates forward along links from trusted seeds (Gyöngyi et al., 2004). Distrust propagates backward from
blocked seeds to the hosts that link to them (Krishnan and Raj, 2006). Both are personalised PageRank.

A seed's distrust is divided among the hosts that link to it, so it is diluted in a large link farm. Exposure is not:
a host's exposure is the damped mean exposure of the hosts it links to, regardless of their other inbound links.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.addresses import ascii_lower, extract_host, extract_path
from panelcast.llm.joins import ROWS_PER_SALT, lookup_join, named
from panelcast.runtime import materialize, parallelism

ALLOW, BLOCK = "allow", "block"

_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)??href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for URLs on a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for score propagation. Every seed starts with a score of 1.

    Each host propagates the fraction ``damping`` of what it receives. Iteration stops when the total residual trust,
    the total residual distrust and each host's residual exposure are all at most ``tolerance``. The iteration count
    grows logarithmically with the number of seeds. A non-seed host is blocked if its distrust or exposure reaches
    ``min_distrust``, and its distrust exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.1

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "damping must be at least 0 and below 1, and tolerance positive."
            )


def apply_rules(
    pages: DataFrame,
    rules: Sequence[Rule],
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, and longest matching ``rule`` with its ``verdict`` (null if none).

    Block rules take precedence on ties. A null URL, or one without ``://``, has an empty host and path.
    Rules are for hand-written exceptions; pass long lists of hosts as seeds instead.
    """

    def match_rule(rule: Rule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith("." + rule.host) & F.col(
            "path"
        ).startswith(rule.path)
        return F.when(
            is_match, F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        )

    by_precedence = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    best_match = F.coalesce(
        *map(match_rule, by_precedence), F.lit(None).cast("array<string>")
    )
    url = named(url_column)
    parsed_urls = pages.select(
        named(id_column),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    return parsed_urls.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def seeds_from_rules(
    rule_results: DataFrame, blocked_words: Sequence[str] = (), min_share: float = 0.9
) -> DataFrame:
    """Return ``(host, trusted)`` for hosts that the rules classify, or whose name has a blocked word as a token.

    ``rule_results`` is the output of ``apply_rules``. A host is classified if at least ``min_share`` of its pages
    get the same verdict.
    """
    shares = (
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("int")).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    )
    hosts = rule_results.filter("host != ''").groupBy("host").agg(*shares)
    has_blocked_word = F.exists(
        F.split("host", "[^a-z]+"), lambda token: token.isin(list(blocked_words))
    )
    trusted = F.when(has_blocked_word | (F.col(BLOCK) >= min_share), False).when(
        F.col(ALLOW) >= min_share, True
    )
    return hosts.select("host", trusted.alias("trusted")).dropna()


def extract_host_links(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return the distinct ``(source, target)`` host pairs from the pages' anchor tags, excluding self-links."""
    targets = F.array_distinct(
        F.regexp_extract_all(named(html_column), F.lit(_LINKED_HOST), 1)
    )
    links = pages.select(
        extract_host(named(url_column)).alias("source"),
        F.explode(targets).alias("target"),
    )
    return (
        links.withColumn("target", ascii_lower(F.col("target")))
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def compute_host_scores(
    links: DataFrame,
    seeds: DataFrame,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``(host, trust, distrust, blocked)`` for the seeds and all hosts reachable from them.

    ``seeds`` has the columns ``host`` and ``trusted``. A seed keeps its own verdict, a host listed as both trusted
    and untrusted is blocked, and seeds with a null in either column are ignored. Either input may be empty.
    """
    seeds = seeds.select(ascii_lower(F.col("host")).alias("host"), "trusted").dropna()
    seeds = materialize(
        seeds.groupBy("host").agg(F.bool_and("trusted").alias("trusted"))
    )
    scores = _propagate(links, seeds, settings).groupBy("host")
    scores = scores.agg(
        F.expr("sum(if(trusted, score, 0)) AS trust"),
        F.expr("sum(if(trusted, 0, score)) AS distrust"),
        F.sum("exposure").alias("exposure"),
    )
    distrusted = (F.greatest("distrust", "exposure") >= settings.min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    blocked = F.coalesce(~F.col("trusted"), distrusted).alias("blocked")
    return lookup_join(scores, seeds, "host", "left").select(
        "host", "trust", "distrust", blocked
    )


def classify_urls(rule_results: DataFrame, scores: DataFrame) -> DataFrame:
    """Fall back to the host's verdict where ``apply_rules`` matched no rule, and add ``trust`` and ``distrust``.

    A host unreachable from any seed is allowed, and a URL without a host is blocked. Every input row is
    preserved, even if its id is null or duplicated.
    """
    scored = lookup_join(
        rule_results,
        materialize(scores),
        "host",
        "left",
        spread_by=rule_results.columns[0],
    )
    host_verdict = F.when(F.col("blocked") | (F.col("host") == ""), BLOCK).otherwise(
        ALLOW
    )
    classified = scored.withColumn(
        "verdict", F.coalesce("verdict", host_verdict)
    ).fillna(0.0, ["trust", "distrust"])
    return classified.select(*map(named, rule_results.columns), "trust", "distrust")


def _build_indexed_graph(
    links: DataFrame, seeds: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and edges of a single graph with forward edges for trust and reversed edges for distrust.

    Each host has one ``node`` id per direction. The edges of a high-degree node are salted by ``bundle`` to avoid
    skew, and each edge carries the out-degree and in-degree of its destination node, ``to``.
    """
    links = materialize(links.select("source", "target").dropna())
    endpoints = links.selectExpr(
        "stack(2, source, 1, 0, target, 0, 1) AS (host, n_out, n_in)"
    )
    hosts = (
        endpoints.union(seeds.selectExpr("host", "0", "0"))
        .groupBy("host")
        .sum()
        .toDF(*endpoints.columns)
    )
    hosts = materialize(hosts.withColumn("number", 2 * F.monotonically_increasing_id()))
    nodes = hosts.selectExpr(
        "host", "stack(2, true, number, n_out, false, number + 1, n_in)"
    )

    for end, other_end in (("source", "target"), ("target", "source")):
        links = lookup_join(
            links,
            hosts.toDF(end, f"{end}_out", f"{end}_in", f"{end}_node"),
            end,
            spread_by=other_end,
        )
    bidirectional_edges = links.selectExpr(
        """stack(2, source_node, source_out, target_node, target_out, target_in,
                    target_node + 1, target_in, source_node + 1, source_in, source_out)
           AS (node, degree, `to`, to_degree, to_entries)"""
    )
    salt = F.pmod(F.xxhash64("to"), _n_salts()).alias("bundle")
    edges = materialize(
        bidirectional_edges.select("node", salt, "to", "to_degree", "to_entries")
    )
    return nodes.toDF("host", "trusted", "node", "degree"), edges


def _n_salts() -> Column:
    return F.ceil(F.col("degree") / ROWS_PER_SALT)


def _residual_bound(active_nodes: DataFrame, damping: float) -> float:
    """Bound the residual of total trust (even nodes), total distrust (odd nodes) and any single node's exposure."""
    deltas = active_nodes.groupBy(F.col("node") % 2).agg(
        F.greatest(F.sum("arrived"), F.max("exposed")).alias("amount")
    )
    return (
        max((row.amount for row in deltas.collect()), default=0.0)
        * damping
        / (1 - damping)
    )


def _propagate(
    links: DataFrame, seeds: DataFrame, settings: PropagationSettings
) -> DataFrame:
    """Sum the PageRank series. Edges are partitioned once, and each iteration propagates only the latest deltas."""
    nodes, edges = _build_indexed_graph(links, seeds)
    join_keys = ["node", "bundle"]
    edges = (
        edges.repartition(parallelism(links.sparkSession), *join_keys)
        .sortWithinPartitions(join_keys)
        .persist()
    )
    all_salts = F.explode(F.sequence(F.lit(0), _n_salts() - 1)).alias("bundle")
    score_delta = (settings.damping * F.col("arrived") / F.col("degree")).alias("share")
    exposure_delta = settings.damping * F.col("exposed") / F.col("to_entries")
    is_active = F.expr("arrived > 0 AND degree > 0")

    initial_exprs = (
        "1D AS score",
        "1D AS arrived",
        "double(NOT trusted) AS exposure",
        "double(NOT trusted) AS exposed",
    )
    state = lookup_join(nodes, seeds, ["trusted", "host"]).selectExpr(
        "node", "degree", *initial_exprs
    )
    try:
        while (
            _residual_bound(state.filter(is_active), settings.damping)
            > settings.tolerance
        ):
            messages = (
                state.filter(is_active)
                .select("node", all_salts, score_delta, "exposed")
                .hint("merge")
            )
            contributions = edges.join(messages, join_keys).select(
                "to", "to_degree", "share", "share", exposure_delta, exposure_delta
            )
            combined = state.withColumns(
                {"arrived": F.lit(0.0), "exposed": F.lit(0.0)}
            ).union(contributions)
            sums = (
                F.sum(name).alias(name)
                for name in ("score", "arrived", "exposure", "exposed")
            )
            state = materialize(combined.groupBy("node", "degree").agg(*sums))
    finally:
        edges.unpersist()
    return nodes.join(state.select("node", "score", "exposure"), "node")
