import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import url_filter
from panelcast.llm.queries import URL_RULES
from panelcast.runtime import create_small_dataframe
from tests.llm.support import has_python_udf
from tests.support import get_physical_plan, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
SEEDS_SCHEMA = "host string, trusted boolean"
LINKS_SCHEMA = "source string, target string"


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/a?x=/b": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://É.net/fr/?u=http://a.com/": ("É.net", "/fr/", "net/fr/", "block"),
        "http://a.com?x": ("a.com", "", None, None),
        "http://a.com:80/": ("a.com:80", "/", None, None),
        "a.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = create_small_dataframe(
        spark, [(n, url, None) for n, url in enumerate(expected)], PAGES_SCHEMA
    ).withColumn("host", F.lit(0))
    assert collect_sorted_rows(url_filter.apply_rules(pages, URL_RULES)) == [
        (n, *row) for n, row in enumerate(expected.values())
    ]


def test_scores_match_exact_pagerank_with_salted_hub(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "ROWS_PER_SALT", 5)
    adjacency = (np.random.default_rng(0).random((25, 25)) < 0.1) & ~np.eye(
        25, dtype=bool
    )
    adjacency[1:, 0] = True
    links = create_small_dataframe(
        spark,
        np.argwhere(adjacency).astype(str).tolist(),
        "source string, target string",
    )
    seeds = create_small_dataframe(
        spark,
        [
            ("1", True),
            ("2", True),
            ("3", True),
            ("3", False),
            (None, True),
            ("4", None),
        ],
        SEEDS_SCHEMA,
    )
    actual = np.zeros((25, 2))
    for row in url_filter.compute_host_scores(
        links, seeds, url_filter.PropagationSettings(damping=0.5)
    ).collect():
        actual[int(row.host)] = row.trust, row.distrust
    for scores, edges, seed_hosts in zip(
        actual.T, (adjacency, adjacency.T), ([1, 2], [3])
    ):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(25) - 0.5 * transition_matrix.T, np.isin(np.arange(25), seed_hosts)
        )
        assert scores == pytest.approx(expected, abs=2e-3)


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    rows = [
        (1, "http://good.com/", "<a href='https://PRESS.org/x'></a> <a href=/own>"),
        (2, "http://press.org/", '<a href="//my-casino.org">'),
        (3, "http://my-casino.org/", None),
        (
            4,
            "http://feeder.org/",
            "x" * 500_000 + "<A class=b HREF=http://my-casino.org/win>",
        ),
        (5, "http://far.org/", "<a href='http://feeder.org'><a href='http://far.org'>"),
        (
            6,
            "http://other.org/",
            "<img src='http://my-casino.org'> <a data-href='http://my-casino.org'>",
        ),
        (6, "http://other.org/", ""),
        (None, None, "<a href='http://my-casino.org'>"),
    ]
    pages = create_small_dataframe(spark, rows, PAGES_SCHEMA)
    rule_matches_df = url_filter.apply_rules(pages, URL_RULES)
    scores = url_filter.compute_host_scores(
        url_filter.extract_host_links(pages),
        url_filter.seeds_from_rules(rule_matches_df, ["casino"]),
    )
    classified_df = url_filter.classify_urls(rule_matches_df, scores)
    assert not has_python_udf(get_physical_plan(classified_df))
    assert collect_sorted_rows(
        classified_df.filter("verdict = 'block'"), "page_id"
    ) == [(None,), (3,), (4,), (5,)]
    assert collect_sorted_rows(
        classified_df.filter("verdict = 'allow'"), "page_id"
    ) == [(1,), (2,), (6,), (6,)]


@pytest.mark.parametrize("trusted", [False, True])
def test_score_propagates_through_wide_fan_out_and_fan_in(spark, trusted):
    links = [
        link
        for n in range(1_000)
        for link in (("farm", f"fan{n}"), (f"fan{n}", "seed"))
    ]
    links = create_small_dataframe(
        spark, [link[::-1] if trusted else link for link in links], LINKS_SCHEMA
    )
    farm = (
        url_filter.compute_host_scores(
            links, create_small_dataframe(spark, [("seed", trusted)], SEEDS_SCHEMA)
        )
        .filter("host = 'farm'")
        .first()
    )
    assert farm["trust" if trusted else "distrust"] == pytest.approx(0.85**2)
    assert farm.blocked != trusted


def test_link_farm_is_blocked_regardless_of_size(spark):
    sizes = (8, 9, 1_000)
    farm_links = [
        (f"feeder{n}of{size}", f"seed{size}") for size in sizes for n in range(size)
    ]
    farm_links += [("behind", "feeder0of1000"), ("far behind", "behind")]
    other_links = [("good", "press"), ("press", "seed1000"), ("directory", "seed1000")]
    other_links += [("directory", f"listed{n}") for n in range(20)]
    seeds = create_small_dataframe(
        spark,
        [("good", True), *((f"seed{size}", False) for size in sizes)],
        SEEDS_SCHEMA,
    )
    scores = url_filter.compute_host_scores(
        create_small_dataframe(spark, farm_links + other_links, LINKS_SCHEMA), seeds
    )
    assert {row.host for row in scores.filter("blocked").collect()} == {
        host for link in farm_links for host in link
    }
