import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.errors import SchemaError
from panelcast.models import ensemble
from panelcast.models.ensemble import TreeEnsemble
from panelcast.models.trees import Tree, shapley_values
from panelcast.operators.metrics import threshold_metrics
from panelcast.queries.inputs import split_features
from panelcast.runtime import create_small_dataframe
from tests import brute_force
from tests.support import month, get_physical_plan, collect_sorted_rows

STUMP = Tree(
    [1, -1, -1],
    [2, -1, -1],
    [1, -1, -1],
    [2.0, 0.0, 0.0],
    [0.0, -1.0, 3.0],
    [4.0, 3.0, 1.0],
)
LEAF = Tree([-1], [-1], [-1], [0.0], [0.5], [4.0])
TINY_MODEL = TreeEnsemble("tiny", ("unused", "x", "spare"), 0.5, (STUMP, LEAF))


def make_random_tree(rng, n_features, max_depth):
    nodes = []

    def build_subtree(depth, cover):
        node_index = len(nodes)
        nodes.append((-1, -1, -1, 0.0, rng.normal(), cover))
        if depth < max_depth and rng.random() < 0.75:
            left_fraction = rng.uniform(0.01, 0.99)
            children = build_subtree(depth + 1, cover * left_fraction), build_subtree(
                depth + 1, cover * (1 - left_fraction)
            )
            nodes[node_index] = (
                *children,
                int(rng.integers(n_features)),
                float(rng.integers(4)),
                0.0,
                cover,
            )
        return node_index

    build_subtree(0, 1000.0)
    return Tree(*map(list, zip(*nodes)))


def make_tiny_model_input(spark):
    rows = [
        (client_nr, month(2024, 1), 0.0, x, 9.0)
        for client_nr, x in enumerate([1, 2, None])
    ]
    return create_small_dataframe(
        spark,
        rows,
        "client_nr bigint, month_start date, spare double, x int, unused double",
    )


@pytest.fixture(scope="module")
def holdout(spark, small_dir):
    return (
        split_features(spark, small_dir)
        .holdout.toPandas()
        .sort_values(["client_nr", "month_start"])
    )


@settings(max_examples=40, deadline=None, database=None)
@given(seed=st.integers(0, 10**6), n_rows=st.sampled_from([1, 5, 200]))
def test_shapley_values_match_brute_force_on_random_trees(seed, n_rows):
    rng = np.random.default_rng(seed)
    model = TreeEnsemble(
        "random",
        tuple("abcdef"),
        0.3,
        tuple(make_random_tree(rng, 6, 7) for _ in range(2)),
    )
    features = rng.integers(4, size=(n_rows, 6)).astype(float)
    actual = shapley_values(model.trees, features.T).T
    np.testing.assert_allclose(
        actual, brute_force.shapley_values(model, features), atol=1e-12
    )
    np.testing.assert_allclose(
        model.base_value + actual.sum(axis=1),
        brute_force.margins(model, features),
        atol=1e-12,
    )
    assert (shapley_values(model.trees, features[:1].T).T == actual[:1]).all()


def test_threshold_and_missing_values_take_right_branch(spark):
    scored_df = ensemble.score(make_tiny_model_input(spark), TINY_MODEL)
    assert collect_sorted_rows(scored_df, "client_nr", "margin", "predicted") == [
        (0, 0.0, False),
        (1, 4.0, True),
        (2, 4.0, True),
    ]


def test_top_feature_uses_signed_or_absolute_attribution_and_breaks_ties_by_feature_order(
    spark,
):
    negative_attribution_df = make_tiny_model_input(spark).where("x = 1")
    for by_magnitude, expected in ((False, ("unused", 0.0)), (True, ("x", -1.0))):
        explained_df = ensemble.add_top_feature(
            negative_attribution_df, TINY_MODEL, by_size=by_magnitude
        )
        assert collect_sorted_rows(explained_df, "top_feature", "top_attribution") == [
            expected
        ]


def test_threshold_metrics_runs_inference_only_once(spark):
    df = spark.range(3).selectExpr(
        "id AS x", "0D AS spare", "0D AS unused", "int(id % 2) AS label"
    )
    assert (
        get_physical_plan(threshold_metrics(ensemble.score(df, TINY_MODEL))).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_missing_feature_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="tiny.*unused"):
        ensemble.score(make_tiny_model_input(spark).drop("unused"), TINY_MODEL)
