"""Test the generic operators against brute-force results on random rows with many ties and nulls."""

import random
import statistics
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from forecourt.operators.columns import cast_columns, conform_columns, filter_in
from forecourt.operators.graph import connected_components
from forecourt.operators.quantiles import distributed_median, distributed_quantiles
from forecourt.operators.similarity import (
    find_correlated_pairs,
    find_edit_distance_pairs,
)
from forecourt.operators.skew import Lookup, find_skewed_keys, null_safe_join
from forecourt.operators.windows import add_lag_columns, add_running_total
from forecourt.schema import build_schema
from tests.support import assert_same_rows, reference_connected_components, collect_rows


def random_rows(count: int, *choices: list) -> list[tuple]:
    rng = random.Random(count)
    return [tuple(rng.choice(values) for values in choices) for _ in range(count)]


def test_column_operators(spark):
    df = spark.createDataFrame([("7", "a"), ("S/N", None)], "year string, brand string")
    assert collect_rows(cast_columns(df, {"year": "int"})) == [(7, "a"), (None, None)]
    assert collect_rows(
        conform_columns(df.dropna(), build_schema("brand", "year"))
    ) == [("a", 7)]
    assert collect_rows(filter_in(df, "brand", ["a", None])) == [("7", "a")]
    assert collect_rows(filter_in(df, "brand", [])) == []
    with pytest.raises(ValueError, match="Missing columns: city, unit"):
        cast_columns(df, {"city": "int", "unit": "int"})


def test_find_skewed_keys_returns_only_hot_keys(spark):
    df = spark.range(300_000)
    assert (
        find_skewed_keys(df.select((F.col("id") % 100).alias("key")), ["key"]) is None
    )
    null_skewed_df = df.select(
        F.when(F.col("id") % 3 > 0, F.col("id") % 100).alias("key")
    )
    assert collect_rows(find_skewed_keys(null_skewed_df, ["key"])) == [(None,)]


def test_lag_columns_on_skewed_keys_match_window_function(spark, large_scale_plans):
    rows = random_rows(
        600, ["a", "a", None], [None, 1, 2, 5], [None, 1.0, 2.5], ["x", "y", None]
    )
    rows += [("rare", 1, 1.0, "x"), ("rare", 2, None, "x")]
    df = spark.createDataFrame(rows, "key string, day int, price double, tie string")
    window = Window.partitionBy("key").orderBy("day", "price", "tie")
    expected = df.select("*", F.lag("day").over(window), F.lag("price").over(window))
    assert_same_rows(add_lag_columns(df, ["key"], "day", ["price"], ["tie"]), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_matches_null_safe_join(spark, large_scale_plans, how):
    keys = [None] * 30 + [1] * 30 + [2] * 30 + list(range(3, 40))
    df = spark.createDataFrame(random_rows(200, keys, [1, 2]), "key int, value int")
    lookup_df = spark.createDataFrame(
        [(k, "x") for k in (None, *range(1, 40, 2))], "key int, t string"
    )
    lookup = Lookup(lookup_df, ["key"])
    assert not lookup.is_small
    assert_same_rows(
        lookup.attach(df, how), null_safe_join(df, lookup_df, ["key"], how)
    )


def test_running_total_matches_window_function(spark):
    rows = [
        (*row, position)
        for position, row in enumerate(random_rows(300, ["a", None], [0, 1, 7]))
    ]
    df = spark.createDataFrame(rows, "key string, amount int, place int")
    window = Window.partitionBy("key")
    amount = F.col("amount")
    preceding_total = F.sum(amount).over(window.orderBy("place")) - amount
    actual = add_running_total(
        df, ["key"], ["place"], amount, F.floor(F.col("place") / 16)
    )
    assert_same_rows(
        actual, df.select("*", preceding_total, F.sum(amount).over(window))
    )


def test_distributed_median(spark):
    rows = random_rows(
        150, list(range(40)), [0.1, 1.0, 1.00001, 1.5, 30.0], [1, 1, 2, 3]
    )
    values_by_key = defaultdict(list)
    for key, value, count in rows:
        values_by_key[key] += [value] * count
    counts_df = spark.createDataFrame(rows, "key int, value double, row_count long")
    expected = [
        (key, len(values), statistics.median(values))
        for key, values in values_by_key.items()
    ]
    assert_same_rows(distributed_median(counts_df, ["key"], "value"), expected)


def test_distributed_quantiles_handle_any_sign_and_precision(spark):
    rng = random.Random(3)
    choices = [
        -1e30,
        -2.5,
        -1e-9,
        0.0,
        1e-9,
        7e12,
        *(4 + rng.random() / 500 for _ in range(30)),
    ]
    rows = [*random_rows(400, [None, *range(12)], choices, [1, 1, 2, 9]), (99, 4.5, 1)]
    quantiles = {"least": 0.0, "p10": 0.1, "p75": 0.75, "most": 1.0}
    values_by_key = defaultdict(list)
    for key, value, count in rows:
        values_by_key[key] += [value] * count
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for key, values in values_by_key.items()
    ]
    counts_df = spark.createDataFrame(rows, "key int, value double, row_count long")
    assert_same_rows(
        distributed_quantiles(counts_df, ["key"], "value", quantiles), expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1100)]
    edges += random_rows(80, list(range(2000, 2100)), list(range(2100, 2200)))
    components = defaultdict(set)
    for node, label in collect_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    ):
        components[label].add(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, reference_connected_components(edges))
    )


@pytest.mark.parametrize("max_edits", [1, 3])
def test_edit_distance_pairs_match_brute_force(spark, rough_db, max_edits):
    rng = random.Random(max_edits)
    rows = [
        (n % 2, n // 3, "".join(rng.choices("AB", k=rng.randint(1, 14))))
        for n in range(400)
    ]
    items_df = spark.createDataFrame(rows, "area int, id int, name string")
    rough_db.register("items", items_df.toArrow())
    expected = rough_db.sql(f"""
        SELECT a.id, b.id, min(levenshtein(a.name, b.name)) AS distance
        FROM items AS a JOIN items AS b ON a.area = b.area AND a.id < b.id
        GROUP BY ALL HAVING distance <= {max_edits}""")
    actual = find_edit_distance_pairs(
        items_df, ["area"], "id", "name", max_edits, block_size=3
    )
    assert_same_rows(actual, expected)


def test_correlated_pairs_across_blocks(spark):
    rng = random.Random(5)
    deltas = [0.0, 0.0, 0.1, -0.3]
    series = {
        n: {w: rng.choice(deltas) for w in rng.sample(range(12), 7)} for n in range(40)
    }
    series[40] = {week: 0.1 for week in range(11)} | {20: 5.0}
    expected = []
    for a, b in combinations(series, 2):
        shared_weeks = series[a].keys() & series[b].keys()
        x = [series[a][w] for w in shared_weeks]
        y = [series[b][w] for w in shared_weeks]
        if len(shared_weeks) >= 4 and len(set(x)) > 1 and len(set(y)) > 1:
            if round(correlation := statistics.correlation(x, y), 6) >= 0.5:
                expected.append(("area", a, b, len(shared_weeks), correlation))
    rows = [
        ("area", n, *point) for n, points in series.items() for point in points.items()
    ]
    points = spark.createDataFrame(rows, "area string, id int, week int, value double")
    actual = find_correlated_pairs(
        points, ["area"], "id", "week", "value", 4, 0.5, block_size=3
    )
    assert_same_rows(actual, expected)
