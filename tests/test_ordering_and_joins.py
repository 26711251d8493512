"""Tests for the ordering and join operators that spread large groups and hot keys across tasks."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tests.support import get_physical_plan, rows
from twofold.operators import joins, ordering
from twofold.operators.numbers import summarize


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and some keys are null."""
    key = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 != 1 THEN id % 50 END AS key"
    return spark.range(0, 3000, 1, 6).selectExpr("id", key)


def test_running_totals_match_window_sum(skewed):
    actual = ordering.running_totals(skewed, ["key"], [desc("id")], {"total": "id"})
    window = Window.partitionBy("key")
    expected = skewed.select(
        "id",
        "key",
        F.sum("id").over(window.orderBy(desc("id"))),
        F.sum("id").over(window),
    )
    assert rows(actual) == rows(expected)


def test_skewed_group_is_split_into_range_bands(skewed):
    bands = (
        ordering.assign_range_bands(skewed, ["key"], ["id"])
        .groupBy(ordering.BAND)
        .count()
    )
    assert max(count for _, count in bands.collect()) < 700


@pytest.mark.parametrize("n_values", [1, 4, 2000, 2001])
def test_medians_are_exact_regardless_of_pass_count(spark, monkeypatch, n_values):
    monkeypatch.setattr(ordering, "BUCKETS_PER_PASS", 8)
    rng = np.random.default_rng(n_values)
    columns = {
        "narrow": 1e9 + rng.random(n_values),
        "signed": rng.normal(size=n_values),
        "tied": rng.integers(-2, 3, n_values).astype(float),
        "wild": rng.standard_cauchy(n_values) ** 9,
    }
    df = spark.createDataFrame(pa.table(columns))
    stats = summarize(df, list(columns))
    for name, values in columns.items():
        assert stats[-1, name].median == np.median(values)
        assert stats[-1, name].mean == pytest.approx(values.mean())
        assert stats[-1, name].variance == pytest.approx(values.var(), rel=1e-5)


@pytest.mark.parametrize("max_hot_keys", [10_000, 2])
def test_large_lookup_is_salted_and_matches_left_join(
    spark, skewed, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_JOIN_GROUP", 25)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", max_hot_keys)
    lookup_df = spark.range(40).selectExpr("id AS key", "STRING(id) AS name")
    actual = joins.join_lookup(skewed, lookup_df, ["key"])
    assert "_salt" in get_physical_plan(actual)
    assert rows(actual) == rows(skewed.join(lookup_df, "key", "left"))


def test_cogroup_join_splits_hot_keys(spark, skewed):
    def count_group_rows(left, right):
        return pa.table({"n_visitors": [len(left)], "n_hosts": [len(right)]})

    right_df = spark.range(100).selectExpr("id % 50 AS key")
    join = joins.CogroupJoin(["key"], group_rows=100, partitions=4)
    sizes = rows(
        join.hold(
            skewed.dropna(), right_df, count_group_rows, "n_visitors LONG, n_hosts LONG"
        )
    )
    assert sum(n_left for n_left, _ in sizes) == skewed.dropna().count()
    assert all(n_left < 150 and n_right == 2 for n_left, n_right in sizes)


@pytest.mark.parametrize("group_rows", [100, 10_000], ids=["hot keys", "no hot key"])
def test_prepartitioned_right_side_joins_each_left_row_once_without_reshuffle(
    spark, group_rows
):
    def count_group_rows(left, right):
        sizes = [[len(side)] * len(left) for side in (left, right)]
        return pa.table([left["id"], *sizes], ["id", "n_visitors", "n_hosts"])

    key = "CASE WHEN id < 400 THEN 7 WHEN id >= 600 THEN id % 60 END AS key"
    left_df = spark.range(1000).selectExpr("id", key)
    join = joins.CogroupJoin(["key"], group_rows, partitions=4)
    with join.seated(
        spark.range(100).selectExpr("nullif(id % 50, 0) AS key")
    ) as right_df:
        actual = join.hold(
            left_df,
            right_df,
            count_group_rows,
            "id LONG, n_visitors LONG, n_hosts LONG",
        )
        ids, n_left, n_right = map(list, zip(*rows(actual)))

    assert ids == list(range(1000)) and max(n_left) < 1.5 * group_rows
    assert n_right == [
        2 if row_id < 600 or 0 < row_id % 60 < 50 else 0 for row_id in ids
    ]
    plan_above_cache_scan, _ = get_physical_plan(actual).split("InMemoryTableScan", 1)
    assert (
        plan_above_cache_scan.count("Exchange") == 1
        and plan_above_cache_scan.count("Sort ") == 1
    )
    assert not right_df.storageLevel.useDisk
