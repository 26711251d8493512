"""Tests for cleaning, column roles, labels and merging."""

import pytest

from tests.support import rows
from twofold.operators import cleaning, labels, roles
from twofold.operators.merging import get_latest_records
from twofold.operators.merging import upsert
from twofold.plans.training_data import merge_into
from twofold.queries import preparation
from twofold.sources.tables import read_published

NAN = float("nan")


@pytest.fixture
def table(spark):
    return spark.createDataFrame(
        [(1, NAN, "straße ", True, None, 1), (2, None, "", None, None, 9)],
        "id LONG, unnamed_1 DOUBLE, drug STRING, flag BOOLEAN, seen DATE, y INT",
    )


def test_dropping_columns(table):
    assert cleaning.drop_if_present(table, "id", "absent").columns == table.columns[1:]
    assert "unnamed_1" not in cleaning.drop_by_prefix(table, "unnamed").columns
    assert cleaning.drop_empty_columns(table).columns == ["id", "drug", "flag", "y"]
    with pytest.raises(ValueError, match="absent"):
        cleaning.drop_columns(table, "id", "absent")


def test_drop_duplicates_treats_nan_as_null(spark):
    df = spark.createDataFrame([(1, NAN), (1, None), (2, None)], "id INT, x DOUBLE")
    assert rows(cleaning.drop_duplicates(df)) == [(1, None), (2, None)]


def test_upper_case_uses_unicode_case_mapping_and_preserves_whitespace(table):
    assert rows(cleaning.upper_case(table, "drug").select("drug")) == [
        ("",),
        ("STRASSE ",),
    ]


def test_infers_roles_from_column_types(table):
    actual = roles.infer_roles(table, "y", key=["id"])
    assert (actual.numeric, actual.categorical) == (("unnamed_1",), ("drug", "flag"))
    assert roles.infer_roles(table, "y", booleans=False).categorical == ("drug",)


@pytest.mark.parametrize(
    ("label", "categorical", "complaint"),
    [
        ("outcome", ["drug", "flag", "seen"], "lacks"),
        ("y", ["ward"], "lacks"),
        ("y", ["drug"], "neither numeric"),
        ("y", ["drug", "flag", "seen", "y"], "more than one role"),
    ],
)
def test_declared_roles_are_validated(table, label, categorical, complaint):
    with pytest.raises(ValueError, match=complaint):
        roles.resolve_declared_roles(table, label, categorical)


@pytest.mark.parametrize(("target", "drop"), [("outcome", []), ("y", ["name"])])
def test_features_and_label_rejects_missing_columns(table, target, drop):
    with pytest.raises(ValueError, match="lacks"):
        roles.features_and_label(table, target, drop)


@pytest.mark.parametrize("inline_limit", [100, 1])
def test_labels_are_encoded_in_code_point_order(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(labels, "MAX_INLINE_CLASSES", inline_limit)
    df = spark.createDataFrame(
        [("y",), (None,), ("n",), ("Y",), ("é",), ("y",)], "t STRING"
    )
    expected = [("Y", 0), ("n", 1), ("y", 2), ("y", 2), ("é", 3), (None, -1)]
    assert rows(labels.encode_label(df, "t")) == expected


def test_missing_and_invalid_labels_are_counted_and_filtered(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (None,), (NAN,), (0.5,)], "y DOUBLE")
    assert tuple(labels.check_labels(df, "y").first()) == (5, 2, 0, 2, 1, 1.0, False)
    assert labels.filter_labelled(df, "y").count() == 2
    reasons = labels.filter_unlabelled(df, "y").select("reason")
    assert rows(reasons) == [("invalid label",), ("missing label",), ("missing label",)]


def test_get_latest_records_treats_null_as_earliest(spark):
    messages = spark.createDataFrame(
        [(1, None, 9, "late"), (1, 5, 1, "old"), (1, 5, 2, None), (2, None, 3, "only")],
        "id INT, at INT, number INT, note STRING",
    )
    latest_df = get_latest_records(messages, ["id"], ["at", "number"])
    assert rows(latest_df) == [(1, 5, 2, None), (2, None, 3, "only")]


def test_merge_into_is_idempotent(spark, folder):
    initial = spark.createDataFrame([(1, "a"), (2, "b")], "id INT, v STRING")
    changes = spark.createDataFrame([(2, None), (3, "c")], "id INT, v STRING")
    expected = [(1, "a", "kept"), (2, None, "updated"), (3, "c", "inserted")]
    assert rows(merge_into(folder, changes, ["id"], initial)) == expected
    assert rows(merge_into(folder, changes, ["id"], initial)) == expected


@pytest.mark.parametrize("limit", [0, 2**20], ids=["shuffled", "broadcast"])
def test_upsert_uses_broadcast_anti_join_for_small_change_sets(
    spark, monkeypatch, limit
):
    monkeypatch.setattr("twofold.operators.joins.MAX_BROADCAST_BYTES", limit)
    target_df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("n", None)], "v STRING, id INT"
    )
    changes = spark.createDataFrame([(2, None), (3, "c")], "id INT, v STRING")
    merged = upsert(target_df, changes, ["id"])
    expected = [
        (None, "n", "kept"),
        (1, "a", "kept"),
        (2, None, "updated"),
        (3, "c", "inserted"),
    ]
    assert list(map(tuple, merged.orderBy("id").collect())) == expected
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert ("LeftAnti, BuildRight" in plan) == (limit > 0)


def test_all_null_columns_are_dropped_from_output(spark, small, folder):
    report = preparation.drop_all_null_columns(spark, small, folder).collect()
    output_df = read_published(spark, f"{folder}/patients")
    assert output_df.columns == [row.column_name for row in report if row.kept]
    assert output_df.count() == report[0].n_values


def test_all_missing_and_invalid_labels_are_quarantined(spark, small, folder):
    checks = preparation.validate_labels(spark, small, folder).collect()
    quarantine = read_published(spark, f"{folder}/unlabelled")
    assert quarantine.columns == ["source", "id", "reason"]
    assert (
        quarantine.count() == sum(row.n_missing + row.n_invalid for row in checks) > 0
    )
