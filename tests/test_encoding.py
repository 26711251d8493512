"""Test feature imputation, scaling, indexing and vector assembly."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array

from tests.support import (
    TOY_ROLES,
    to_sorted_pandas,
    get_physical_plan,
    rows,
    standard_matrix,
    toy_table,
)
from twofold.operators import categories
from twofold.operators.categories import CategoryIndexer, ModeImputer
from twofold.operators.encoding import Encoding, indexed_encoder, standard_encoder
from twofold.operators.fits import training_rows_per_fit
from twofold.operators.numbers import NumberImputer
from twofold.operators.roles import ColumnRoles


def column(spark, values, dtype):
    return spark.createDataFrame(list(enumerate(values)), f"id INT, x {dtype}")


def collect_ordered_column(df, name):
    return [row[name] for row in df.orderBy("id").collect()]


def vectors(df):
    return np.array(
        collect_ordered_column(
            df.withColumn("features", vector_to_array("features")), "features"
        )
    )


@pytest.fixture(params=["inline", "joined"])
def vocabulary_size(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(categories, "MAX_INLINE_VALUES", 1)


@pytest.mark.parametrize(("strategy", "fill"), [("median", 2.5), ("mean", 4.0)])
def test_imputes_integer_column_without_rounding(spark, strategy, fill):
    df = column(spark, [1, 2, 3, 10, None], "INT")
    imputed_df = NumberImputer(["x"], strategy).fit(df).transform(df)
    assert collect_ordered_column(imputed_df, "x") == [1, 2, 3, 10, fill]


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (
            [1.0, 2.0, 3.0, 10.0, float("nan")],
            (np.array([1, 2, 3, 10, 2.5]) - 3.7) / 3.218695,
        ),
        ([0.1, 0.1, 0.1, None], [0, 0, 0, 0]),
        ([None, float("nan")], [None, None]),
    ],
)
def test_scales_after_imputation(spark, values, expected):
    df = column(spark, values, "DOUBLE")
    scaled_df = NumberImputer(["x"], standardize=True).fit(df).transform(df)
    assert collect_ordered_column(scaled_df, "x") == pytest.approx(list(expected))


def test_mode_imputer_breaks_ties_by_smallest_value(spark):
    model = ModeImputer(["x"]).fit(
        column(spark, ["c", "c", "b", "b", "a", None], "STRING")
    )
    assert collect_ordered_column(
        model.transform(column(spark, [None, "zz"], "STRING")), "x"
    ) == ["b", "zz"]


@pytest.mark.usefixtures("vocabulary_size")
def test_unseen_categories_get_extra_index_or_no_indicator(spark):
    train_df = column(spark, ["b", "b", "c", "c", "a", None], "STRING")
    test_df = column(spark, ["a", "b", "zz", None], "STRING")
    frequency_indexer = CategoryIndexer(["x"], "frequency").fit(train_df)
    assert collect_ordered_column(frequency_indexer.transform(test_df), "x_idx") == [
        2,
        0,
        3,
        3,
    ]
    value_indexer = CategoryIndexer(["x"], fill_missing=True).fit(train_df)
    assert collect_ordered_column(
        value_indexer.indicators(test_df, ["id"]), "hot_position"
    ) == [0, 1, None, 1]


@pytest.mark.usefixtures("vocabulary_size")
def test_reloaded_encoding_matches_reference_vectors(spark, folder):
    roles = replace(TOY_ROLES, upper_case=("kind",))
    train_df = toy_table(spark).where("NOT kind <=> 'rare'")
    test_df = toy_table(spark, 200, seed=1)
    standard_encoder(roles).fit(train_df).save(folder)
    encoding = Encoding.load(folder)
    expected = standard_matrix(
        to_sorted_pandas(train_df), to_sorted_pandas(test_df, "id"), roles
    )
    np.testing.assert_allclose(
        vectors(encoding.transform(test_df)), expected, atol=1e-9
    )
    assert [row[1] for row in rows(encoding.slots(spark))] == [
        *("num__u", "num__v", "num__flat"),
        *("cat__kind_A", "cat__kind_B ", "cat__kind_É"),
    ]


@pytest.mark.parametrize("emptied", ["numeric", "categorical"])
def test_supports_empty_numeric_or_categorical_feature_list(spark, emptied):
    roles = replace(TOY_ROLES, **{emptied: ()})
    df = toy_table(spark, 100)
    encoding = standard_encoder(roles).fit(df)
    expected = standard_matrix(to_sorted_pandas(df), to_sorted_pandas(df, "id"), roles)
    entries = to_sorted_pandas(encoding.cells(df, ["id"]))
    actual = np.zeros_like(expected)
    actual[entries.id, entries.position] = entries.value
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_unscaled_vectors_keep_slot_for_all_null_numeric_column(spark):
    df = spark.createDataFrame(
        [
            (0, 1, None, False),
            (1, None, None, True),
            (2, 4, None, True),
            (3, 4, None, None),
        ],
        "id INT, `a.b` INT, void DOUBLE, `is it` BOOLEAN",
    )
    encoding = indexed_encoder(ColumnRoles("y", ("a.b", "void"), ("is it",))).fit(df)
    expected = [[1, 0, 0, 1], [3, 0, 1, 0], [4, 0, 1, 0], [4, 0, 0, 0]]
    assert vectors(encoding.transform(df)).tolist() == expected
    assert rows(encoding.slots(spark))[-1][1] == "cat__is it_False"


def test_each_fit_uses_only_its_training_rows(spark):
    df = spark.createDataFrame(
        [
            (0, 1.0, None, "a"),
            (1, 3.0, None, "b"),
            (2, 8.0, 5.0, "c"),
            (-1, 99.0, 99.0, "d"),
        ],
        "_fold INT, x DOUBLE, rare DOUBLE, kind STRING",
    )
    encoder = standard_encoder(ColumnRoles("y", ("x", "rare"), ("kind",)))
    encoding = encoder.fit(training_rows_per_fit(df, [-1, 0, 2]))
    assert [encoding.numbers.scaling("x", fit).fill for fit in (-1, 0, 2)] == [
        3,
        5.5,
        2,
    ]
    assert encoding.categories.vocabulary("kind", 0).values == ("b", "c")
    assert [encoding.layout(fit).width for fit in (-1, 0, 2)] == [5, 4, 3]


def test_encoding_plan_has_no_shuffle_join_or_python_udf(spark):
    df = spark.range(50).selectExpr("id", "DOUBLE(id) AS x", "STRING(id % 3) AS kind")
    encoded_df = (
        standard_encoder(ColumnRoles("y", ("x",), ("kind",))).fit(df).encode(df)
    )
    assert not any(
        operator in get_physical_plan(encoded_df)
        for operator in ("Exchange", "Join", "Python")
    )


def test_encoder_round_trips_in_spark_ml_pipeline(spark, folder):
    df = toy_table(spark, 200)
    pipeline = Pipeline(
        stages=[
            standard_encoder(TOY_ROLES),
            LogisticRegression(labelCol="y", maxIter=3),
        ]
    )
    model = pipeline.fit(df)
    model.save(folder)
    actual_df = PipelineModel.load(folder).transform(df)
    assert collect_ordered_column(actual_df, "probability") == collect_ordered_column(
        model.transform(df), "probability"
    )


def test_load_rejects_external_class_in_stage_metadata(spark, tmp_path):
    (tmp_path / "metadata").write_text('{"class": "pathlib.Path", "fields": {}}')
    with pytest.raises(ValueError, match="not part of a saved stage"):
        Encoding.read().session(spark).load(str(tmp_path))
