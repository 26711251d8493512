"""Test the population stability index (PSI) against a reference implementation, and its per-row cost."""

import math
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import expr, udf

from twofold.operators import drift
from twofold.operators.roles import ColumnRoles

MAX_JIT_METHOD_BYTES = 8000
ROLES = ColumnRoles("y", ("u", "flag", "void"), ("kind", "drug"), upper_case=("drug",))
SCHEMA = "period STRING, u DOUBLE, flag INT, void DOUBLE, kind STRING, drug STRING"
TRAINING = [
    *((None, i / 2, 0, None, "ab"[i % 2], "ß") for i in range(-5, 18)),
    *[(None, math.nan, None, math.nan, "missing", None)] * 2,
    (None, None, 0, None, None, "x"),
]
NEW = [
    *[("first", -0.0, 1, 3.0, "missing", "ss")] * 2,
    ("first", math.inf, 0, None, "unknown", "X"),
    ("first", -math.inf, None, math.inf, "", "x "),
    ("second", None, None, None, None, None),
    (None, math.nan, -1, math.nan, "a", "new"),
    (None, 3.0, 0, 0.0, "A", "newer"),
]


def reference_drift(train_rows, new_rows, roles):
    expected = {}
    for name in roles.features:

        def get_normalized_value(row):
            value = row[name] if row[name] == row[name] else None
            return value.upper() if value and name in roles.upper_case else value

        train_values = sorted(
            value
            for value in map(get_normalized_value, train_rows)
            if value is not None
        )
        deciles = [
            train_values[math.ceil(k * len(train_values) / 10) - 1]
            for k in range(1, 10)
            if train_values
        ]

        def get_bucket(row):
            if (value := get_normalized_value(row)) is None:
                return None
            if name in roles.numeric:
                return sum(value > decile for decile in deciles)
            return value if value in train_values else -1

        baseline_counts = Counter(map(get_bucket, train_rows))
        for period in {row.period for row in new_rows}:
            period_counts, psi = (
                Counter(get_bucket(row) for row in new_rows if row.period == period),
                0,
            )
            for bucket in period_counts | baseline_counts:
                period_freq, baseline_freq = (
                    max(counts[bucket] / max(counts.total(), 1), 1e-4)
                    for counts in (period_counts, baseline_counts)
                )
                psi += (period_freq - baseline_freq) * math.log(
                    period_freq / baseline_freq
                )
            expected[period, name] = (
                period_counts.total(),
                period_counts[None],
                pytest.approx(psi),
            )
    return expected


@pytest.mark.parametrize(
    ("training", "new", "roles"),
    [
        (TRAINING, NEW, ROLES),
        (TRAINING, NEW, replace(ROLES, numeric=())),
        (TRAINING, NEW, replace(ROLES, categorical=())),
        ([], NEW, ROLES),
        (TRAINING, [], ROLES),
    ],
    ids=[
        "odd rows",
        "only categories",
        "only numbers",
        "no training rows",
        "no new rows",
    ],
)
def test_psi_matches_reference_with_nulls_duplicates_and_empty_inputs(
    spark, training, new, roles
):
    training, new = (
        spark.createDataFrame(records, SCHEMA) for records in (training, new)
    )
    actual = drift.population_stability(training, new, roles, "period").collect()
    expected = reference_drift(training.collect(), new.collect(), roles)
    assert (
        len(actual) == len(expected)
        and {row[:2]: row[2:] for row in actual} == expected
    )


def test_categorical_column_is_evaluated_once_per_input_row(spark):
    n_reads = spark.sparkContext.accumulator(0)

    @udf("string")
    def counting_udf(row_id):
        n_reads.add(1)
        return str(row_id % 3)

    df = spark.range(100).select(
        expr("id % 2 AS period"), counting_udf("id").alias("kind")
    )
    drift.population_stability(
        df, df, ColumnRoles("y", categorical=("kind",)), "period"
    ).collect()
    assert n_reads.value == 200


def test_bucket_count_codegen_stays_below_jit_limit(spark, monkeypatch, capsys):
    # Disable checkpointing so that the result's query plan includes the bucket aggregation.
    monkeypatch.setattr(drift, "checkpoint", lambda df: df, raising=False)
    roles = ColumnRoles("y", tuple(f"x{i}" for i in range(30)))
    numeric_exprs = (
        f"nullif(hash(id, '{name}') % 20, 0) AS {name}" for name in roles.numeric
    )
    df = (
        spark.range(300)
        .selectExpr("id % 2 AS period", *numeric_exprs)
        .localCheckpoint()
    )
    psi_df = drift.population_stability(df, df, roles, "period")
    psi_df.collect()
    psi_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES
