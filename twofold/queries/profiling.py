"""Data profiling queries to run before training."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from twofold.datasets import PASSENGER_IDS, PASSENGERS, PATIENT_IDS, PATIENTS, STUDENTS
from twofold.operators import profiling
from twofold.operators.drift import population_stability
from twofold.operators.roles import describe_roles
from twofold.sources.tables import load_table, create_small_table


def column_roles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer column roles from data types and count missing values for three tables."""
    label_and_ids = {
        "passengers": (PASSENGERS.label, PASSENGER_IDS),
        "students": (STUDENTS.label, STUDENTS.key),
        "admissions": (None, ("record_id", *PATIENT_IDS)),
    }
    profiles = (
        describe_roles(load_table(spark, sf_dir, name), *args).selectExpr(
            f"'{name}' source", "*"
        )
        for name, args in label_and_ids.items()
    )
    return reduce(DataFrame.union, profiles)


def value_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count values in the patient ID, condition, categorical and label columns, ranked by count."""
    columns = [
        "patient_id",
        "diagnosed_condition",
        *PATIENTS.categorical,
        PATIENTS.label,
    ]
    return profiling.value_counts(load_table(spark, sf_dir, "patients"), columns)


def count_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact distinct count of each patient column."""
    counts = profiling.count_distinct(load_table(spark, sf_dir, "patients"))
    return create_small_table(
        spark, counts.items(), "column_name STRING, n_distinct BIGINT"
    )


def count_distinct_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the cardinality of each patient column as a cheap way to detect identifiers."""
    return profiling.estimate_distinct(load_table(spark, sf_dir, "patients"))


def median_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the approximate median of each numeric patient feature in a single scan."""
    return profiling.estimate_medians(
        load_table(spark, sf_dir, "patients"), PATIENTS.numeric
    )


def infer_task(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer the task (classification, regression or error) for each student column as a target."""
    return profiling.infer_tasks(
        load_table(spark, sf_dir, "students").drop(*STUDENTS.key)
    )


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five students ordered by ID."""
    return profiling.preview(load_table(spark, sf_dir, "students"), STUDENTS.key)


def unseen_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find admission categories unseen in the patient table, which a model silently ignores."""
    return profiling.unseen_categories(
        load_table(spark, sf_dir, "patients"),
        load_table(spark, sf_dir, "admissions"),
        PATIENTS.categorical,
        PATIENTS.upper_case,
    )


def feature_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly feature drift (PSI) of admissions against the patient training data."""
    month_expr = "date_format(received_at, 'yyyy-MM') AS month"
    admissions = load_table(spark, sf_dir, "admissions").selectExpr("*", month_expr)
    patients = load_table(spark, sf_dir, "patients")
    return population_stability(patients, admissions, PATIENTS, by="month")
