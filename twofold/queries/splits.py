"""Queries for train/test splits and cross-validation folds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from twofold.datasets import CARE_SITUATION, PATIENTS, STUDENTS
from twofold.operators import splitting
from twofold.plans.training_data import write_folds
from twofold.queries.common import (
    load_labelled_patients,
    load_labelled_students,
    resolve_output_folder,
)
from twofold.sources.tables import load_table


def split_exact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out exactly 20% of passenger rows; duplicate rows are sampled separately."""
    return splitting.split_exact(
        load_table(spark, sf_dir, "passengers").select("passengerid")
    )


def split_stratified(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out exactly 20% of labelled patients, stratified by label."""
    patients = load_labelled_patients(spark, sf_dir)
    patients = patients.selectExpr(CARE_SITUATION, f"{PATIENTS.label} AS label")
    return splitting.split_exact(patients, stratify_by="label", key=PATIENTS.key)


def split_weighted(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hold out each patient with probability 0.2; assignments stay stable as the table grows."""
    patients = load_table(spark, sf_dir, "patients").select(CARE_SITUATION)
    return splitting.split_weighted(patients, PATIENTS.key)


def stratified_kfold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Randomly assign students to five equal-sized folds, stratified by dropout label."""
    students = load_labelled_students(spark, sf_dir).selectExpr(
        "student_id", "target AS label"
    )
    return splitting.stratified_kfold(students, "label", STUDENTS.key)


def write_training_sets(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the patient holdout set and folds for reuse, and return counts by fold and label."""
    folder = resolve_output_folder(spark, out_dir, "training_sets")
    folds_df = write_folds(load_table(spark, sf_dir, "patients"), PATIENTS, folder)
    return folds_df.groupBy("fold", "label").agg(
        expr("count(*) AS n_rows"), expr(f"count(DISTINCT {CARE_SITUATION}) AS n_ids")
    )
