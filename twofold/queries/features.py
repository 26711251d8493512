"""Feature preprocessing queries that fit on historical patients and transform new admissions."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession

from twofold.datasets import PATIENTS, STUDENTS
from twofold.operators.categories import CategoryIndexer, ModeImputer
from twofold.operators.encoding import Encoding, indexed_encoder, standard_encoder
from twofold.operators.numbers import NumberImputer
from twofold.queries.common import resolve_output_folder
from twofold.sources.tables import load_table, publish_stage


def impute_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute numeric admission features with the exact medians from the patients table."""
    imputed_df = _fit_and_apply(
        spark, sf_dir, NumberImputer(PATIENTS.numeric, "median")
    )
    return imputed_df.select("record_id", *PATIENTS.numeric)


def impute_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute numeric admission features with the means from the patients table."""
    imputed_df = _fit_and_apply(
        spark, sf_dir, NumberImputer(PATIENTS.numeric, "mean", suffix="_imp")
    )
    return imputed_df.select("record_id", *(f"{name}_imp" for name in PATIENTS.numeric))


def impute_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute categorical admission features with the modes from the patients table."""
    imputed_df = _fit_and_apply(spark, sf_dir, ModeImputer(PATIENTS.categorical))
    return imputed_df.select("record_id", *PATIENTS.categorical)


def standard_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute and standardise numeric admission features with statistics from the patients table."""
    scaled_df = _fit_and_apply(
        spark, sf_dir, NumberImputer(PATIENTS.numeric, standardize=True)
    )
    return scaled_df.select("record_id", *PATIENTS.numeric)


def string_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index admission categories by frequency among patients; unknown values get the last index."""
    indexed_df = _fit_and_apply(
        spark, sf_dir, CategoryIndexer(PATIENTS.categorical, "frequency")
    )
    return indexed_df.select(
        "record_id", *(f"{name}_idx" for name in PATIENTS.categorical)
    )


def one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each admission's active one-hot indices for sorted, mode-imputed categories."""
    return _encode_indicators(
        spark, sf_dir, CategoryIndexer(PATIENTS.categorical, fill_missing=True)
    )


def one_hot_indexed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each admission's active one-hot indices by frequency; nulls encode as all zeros."""
    return _encode_indicators(
        spark, sf_dir, CategoryIndexer(PATIENTS.categorical, "frequency")
    )


def assemble_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the entries of each admission's unscaled feature vector."""
    encoding = indexed_encoder(PATIENTS).fit(load_table(spark, sf_dir, "patients"))
    features_df = encoding.cells(load_table(spark, sf_dir, "admissions"), ["record_id"])
    return features_df.selectExpr("*", f"{encoding.layout().width} AS width")


def preprocess_columns(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save and reload the standard encoding and return each admission's feature vector entries."""
    encoding = standard_encoder(PATIENTS).fit(load_table(spark, sf_dir, "patients"))
    path = publish_stage(
        spark, encoding, f"{resolve_output_folder(spark, out_dir, 'encoding')}/encoding"
    )
    return Encoding.load(path).cells(
        load_table(spark, sf_dir, "admissions"), ["record_id"]
    )


def feature_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position, name, fill value, center and scale of each encoded student feature."""
    encoding = standard_encoder(STUDENTS).fit(load_table(spark, sf_dir, "students"))
    return encoding.slots(spark).select(
        "position", "feature", "fill_value", "center", "scale"
    )


def _fit_and_apply(spark: SparkSession, sf_dir: str, estimator: Estimator) -> DataFrame:
    model = estimator.fit(load_table(spark, sf_dir, "patients"))
    return model.transform(load_table(spark, sf_dir, "admissions"))


def _encode_indicators(
    spark: SparkSession, sf_dir: str, indexer: CategoryIndexer
) -> DataFrame:
    indexer_model = indexer.fit(load_table(spark, sf_dir, "patients"))
    return indexer_model.indicators(
        load_table(spark, sf_dir, "admissions"), ["record_id"]
    )
