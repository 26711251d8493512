"""Model evaluation queries over logged scores and follow-up outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from twofold.datasets import CARE_SITUATION, PATIENTS, admissions_with_outcome
from twofold.functions.scores import CONFUSION_CELLS, METRICS, RATIOS
from twofold.operators import evaluation, scores
from twofold.operators.joins import join_lookup
from twofold.operators.merging import get_latest_records
from twofold.operators.significance import compare_aucs
from twofold.operators.splitting import HOLDOUT
from twofold.plans.validation import with_row_counts
from twofold.queries.common import fit_survival_model
from twofold.runtime.storage import checkpoint
from twofold.sources.tables import load_table

_MODEL = ["model_id"]
_MODEL_AND_FOLD = ["model_id", "fold"]


def threshold_prediction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the positive-class probability and predicted class for each logged score."""
    scores_df = scores.with_prediction(load_table(spark, sf_dir, "model_scores"))
    predictions_df = scores.with_positive_probability(scores_df)
    return predictions_df.select("score_id", "positive_probability", "prediction")


def confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows by true and predicted class, per model and fold."""
    return evaluation.confusion_matrix(
        _load_valid_scores(spark, sf_dir), _MODEL_AND_FOLD
    )


def fold_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 per model and fold."""
    metrics = evaluation.threshold_metrics(
        _load_valid_scores(spark, sf_dir), _MODEL_AND_FOLD
    )
    return with_row_counts(metrics).select(*_MODEL_AND_FOLD, "n_rows", *RATIOS)


def roc_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per model and fold."""
    return evaluation.roc_auc(_load_valid_scores(spark, sf_dir), _MODEL_AND_FOLD)


def roc_auc_raw(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC from its raw predictions in a single scan."""
    scores_df = load_table(spark, sf_dir, "model_scores")
    return evaluation.estimate_roc_auc(
        scores.select_valid_raw_scores(scores_df), _MODEL
    )


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model's full ROC curve, for threshold selection."""
    return evaluation.roc_curve(_load_valid_scores(spark, sf_dir), _MODEL)


def classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's per-class holdout metrics, with accuracy and averages."""
    holdout_df = _load_valid_scores(spark, sf_dir).filter(f"fold = {HOLDOUT}")
    return evaluation.classification_report(holdout_df, _MODEL)


def evaluate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's holdout metrics. AUC is null for models without probabilities."""
    holdout_df = _load_valid_scores(spark, sf_dir).filter(f"fold = {HOLDOUT}")
    return (
        evaluation.evaluate(holdout_df, _MODEL, rank_by="probability")
        .join(load_table(spark, sf_dir, "model_setups"), _MODEL, "left")
        .select(*_MODEL, "family", *CONFUSION_CELLS, *METRICS)
    )


def evaluate_by_condition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each model's metrics per diagnosed condition, to compare subgroup performance."""
    conditions = load_table(spark, sf_dir, "patients").select(
        CARE_SITUATION, "diagnosed_condition"
    )
    scored_df = join_lookup(
        _load_valid_scores(spark, sf_dir), conditions, [CARE_SITUATION]
    )
    return evaluation.evaluate(scored_df, [*_MODEL, "diagnosed_condition"])


def evaluate_on_followups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the survival model by admission month on care situations unseen in training."""
    labelled_df = admissions_with_outcome(
        load_table(spark, sf_dir, "admissions"), load_table(spark, sf_dir, "followups")
    )
    unseen_df = labelled_df.join(
        load_table(spark, sf_dir, "patients"), CARE_SITUATION, "left_anti"
    )
    scored_df = fit_survival_model(spark, sf_dir).transform(unseen_df)
    month = "date_format(received_at, 'yyyy-MM') AS month"
    label = f"{PATIENTS.label} AS label"
    return evaluation.evaluate(scored_df.selectExpr("*", month, label), ["month"])


def cv_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of five metrics across each model's folds."""
    cv_scores = _load_valid_scores(spark, sf_dir).filter("fold >= 0")
    return evaluation.summarize_folds(
        evaluation.evaluate(cv_scores, _MODEL_AND_FOLD), _MODEL
    )


def best_candidate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each model family's best hyperparameters by mean CV AUC, with their holdout AUC."""
    mean_auc = (
        f"round(avg(IF(fold >= 0, roc_auc, NULL)), {evaluation.SUMMARY_DECIMALS})"
    )
    candidates = (
        roc_auc(spark, sf_dir)
        .groupBy(_MODEL)
        .agg(
            expr(f"{mean_auc} AS mean_auc"),
            expr(f"max(IF(fold = {HOLDOUT}, roc_auc, NULL)) AS test_auc"),
        )
        .filter("mean_auc IS NOT NULL")
        .join(load_table(spark, sf_dir, "model_setups"), _MODEL)
    )
    winner_expr = "min_by(struct(model_id, settings, mean_auc, test_auc), struct(-mean_auc, model_id))"
    return (
        candidates.groupBy("family")
        .agg(expr("INT(count(*)) AS n_candidates"), expr(f"{winner_expr} AS winner"))
        .select("family", "n_candidates", "winner.*")
    )


def tune_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tune each model's threshold for CV F1 and compare it with the default on the holdout."""
    scores_df = _load_valid_scores(spark, sf_dir)
    thresholds = evaluation.best_thresholds(scores_df.filter("fold >= 0"), _MODEL)
    thresholds = checkpoint(thresholds.withColumnRenamed("f1", "cv_f1"))
    holdout_df = join_lookup(scores_df.filter(f"fold = {HOLDOUT}"), thresholds, _MODEL)
    default_metrics = evaluation.threshold_metrics(holdout_df, _MODEL)
    tuned_df = holdout_df.withColumn("prediction", expr("INT(score >= threshold)"))
    return (
        thresholds.join(
            evaluation.threshold_metrics(tuned_df, _MODEL).drop("accuracy"),
            _MODEL,
            "left",
        )
        .join(default_metrics.selectExpr(*_MODEL, "f1 AS default_f1"), _MODEL, "left")
        .fillna(0)
    )


def winner_significance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test the AUC difference between the best CV model and each other on paired holdout rows."""
    mean_aucs = cv_summary(spark, sf_dir).filter(
        "metric = 'roc_auc' AND mean IS NOT NULL"
    )
    (winner_id,) = mean_aucs.selectExpr(
        "min_by(model_id, struct(-mean, model_id))"
    ).first()
    winner_id_col = lit(winner_id).cast("long")
    holdout_df = _load_valid_scores(spark, sf_dir).filter(f"fold = {HOLDOUT}")
    holdout_df = holdout_df.select(
        *_MODEL, CARE_SITUATION, "score_id", "label", "score"
    )
    latest_scores = get_latest_records(
        holdout_df, [*_MODEL, CARE_SITUATION], ["score_id"]
    ).drop("score_id")
    winner_scores = latest_scores.filter(col("model_id") == winner_id_col).drop(
        "model_id"
    )
    paired_scores = (
        latest_scores.filter(col("model_id") != winner_id_col)
        .withColumnRenamed("score", "model")
        .join(
            winner_scores.withColumnRenamed("score", "winner"),
            [CARE_SITUATION, "label"],
        )
    )
    comparison_df = compare_aucs(paired_scores, "winner", "model", _MODEL)
    return comparison_df.select(
        *_MODEL, winner_id_col.alias("winner_id"), *comparison_df.columns[1:]
    )


def _load_valid_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scores.select_valid_scores(load_table(spark, sf_dir, "model_scores"))
