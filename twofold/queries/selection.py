"""Model selection queries: cross-validation, model comparison and hyperparameter tuning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from twofold.datasets import (
    CARE_SITUATION,
    PASSENGERS,
    PATIENTS,
    STUDENTS,
    admissions_with_outcome,
)
from twofold.functions.scores import CONFUSION_CELLS, METRICS
from twofold.functions.sql import literal
from twofold.models.base import Learner
from twofold.models.classifier import Classifier, FittedClassifier
from twofold.models.forest import DecisionTree
from twofold.models.linear import PenalizedLogistic
from twofold.models.naive_bayes import GaussianNB
from twofold.models.training import TrainingSet
from twofold.operators.labels import filter_labelled
from twofold.operators.merging import upsert
from twofold.operators.roles import ColumnRoles
from twofold.operators.splitting import FOLD, HOLDOUT
from twofold.plans import permutation, studies, validation
from twofold.plans.promotion import promote_best_model
from twofold.plans.search import grid, grid_search
from twofold.queries.common import (
    load_distinct_passengers,
    load_labelled_students,
    resolve_output_folder,
)
from twofold.runtime.storage import checkpoint, releasing_checkpoints
from twofold.runtime.tasks import run_concurrently
from twofold.sources.tables import load_table, publish


@releasing_checkpoints()
def cross_validate(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cross-validate four dropout models, write row-level scores and return per-fold metrics."""
    names = ("decision_tree", "logistic_l2", "gaussian_nb", "knn")
    folds_df = validation.assign_stratified_folds(
        load_labelled_students(spark, sf_dir), STUDENTS
    )
    with TrainingSet(folds_df, STUDENTS, validation.FOLD_FITS) as data:
        scores = validation.score_models(
            {n: studies.STUDENT_MODELS[n] for n in names}, data
        )
    folder = resolve_output_folder(spark, out_dir, "cross_validation")
    return validation.metrics_by_fold(publish(scores, f"{folder}/scores"))


def out_of_fold_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return out-of-fold naive Bayes log-odds for every labelled patient, using five folds."""
    folds_df = validation.assign_stratified_folds(
        load_table(spark, sf_dir, "patients"), PATIENTS, test_share=0
    )
    with TrainingSet(folds_df, PATIENTS, validation.FOLD_FITS) as data:
        scores = validation.score_held_out_rows(GaussianNB().train(data), data)
    return scores.selectExpr(
        CARE_SITUATION, "label", "fold", "score AS log_odds", "prediction"
    )


@releasing_checkpoints()
def compare_models(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate four one-year survival models on the same holdout set and write row-level scores."""
    folds_df = validation.assign_stratified_folds(
        load_table(spark, sf_dir, "patients"), PATIENTS
    )
    with TrainingSet(folds_df, PATIENTS) as data:
        scores = validation.score_models(studies.PATIENT_MODELS, data)
    folder = resolve_output_folder(spark, out_dir, "comparison")
    return validation.metrics_by_fold(publish(scores, f"{folder}/scores")).selectExpr(
        "model",
        f"INT(array_position({literal(list(studies.PATIENT_MODELS))}, model)) AS position",
        "n_rows AS n_test",
        "n_positive",
        *CONFUSION_CELLS,
        *METRICS,
    )


def grid_search_boosting(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank 27 boosting configurations on the passenger data by mean cross-validation AUC.

    Rerunning with the same ``out_dir`` resumes the search.
    """
    params = {
        name: [getattr(learner, name) for learner in studies.BOOSTING_GRID]
        for name in ("rate", "depth", "rounds")
    }
    passengers = load_table(spark, sf_dir, "passengers")
    keyless_roles = replace(PASSENGERS, key=())
    return _tune(passengers, keyless_roles, studies.BOOSTING_GRID, params, out_dir)


def grid_search_mlp(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank 18 MLP configurations on the patient data by mean cross-validation AUC.

    Rerunning with the same ``out_dir`` resumes the search.
    """
    params = {
        "alpha": [learner.alpha for learner in studies.NETWORK_GRID],
        "layers": [
            ",".join(map(str, learner.layers)) for learner in studies.NETWORK_GRID
        ],
        "rate": [learner.rate for learner in studies.NETWORK_GRID],
    }
    patients = load_table(spark, sf_dir, "patients")
    return _tune(patients, PATIENTS, studies.NETWORK_GRID, params, out_dir)


@releasing_checkpoints()
def best_model_refit(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune and refit a dropout decision tree, returning the best depth and its holdout metrics."""
    candidates = grid(DecisionTree(), max_depth=(3, 6, 12))
    folds_df = validation.assign_stratified_folds(
        load_labelled_students(spark, sf_dir), STUDENTS
    )
    with TrainingSet(folds_df, STUDENTS, validation.ALL_FITS) as data:
        result = grid_search(
            candidates, data, resolve_output_folder(spark, out_dir, "search")
        )
    auc_expr = f"DOUBLE({literal(result.best.mean_auc)}) AS mean_auc"
    return result.metrics.selectExpr(
        f"{result.best.learner.max_depth} AS depth", auc_expr, "*"
    )


@releasing_checkpoints()
def repeated_holdout(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    shares: Sequence[float] = (0.2, 0.3),
    seeds: Sequence[int] = (42, 43, 44),
) -> DataFrame:
    """Check whether three tree-based models rank consistently across passenger holdout splits."""
    names = ("decision_tree", "random_forest", "boosted_trees")
    learners = {name: studies.PASSENGER_MODELS[name] for name in names}
    passengers = load_distinct_passengers(spark, sf_dir)
    folder = resolve_output_folder(spark, out_dir, "splits")
    return validation.repeat_holdouts(
        passengers, PASSENGERS, learners, shares, seeds, folder
    )


def permutation_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute permutation importance (drop in holdout AUC) for logistic regression and an MLP."""
    names = ("logistic_l2", "mlp")
    folds_df = validation.assign_stratified_folds(
        load_table(spark, sf_dir, "patients"), PATIENTS
    )
    with TrainingSet(folds_df, PATIENTS) as data:
        train_tasks = (
            partial(studies.PATIENT_MODELS[name].train, data) for name in names
        )
        models = [
            FittedClassifier(data.encoding, model)
            for model in run_concurrently(spark, *train_tasks)
        ]
    holdout_df = folds_df.filter(f"{FOLD} = {HOLDOUT}")
    return permutation.permutation_importance(
        dict(zip(names, models)), holdout_df, PATIENTS
    )


@releasing_checkpoints()
def retrain_and_promote(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    cut_off: date = date(2024, 10, 1),
) -> DataFrame:
    """Retrain on reported outcomes, and publish the new model if it outperforms the current one.

    Both models are evaluated on new care situations received on or after ``cut_off``.
    """
    patients, admissions, followups = (
        load_table(spark, sf_dir, name)
        for name in ("patients", "admissions", "followups")
    )
    labelled_admissions = admissions_with_outcome(admissions, followups)
    is_recent = (to_date("received_at") >= cut_off).alias("recent")
    merged_df = upsert(
        patients.select(*PATIENTS.columns, lit(False).alias("recent")),
        labelled_admissions.select(*PATIENTS.columns, is_recent),
        PATIENTS.key,
    )
    labelled_df = checkpoint(filter_labelled(merged_df, PATIENTS.label))
    is_test = "(origin = 'inserted' AND recent)"
    train_dfs = {
        "current": filter_labelled(patients, PATIENTS.label),
        "retrained": labelled_df.filter(f"NOT {is_test}"),
    }
    fit = Classifier(PATIENTS, PenalizedLogistic()).fit
    models = run_concurrently(spark, *(partial(fit, df) for df in train_dfs.values()))

    folder = resolve_output_folder(spark, out_dir, "promotion")
    metrics = promote_best_model(
        dict(zip(train_dfs, models)),
        labelled_df.filter(is_test),
        PATIENTS.label,
        f"{folder}/model",
    )
    count_cases = " ".join(
        f"WHEN '{name}' THEN {df.count()}L" for name, df in train_dfs.items()
    )
    comparison = metrics.selectExpr(
        "model", f"CASE model {count_cases} END AS n_train", "* EXCEPT (model)"
    )
    return publish(comparison, f"{folder}/comparison")


@releasing_checkpoints()
def _tune(
    table: DataFrame,
    roles: ColumnRoles,
    candidates: Sequence[Learner],
    settings: Mapping[str, Sequence],
    out_dir: str | None,
) -> DataFrame:
    folder = resolve_output_folder(table.sparkSession, out_dir, "search")
    with TrainingSet(
        validation.assign_stratified_folds(table, roles), roles, validation.ALL_FITS
    ) as data:
        result = grid_search(candidates, data, folder)
    return result.ranking.selectExpr(
        "candidate",
        *(
            f"{literal(values)}[candidate] AS {name}"
            for name, values in settings.items()
        ),
        f"{data.n_rows()}L AS n_train",
        "mean_auc",
        "std_auc",
        "is_best",
        "test_auc",
    )
