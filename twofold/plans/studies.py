"""End-to-end pipelines from raw CSV exports to a classifier comparison for each supported dataset.

Each study writes to its folder the parsed ``records`` (quarantining rejected ones), the
``unlabelled`` rows, each model's ``scores`` and the ``report`` that it returns. It also saves
the models evaluated on the holdout; see ``score_with_saved``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from twofold import datasets
from twofold.datasets import PASSENGERS, PATIENTS, STUDENTS
from twofold.functions.scores import CONFUSION_CELLS, METRICS
from twofold.models.base import Learner
from twofold.models.boosting import BoostedTrees
from twofold.models.classifier import FittedClassifier
from twofold.models.forest import DecisionTree, RandomForest
from twofold.models.linear import PenalizedLogistic, UnpenalizedLogistic
from twofold.models.naive_bayes import GaussianNB
from twofold.models.neighbours import NearestNeighbours
from twofold.models.network import NeuralNetwork
from twofold.models.shallow_tree import ShallowTree
from twofold.models.svm import KernelSvm
from twofold.models.training import TrainingSet
from twofold.operators.cleaning import drop_by_prefix, drop_columns, drop_if_present
from twofold.operators.encoding import indexed_encoder
from twofold.operators.evaluation import estimate_roc_auc, evaluate, report_from_counts
from twofold.operators.fits import FULL_FIT
from twofold.operators.labels import class_counts, filter_labelled, filter_unlabelled
from twofold.operators.profiling import preview
from twofold.operators.roles import ColumnRoles, resolve_declared_roles, infer_roles
from twofold.operators.splitting import (
    DRAW,
    FOLD,
    HOLDOUT,
    Holdout,
    assign_random_holdout,
)
from twofold.plans import validation
from twofold.plans.saved_models import save_models
from twofold.plans.search import grid, grid_search
from twofold.runtime.storage import releasing_checkpoints
from twofold.runtime.tasks import run_concurrently
from twofold.sources.csv import CsvExports
from twofold.sources.tables import publish, publish_all

# Hyperparameter grids: 27 combinations for boosting and 18 for the neural network.
BOOSTING_GRID = grid(
    BoostedTrees(), rate=(0.01, 0.1, 0.2), depth=(3, 5, 7), rounds=(50, 100, 150)
)
NETWORK_GRID = grid(
    NeuralNetwork(),
    alpha=(1e-5, 1e-4, 1e-3),
    layers=((50,), (100,), (50, 50)),
    rate=(0.001, 0.01),
)

# The classifiers compared in each study, keyed by their model name in the report.
PASSENGER_MODELS = {
    "decision_tree": DecisionTree(),
    "random_forest": RandomForest(),
    "logistic_l2": PenalizedLogistic(),
    "svm_probability": KernelSvm(calibrated=True),
    "knn": NearestNeighbours(),
    "gaussian_nb": GaussianNB(),
    "boosted_trees": BoostedTrees(),
}
STUDENT_MODELS = {
    "decision_tree": DecisionTree(),
    "random_forest": RandomForest(),
    "logistic_l2": PenalizedLogistic(),
    "svm_rbf": KernelSvm(),
    "mlp": NeuralNetwork(),
    "gaussian_nb": GaussianNB(),
    "knn": NearestNeighbours(),
    "boosted_trees": BoostedTrees(),
}
PATIENT_MODELS = {
    "decision_tree": DecisionTree(),
    "logistic_l2": PenalizedLogistic(),
    "mlp": NeuralNetwork(),
    "boosted_trees": BoostedTrees(rounds=300),
}


@releasing_checkpoints()
def run_study(
    table: DataFrame,
    roles: ColumnRoles,
    learners: Mapping[str, Learner],
    folder: str,
    candidates: Sequence[Learner] = (),
    holdout: Holdout = Holdout(),
) -> DataFrame:
    """Cross-validate and test the named learners on the same folds and holdout.

    The report has one row per model and stage. If ``candidates`` are given, the best is also tested
    as the model 'tuned', with the grid search results in ``folder/search``. Also writes
    ``fold_metrics`` and the holdout's ``class_report``. Saved models are ranked by mean fold AUC.
    """
    spark = table.sparkSession
    folds_df = validation.assign_stratified_folds(
        table, roles, holdout.share, holdout.seed
    )
    with TrainingSet(folds_df, roles, validation.ALL_FITS) as data:
        _, (scorers, scores_df), search_result = run_concurrently(
            spark,
            lambda: publish(
                filter_unlabelled(table, roles.label), f"{folder}/unlabelled"
            ),
            lambda: validation.fit_and_score(learners, data),
            lambda: (
                grid_search(candidates, data, f"{folder}/search")
                if candidates
                else None
            ),
        )
    models = {
        name: FittedClassifier(data.encoding, scorer.only(FULL_FIT))
        for name, scorer in scorers.items()
    }
    aucs = {}
    if search_result:
        models["tuned"], aucs["tuned"] = (
            search_result.model,
            search_result.best.mean_auc,
        )
        scores_df = scores_df.unionByName(
            validation.with_model_name(search_result.scores, "tuned")
        )
    scores_df = publish(scores_df, f"{folder}/scores")
    metrics_df = publish(
        validation.metrics_by_fold(scores_df), f"{folder}/fold_metrics"
    )
    reports = {
        "class_report": report_from_counts(
            metrics_df.filter(f"fold = {HOLDOUT}"), ["model"]
        ),
        "report": validation.metrics_by_stage(metrics_df),
    }
    report_df = publish_all(spark, reports, folder)["report"]
    aucs.update(
        report_df.filter("stage = 'cv_mean'").select("model", "roc_auc").collect()
    )
    save_models(spark, models, aucs, folder)
    return report_df


def study_passengers(
    exports: CsvExports, folder: str, holdout: Holdout = Holdout()
) -> DataFrame:
    """Predict passenger survival from non-ID columns with seven classifiers and tuned boosting."""
    records_df = exports.load(f"{folder}/records", datasets.PASSENGER_FIELDS)
    roles = infer_roles(
        drop_columns(records_df, *datasets.PASSENGER_IDS),
        PASSENGERS.label,
        booleans=False,
    )
    return run_study(
        records_df, roles, PASSENGER_MODELS, folder, BOOSTING_GRID, holdout
    )


def study_students(
    exports: CsvExports, folder: str, holdout: Holdout = Holdout()
) -> DataFrame:
    """Predict dropout with eight classifiers. Also writes a ``preview`` and ``class_counts``."""
    records_df = exports.load(f"{folder}/records", datasets.STUDENT_FIELDS)
    students_df = datasets.with_dropout_label(records_df)
    profiling_tables = {
        "preview": preview(records_df, records_df.columns),
        "class_counts": class_counts(students_df, STUDENTS.label),
    }
    publish_all(records_df.sparkSession, profiling_tables, folder)
    roles = infer_roles(students_df, STUDENTS.label, booleans=False)
    return run_study(students_df, roles, STUDENT_MODELS, folder, holdout=holdout)


def study_patients(
    exports: CsvExports, folder: str, holdout: Holdout = Holdout()
) -> DataFrame:
    """Predict one-year patient survival with four classifiers and a tuned neural network."""
    records_df = exports.load(f"{folder}/records", datasets.PATIENT_FIELDS)
    records_df = drop_by_prefix(records_df, datasets.OVERFLOW_COLUMN_PREFIX)
    roles = resolve_declared_roles(
        drop_columns(records_df, *datasets.PATIENT_IDS),
        PATIENTS.label,
        PATIENTS.categorical,
        upper_case=PATIENTS.upper_case,
    )
    return run_study(records_df, roles, PATIENT_MODELS, folder, NETWORK_GRID, holdout)


@releasing_checkpoints()
def study_patients_unscaled(
    exports: CsvExports, folder: str, holdout: Holdout = Holdout()
) -> DataFrame:
    """Evaluate two interpretable models on unscaled patient features, using a random split.

    ``roc_auc_raw`` ranks by raw score, as ``pyspark.ml`` does by default. For the tree that is a
    leaf's count of positive rows, which shows how misleading that default is.
    """
    records_df = exports.load(f"{folder}/records", datasets.PATIENT_FIELDS)
    records_df = drop_by_prefix(records_df, datasets.OVERFLOW_COLUMN_PREFIX)
    features_df = drop_if_present(records_df, *datasets.PATIENT_IDS)
    roles = resolve_declared_roles(
        features_df, PATIENTS.label, PATIENTS.categorical, PATIENTS.numeric
    )
    labelled_df = filter_labelled(roles.select(features_df), roles.label)
    split_df = assign_random_holdout(
        labelled_df, test_share=holdout.share, seed=holdout.seed
    )
    with TrainingSet(split_df, roles, encoder=indexed_encoder(roles)) as data:
        logistic, tree, _ = run_concurrently(
            data.spark,
            lambda: UnpenalizedLogistic().train(data),
            lambda: ShallowTree().train(data),
            lambda: publish(
                filter_unlabelled(records_df, roles.label), f"{folder}/unlabelled"
            ),
        )
    test_df = data.left_out().drop(DRAW, FOLD)
    logistic_scores_df = logistic.score(test_df).withColumn("raw", expr("score"))
    tree_scores_df = tree.score(
        test_df.withColumn("raw", expr(tree.leaf_value("n_positive")))
    )
    scores_df = publish(
        validation.with_model_name(logistic_scores_df, "logistic_plain").unionByName(
            validation.with_model_name(tree_scores_df, "decision_tree_shallow")
        ),
        f"{folder}/scores",
    )
    raw_aucs_df = estimate_roc_auc(
        scores_df.selectExpr("model", "label", "raw AS score"), ["model"]
    )
    report_df = (
        validation.with_row_counts(
            evaluate(scores_df, ["model"], rank_by="probability")
        )
        .join(raw_aucs_df.selectExpr("model", "roc_auc AS roc_auc_raw"), "model")
        .selectExpr(
            "model",
            f"n_rows + {data.n_rows()} AS n_rows",
            "n_rows AS n_test",
            *CONFUSION_CELLS,
            *METRICS,
            "roc_auc_raw",
        )
    )
    report_df = publish(report_df, f"{folder}/report")
    models = {
        "logistic_plain": FittedClassifier(data.encoding, logistic),
        "decision_tree_shallow": FittedClassifier(data.encoding, tree),
    }
    save_models(
        data.spark, models, dict(report_df.select("model", "roc_auc").collect()), folder
    )
    return report_df
