"""Holdout evaluation and cross-validation of classifiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from twofold.functions.scores import CONFUSION_CELLS, METRICS, log_loss
from twofold.functions.sql import literal, quote_identifiers
from twofold.models.base import Learner, Scorer, score_with_models
from twofold.models.boosting import BoostedTrees
from twofold.models.classifier import FittedClassifier
from twofold.models.training import TrainingSet
from twofold.operators.evaluation import evaluate, roc_auc
from twofold.operators.fits import FIT, FULL_FIT
from twofold.operators.labels import filter_labelled
from twofold.operators.roles import ColumnRoles
from twofold.operators.splitting import (
    DRAW,
    FOLD,
    HOLDOUT,
    N_FOLDS,
    SEED,
    TEST_FRACTION,
    Holdout,
    assign_folds,
)
from twofold.runtime.storage import releasing_checkpoints
from twofold.runtime.tasks import run_concurrently
from twofold.sources.tables import publish

FOLD_FITS = tuple(range(N_FOLDS))
ALL_FITS = (FULL_FIT, *FOLD_FITS)


def assign_stratified_folds(
    table: DataFrame,
    roles: ColumnRoles,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Split the labelled rows into a holdout set and five folds, stratified by label."""
    labelled_df = filter_labelled(roles.select(table), roles.label)
    return assign_folds(labelled_df, roles.label, roles.key, test_share, N_FOLDS, seed)


def score_held_out_rows(scorer: Scorer, data: TrainingSet) -> DataFrame:
    """Score each held-out row with the fit that excluded it, keeping ``fold`` and ``label``."""
    return scorer.score(data.left_out()).drop(DRAW).withColumnRenamed(FOLD, "fold")


def train_and_score(
    table: DataFrame, roles: ColumnRoles, learner: Learner
) -> tuple[FittedClassifier, DataFrame]:
    """Train on a stratified split and score all labelled rows; ``is_test`` flags the holdout."""
    with TrainingSet(assign_stratified_folds(table, roles), roles) as data:
        model = FittedClassifier(data.encoding, learner.train(data))
    is_test = f"{FOLD} = {HOLDOUT} AS is_test"
    return model, model.scorer.score(data.everything()).selectExpr(
        *quote_identifiers(roles.key),
        "label",
        is_test,
        "score",
        "probability",
        "prediction",
    )


def fit_and_score(
    learners: Mapping[str, Learner], data: TrainingSet
) -> tuple[dict[str, Scorer], DataFrame]:
    """Train learners concurrently and return their scorers and held-out scores by ``model``."""

    def run_learner(name: str) -> tuple[Scorer, DataFrame]:
        scorer = learners[name].train(data)
        return scorer, with_model_name(score_held_out_rows(scorer, data), name)

    scorers, scores = zip(
        *run_concurrently(
            data.spark, *(partial(run_learner, name) for name in learners)
        )
    )
    return dict(zip(learners, scorers)), reduce(DataFrame.unionByName, scores)


def score_models(learners: Mapping[str, Learner], data: TrainingSet) -> DataFrame:
    """Run ``fit_and_score`` and return only the held-out scores."""
    return fit_and_score(learners, data)[1]


@releasing_checkpoints()
def repeat_holdouts(
    table: DataFrame,
    roles: ColumnRoles,
    learners: Mapping[str, Learner],
    shares: Sequence[float],
    seeds: Sequence[int],
    folder: str,
) -> DataFrame:
    """Compare learners on an unstratified holdout for every ``share`` and ``seed``.

    Each run fits its own encoding, but training passes are shared across runs. ``position`` ranks
    a run's models by AUC, breaking ties by their order in ``learners``. The held-out ``scores`` and
    the ``comparison`` are written to ``folder``. Raises ``ValueError`` if a test fraction in
    ``shares`` produces an empty training or test set.
    """
    spark = table.sparkSession
    labelled_df = filter_labelled(roles.select(table), roles.label)
    runs = list(
        dict.fromkeys(Holdout(share, seed) for share in shares for seed in seeds)
    )

    def build_split(run_id: int) -> DataFrame:
        split_df = assign_folds(
            labelled_df, None, roles.key, runs[run_id].share, 1, runs[run_id].seed
        )
        return split_df.withColumn(FIT, lit(run_id))

    run_ids = range(len(runs))
    splits_df = reduce(
        DataFrame.union,
        run_concurrently(spark, *(partial(build_split, i) for i in run_ids)),
    )
    with TrainingSet(splits_df, roles, run_ids) as data:
        scorers = run_concurrently(
            spark, *(partial(learner.train, data) for learner in learners.values())
        )
    run_params = {
        name: [getattr(run, name) for run in runs] for name in ("share", "seed")
    }
    holdout_df = (
        data.left_out()
        .drop(DRAW, FOLD)
        .withColumns(
            {
                name: expr(f"{literal(values)}[{FIT}]")
                for name, values in run_params.items()
            }
        )
    )
    scores = score_with_models(dict(zip(learners, scorers)), holdout_df, "model")
    scores = publish(scores, f"{folder}/scores")

    model_order = f"array_position({literal(list(learners))}, model)"
    comparison_df = with_row_counts(
        evaluate(scores, [*run_params, "model"])
    ).selectExpr(
        *run_params,
        "model",
        f"row_number() OVER (PARTITION BY share, seed ORDER BY roc_auc DESC, {model_order}) AS position",
        f"{labelled_df.count()}L - n_rows AS n_train",
        "n_rows AS n_test",
        *CONFUSION_CELLS,
        *METRICS,
    )
    return publish(comparison_df, f"{folder}/comparison")


def with_model_name(table: DataFrame, model_name: str) -> DataFrame:
    """Prepend a ``model`` column containing the model name."""
    return table.selectExpr(f"{literal(model_name)} AS model", "*")


def with_row_counts(metrics: DataFrame) -> DataFrame:
    """Add ``n_rows`` and ``n_positive``, derived from the confusion matrix counts."""
    return metrics.selectExpr(
        "*", "tp + fp + tn + fn AS n_rows", "tp + fn AS n_positive"
    )


def metrics_by_fold(scores: DataFrame) -> DataFrame:
    """Compute counts and metrics per model and fold. Holdout AUC requires probabilities."""
    rank_by = f"IF(fold = {HOLDOUT} AND probability IS NULL, NULL, score)"
    return with_row_counts(evaluate(scores, ["model", "fold"], rank_by)).select(
        "model", "fold", "n_rows", "n_positive", *CONFUSION_CELLS, *METRICS
    )


def metrics_by_stage(fold_metrics: DataFrame) -> DataFrame:
    """Summarise fold metrics per model and ``stage``: 'cv_mean', 'cv_std' and 'test'."""
    stage_structs = [
        f"struct('{stage}' AS stage, {', '.join(f'{agg_func}({m}) AS {m}' for m in METRICS)})"
        for stage, agg_func in (("cv_mean", "avg"), ("cv_std", "stddev_pop"))
    ]
    cv_metrics = (
        fold_metrics.filter(f"fold != {HOLDOUT}")
        .groupBy("model")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(n_positive) AS n_positive"),
            expr(f"array({', '.join(stage_structs)}) AS stages"),
        )
        .selectExpr("model", "n_rows", "n_positive", "inline(stages)")
    )
    test_metrics = fold_metrics.filter(f"fold = {HOLDOUT}").selectExpr(
        "model", "'test' AS stage", "n_rows", "n_positive", *CONFUSION_CELLS, *METRICS
    )
    return test_metrics.unionByName(cv_metrics, allowMissingColumns=True)


def boosting_curve(
    learner: BoostedTrees, data: TrainingSet, eval_interval: int
) -> DataFrame:
    """Compute training loss, test loss and test AUC every ``eval_interval`` boosting rounds."""
    model = learner.train(data)
    staged_models = {
        rounds: model.first(rounds)
        for rounds in range(0, learner.rounds + 1, eval_interval)
    }
    loss = log_loss("score", "label")
    is_test = f"{FOLD} = {HOLDOUT}"
    scored_df = score_with_models(
        staged_models, data.everything(), "rounds"
    ).selectExpr(
        "rounds",
        "label",
        f"INT(NOT {is_test}) AS n_train",
        f"INT({is_test}) AS n_test",
        f"IF({is_test}, 0, {loss}) AS train_loss",
        f"IF({is_test}, {loss}, 0) AS test_loss",
        f"IF({is_test}, score, NULL) AS score",
    )
    return roc_auc(
        scored_df, ["rounds"], ["n_train", "n_test", "train_loss", "test_loss"]
    ).selectExpr(
        "rounds",
        "n_train",
        "n_test",
        "try_divide(train_loss, n_train) AS train_loss",
        "try_divide(test_loss, n_test) AS test_loss",
        "roc_auc AS test_auc",
    )
