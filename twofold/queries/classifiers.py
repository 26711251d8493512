"""Queries that train individual classifiers and return their scores or fitted parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, expr, row_number

from twofold.datasets import CARE_SITUATION, PASSENGERS, PATIENTS, STUDENTS
from twofold.models.base import Learner
from twofold.models.boosting import BoostedTrees
from twofold.models.classifier import Classifier, FittedClassifier
from twofold.models.forest import DecisionTree, RandomForest
from twofold.models.linear import PenalizedLogistic, UnpenalizedLogistic
from twofold.models.naive_bayes import GaussianNB
from twofold.models.neighbours import NearestNeighbours
from twofold.models.network import NeuralNetwork
from twofold.models.shallow_tree import ShallowTree
from twofold.models.svm import KernelSvm
from twofold.models.training import TrainingSet
from twofold.models.wide_logistic import WideLogistic
from twofold.operators.encoding import indexed_encoder
from twofold.operators.fits import FULL_FIT
from twofold.operators.labels import filter_labelled
from twofold.operators.roles import ColumnRoles
from twofold.plans import explanation, validation
from twofold.plans.automatic import N_TOP_FEATURES, PRESETS
from twofold.queries.common import (
    load_distinct_passengers,
    fit_survival_model,
    load_labelled_patients,
    load_labelled_students,
    resolve_output_folder,
)
from twofold.runtime.storage import releasing_checkpoints
from twofold.runtime.tasks import run_concurrently
from twofold.sources.tables import load_table, publish, publish_all, publish_stage

APPROXIMATE_SLACK = 1.0


def gaussian_nb(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the naive Bayes priors, means and variances for dropout, per class and feature."""
    model = Classifier(STUDENTS, GaussianNB()).fit(
        load_labelled_students(spark, sf_dir)
    )
    return explanation.class_densities(spark, model)


def predict(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save and reload the survival model, then score admissions and write the predictions."""
    folder = resolve_output_folder(spark, out_dir, "predictions")
    model_path = publish_stage(
        spark, fit_survival_model(spark, sf_dir), f"{folder}/model"
    )
    scored_df = FittedClassifier.load(model_path).transform(
        load_table(spark, sf_dir, "admissions")
    )
    scored_df = scored_df.select(
        "record_id", CARE_SITUATION, "probability", "prediction"
    )
    return publish(scored_df, f"{folder}/scores")


def knn(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict survival for unlabelled passengers by majority vote of five nearest neighbours."""
    votes = _find_passenger_neighbours(spark, sf_dir, NearestNeighbours()).groupBy(
        "passengerid"
    )
    return votes.agg(
        expr("min_by(neighbour_id, position) AS nearest_id"),
        expr("avg(vote) AS probability"),
        expr("INT(avg(vote) > 0.5) AS prediction"),
    )


def knn_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find five approximate neighbours per unlabelled passenger, within 2x the exact distance."""
    neighbours = _find_passenger_neighbours(
        spark, sf_dir, NearestNeighbours(slack=APPROXIMATE_SLACK)
    )
    window = Window.partitionBy("passengerid")
    position = row_number().over(window.orderBy("distance", "neighbour_id"))
    ranked_df = neighbours.withColumns(
        {"position": position, "probability": avg("vote").over(window)}
    )
    return ranked_df.drop("vote")


def decision_tree(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score training and holdout patients with a fully grown decision tree."""
    patients = load_labelled_patients(spark, sf_dir)
    return _train_and_score(patients, PATIENTS, DecisionTree(), out_dir).drop("score")


def random_forest(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score training and holdout students with a random forest of 100 trees."""
    students = load_labelled_students(spark, sf_dir)
    return _train_and_score(students, STUDENTS, RandomForest(), out_dir).drop("score")


def boosted_trees(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score training and holdout students with 100 boosted trees."""
    students = load_labelled_students(spark, sf_dir)
    return _train_and_score(students, STUDENTS, BoostedTrees(), out_dir).drop("score")


def mlp(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score training and holdout patients with a multilayer perceptron."""
    patients = load_labelled_patients(spark, sf_dir)
    return _train_and_score(patients, PATIENTS, NeuralNetwork(), out_dir).drop("score")


def svm_rbf(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Return SVM margins for training and holdout students."""
    scored_df = _train_and_score(
        load_labelled_students(spark, sf_dir), STUDENTS, KernelSvm(), out_dir
    )
    return scored_df.withColumnRenamed("score", "margin").drop("probability")


def svm_probability(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return SVM margins and calibrated probabilities for passengers."""
    learner = KernelSvm(calibrated=True)
    scored_df = _train_and_score(
        load_distinct_passengers(spark, sf_dir), PASSENGERS, learner, out_dir
    )
    return scored_df.withColumnRenamed("score", "margin")


def logistic_l2(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict survival per admission with L2 logistic regression and write the weights."""
    model = Classifier(PATIENTS, PenalizedLogistic()).fit(
        load_labelled_patients(spark, sf_dir)
    )
    _publish_weights(spark, model, out_dir)
    scored_df = model.transform(load_table(spark, sf_dir, "admissions"))
    return scored_df.select("record_id", "probability")


def logistic_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one-year survival log-odds coefficients per standardised feature and category."""
    model = Classifier(PATIENTS, PenalizedLogistic()).fit(
        load_labelled_patients(spark, sf_dir)
    )
    return explanation.linear_weights(spark, model)


def logistic_plain(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score patients with unpenalised logistic regression on unscaled features; write weights."""
    patients = load_labelled_patients(spark, sf_dir)
    model = Classifier(PATIENTS, UnpenalizedLogistic(), indexed_encoder(PATIENTS)).fit(
        patients
    )
    _publish_weights(spark, model, out_dir)
    return model.transform(patients).selectExpr(
        CARE_SITUATION, f"{PATIENTS.label} AS label", "probability", "prediction"
    )


def decision_tree_shallow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rules of a depth-5 tree for one-year survival, in the original feature units."""
    classifier = Classifier(PATIENTS, ShallowTree(), indexed_encoder(PATIENTS))
    return explanation.tree_rules(
        spark, classifier.fit(load_labelled_patients(spark, sf_dir))
    )


def boosting_round_curve(
    spark: SparkSession, sf_dir: str, rounds: int = 300, every: int = 50
) -> DataFrame:
    """Compute loss and AUC on patients at intervals of ``every`` rounds, for early stopping."""
    folds_df = validation.assign_stratified_folds(
        load_table(spark, sf_dir, "patients"), PATIENTS
    )
    with TrainingSet(folds_df, PATIENTS) as data:
        return validation.boosting_curve(BoostedTrees(rounds), data, every)


@releasing_checkpoints()
def feature_importances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return decision tree and random forest feature importances for dropout."""
    with TrainingSet.of_all_rows(
        load_labelled_students(spark, sf_dir), STUDENTS
    ) as data:

        def compute_importances(name: str, learner: Learner) -> DataFrame:
            model = FittedClassifier(data.encoding, learner.train(data))
            return validation.with_model_name(
                explanation.feature_importances(spark, model), name
            )

        tree_importances, forest_importances = run_concurrently(
            spark,
            lambda: compute_importances("decision_tree", DecisionTree()),
            lambda: compute_importances("random_forest", RandomForest()),
        )
    return tree_importances.union(forest_importances).drop("position")


def top_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 15 features by split gain across 800 boosted trees for one-year survival."""
    model = Classifier(PATIENTS, PRESETS["boosted_trees"]).fit(
        load_labelled_patients(spark, sf_dir)
    )
    return explanation.feature_importances(spark, model, N_TOP_FEATURES)


def explain_predictions(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return survival odds multipliers per feature, including ticket, for unlabelled passengers."""
    passengers = load_distinct_passengers(spark, sf_dir, "ticket")
    model = WideLogistic(PASSENGERS, wide="ticket").fit(
        filter_labelled(passengers, PASSENGERS.label)
    )
    folder = resolve_output_folder(spark, out_dir, "explanation")
    publish(explanation.convergence(spark, model.solution), f"{folder}/convergence")
    return model.odds_factors(
        passengers.filter(f"{PASSENGERS.label} IS NULL"), PASSENGERS.key
    )


def _train_and_score(
    table: DataFrame, roles: ColumnRoles, learner: Learner, out_dir: str | None
) -> DataFrame:
    """Train on an 80% split, save the model and any training report, and score labelled rows."""
    spark = table.sparkSession
    model, scored_df = validation.train_and_score(table, roles, learner)
    folder = resolve_output_folder(spark, out_dir, "classifier")
    publish_stage(spark, model, f"{folder}/model")
    if isinstance(learner, NeuralNetwork):
        publish(explanation.network_training(spark, model), f"{folder}/training")
    if isinstance(learner, KernelSvm):
        publish(_convergence(spark, model), f"{folder}/convergence")
    return scored_df


def _publish_weights(
    spark: SparkSession, model: FittedClassifier, out_dir: str | None
) -> None:
    tables = {
        "weights": explanation.linear_weights(spark, model),
        "convergence": _convergence(spark, model),
    }
    publish_all(spark, tables, resolve_output_folder(spark, out_dir, "logistic"))


def _convergence(spark: SparkSession, model: FittedClassifier) -> DataFrame:
    return explanation.convergence(spark, model.scorer.solutions[FULL_FIT])


def _find_passenger_neighbours(
    spark: SparkSession, sf_dir: str, learner: Learner
) -> DataFrame:
    passengers = load_distinct_passengers(spark, sf_dir)
    model = Classifier(PASSENGERS, learner).fit(
        filter_labelled(passengers, PASSENGERS.label)
    )
    unlabelled_df = model.encoding.encode(
        passengers.filter(f"{PASSENGERS.label} IS NULL")
    )
    return model.scorer.neighbours(unlabelled_df, "passengerid")
