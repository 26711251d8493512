"""Tests for the training data passed to ``pyspark.ml``."""

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql.functions import spark_partition_id

from tests.support import TOY_ROLES, to_sorted_pandas, toy_table
from twofold.models import training
from twofold.models.classifier import Classifier
from twofold.models.shallow_tree import ShallowTree


def test_shallow_tree_trains_on_partitions_of_bounded_size(spark, monkeypatch):
    original_fit = DecisionTreeClassifier.fit
    sizes = []

    def record_sizes_and_fit(estimator, df):
        sizes.extend(
            to_sorted_pandas(df.groupBy(spark_partition_id()).count())["count"]
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(training, "VECTOR_CELLS_PER_TASK", 8 * 25)
    monkeypatch.setattr(DecisionTreeClassifier, "fit", record_sizes_and_fit)
    model = Classifier(TOY_ROLES, ShallowTree(depth=1)).fit(toy_table(spark))
    assert max(sizes) < 2 * 25 and sum(sizes) == model.scorer.rules[-1][1].n_rows == 600
