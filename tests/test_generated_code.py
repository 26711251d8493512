"""Test that Spark's generated code for encoded rows stays below the JVM's JIT method size limit."""

import re

from twofold.models.linear import PenalizedLogistic
from twofold.models.training import TrainingSet
from twofold.operators.roles import ColumnRoles
from twofold.operators.splitting import assign_folds

MAX_JIT_METHOD_BYTES = 8000
ROLES = ColumnRoles("y", tuple(f"x{i}" for i in range(12)), tuple("abcd"), key=("id",))


def training_set(spark, fits):
    numeric_exprs = (
        f"nullif(hash(id, '{name}') % 10, 0) AS {name}" for name in ROLES.numeric
    )
    categorical_exprs = (
        f"STRING(nullif(hash(id, '{name}') % 3, 0)) AS {name}"
        for name in ROLES.categorical
    )
    df = spark.range(300).selectExpr(
        "id", "INT(id % 2) AS y", *numeric_exprs, *categorical_exprs
    )
    return TrainingSet(assign_folds(df.localCheckpoint(), "y", ROLES.key), ROLES, fits)


def get_max_method_size(df, capsys):
    df.explain("codegen")
    return max(
        map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out))
    )


def test_out_of_fold_encoding_codegen_stays_below_jit_limit(spark, capsys):
    with training_set(spark, range(-1, 5)) as data:
        assert get_max_method_size(data.left_out(), capsys) < MAX_JIT_METHOD_BYTES


def test_single_fit_holdout_scoring_codegen_stays_below_jit_limit(spark, capsys):
    with training_set(spark, [-1]) as data:
        scores_df = PenalizedLogistic().train(data).score(data.left_out())
        assert get_max_method_size(scores_df, capsys) < MAX_JIT_METHOD_BYTES
