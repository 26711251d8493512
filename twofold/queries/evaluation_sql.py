"""DuckDB reference queries for the exact evaluation metrics. AUC is computed from rank sums."""

from __future__ import annotations

from twofold.datasets import CARE_SITUATION
from twofold.queries.common_sql import IS_CURRENT_ADMISSION, OUTCOMES, SCORED_ADMISSIONS

VALID_SCORES = """
    decided AS (
        SELECT *, if(isnan(probability[2]), NULL, probability[2]) AS chance,
            coalesce(probability, raw_prediction)[2] AS logged,
            if(isnan(logged), NULL, logged) AS score,
            if(probability IS NULL, score > 0, score >= 0.5)::INT AS prediction
        FROM model_scores),
    usable AS (SELECT * FROM decided WHERE label IN (0, 1) AND score IS NOT NULL)"""

THRESHOLD_METRICS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    (tp + tn) / count(*) AS accuracy,
    if(tp = 0, 0, tp / (tp + fp)) AS "precision",
    if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1"""


def ranked_metrics_sql(table: str, group_by: str, score_col: str = "score") -> str:
    n_positive, n_negative = (
        f"count({score_col}) FILTER (label = {label})" for label in (1, 0)
    )
    return f"""
    SELECT {group_by}, {THRESHOLD_METRICS},
        (avg(mid_rank) FILTER (label = 1 AND {score_col} IS NOT NULL) - ({n_positive} + 1) / 2)
            / nullif({n_negative}, 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_by} ORDER BY {score_col} NULLS LAST)
            + (count(*) OVER (PARTITION BY {group_by}, {score_col}) - 1) / 2 AS mid_rank
        FROM {table})
    GROUP BY {group_by}"""


_PER_FOLD = (
    f"{VALID_SCORES}, per_fold AS ({ranked_metrics_sql('usable', 'model_id, fold')})"
)

THRESHOLD_PREDICTION = f"""
    WITH {VALID_SCORES} SELECT score_id, chance AS positive_probability, prediction FROM decided"""

CONFUSION_MATRIX = f"""
    WITH {_PER_FOLD}
    SELECT model_id, fold, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction,
        unnest([tn, fp, fn, tp]) AS n_rows
    FROM per_fold"""

FOLD_METRICS = f"""
    WITH {_PER_FOLD}
    SELECT model_id, fold, tp + fp + tn + fn AS n_rows, accuracy, "precision", recall, f1
    FROM per_fold"""

ROC_AUC = f"""
    WITH {_PER_FOLD}
    SELECT model_id, fold, tp + fn AS n_positive, tn + fp AS n_negative, roc_auc FROM per_fold"""

ROC_CURVE = f"""
    WITH {VALID_SCORES}
    SELECT model_id, row_number() OVER falling AS point, score AS threshold,
        (sum(sum(label)) OVER falling)::BIGINT AS tp,
        (sum(sum(1 - label)) OVER falling)::BIGINT AS fp,
        tp / nullif(sum(sum(label)) OVER whole, 0) AS tpr,
        fp / nullif(sum(sum(1 - label)) OVER whole, 0) AS fpr
    FROM usable GROUP BY model_id, score
    WINDOW whole AS (PARTITION BY model_id),
        falling AS (PARTITION BY model_id ORDER BY score DESC)"""

CLASSIFICATION_REPORT = f"""
    WITH {VALID_SCORES},
    per_class AS (
        SELECT model_id, entry, {THRESHOLD_METRICS}, tp + fn AS support FROM (
            SELECT model_id, '1' AS entry, label, prediction FROM usable WHERE fold = -1
            UNION ALL SELECT model_id, '0', 1 - label, 1 - prediction FROM usable WHERE fold = -1)
        GROUP BY model_id, entry)
    SELECT model_id, entry, "precision", recall, f1, support FROM per_class
    UNION ALL
    SELECT model_id, 'accuracy', NULL, NULL, max(accuracy), sum(support)::BIGINT
    FROM per_class GROUP BY model_id
    UNION ALL
    SELECT model_id, 'macro avg', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT
    FROM per_class GROUP BY model_id
    UNION ALL
    SELECT model_id, 'weighted avg', weighted_avg("precision", support),
        weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT
    FROM per_class GROUP BY model_id"""

EVALUATE = f"""
    WITH {VALID_SCORES}, held_out AS (SELECT * FROM usable WHERE fold = -1)
    SELECT model_id, family, metrics.* EXCLUDE (model_id)
    FROM ({ranked_metrics_sql("held_out", "model_id", "chance")}) metrics
    LEFT JOIN model_setups USING (model_id)"""

EVALUATE_BY_CONDITION = f"""
    WITH {VALID_SCORES},
    diagnosed AS (SELECT * FROM usable LEFT JOIN patients USING ({CARE_SITUATION}))
    {ranked_metrics_sql("diagnosed", "model_id, diagnosed_condition")}"""

EVALUATE_ON_FOLLOWUPS = f"""
    WITH {SCORED_ADMISSIONS}, {OUTCOMES},
    reported AS (
        SELECT strftime(received_at, '%Y-%m') AS month, survived_1_year AS label, prediction,
            round(score, 9) AS score
        FROM (SELECT * FROM scored_admissions QUALIFY {IS_CURRENT_ADMISSION})
        JOIN outcomes USING ({CARE_SITUATION}) ANTI JOIN patients USING ({CARE_SITUATION}))
    {ranked_metrics_sql("reported", "month")}"""

CV_SUMMARY = f"""
    WITH {_PER_FOLD}
    SELECT model_id, metric, count(value)::INT AS n_folds, round(avg(value), 9) AS mean,
        round(stddev_pop(value), 9) AS deviation
    FROM per_fold
    UNPIVOT INCLUDE NULLS (value FOR metric IN (accuracy, "precision", recall, f1, roc_auc))
    WHERE fold >= 0 GROUP BY model_id, metric"""

BEST_CANDIDATE = f"""
    WITH {_PER_FOLD},
    per_model AS (
        SELECT model_id, round(avg(roc_auc) FILTER (fold >= 0), 9) AS mean_auc,
            max(roc_auc) FILTER (fold = -1) AS test_auc
        FROM per_fold GROUP BY model_id)
    SELECT family, (count(*) OVER (PARTITION BY family))::INT AS n_candidates,
        model_id, settings, mean_auc, test_auc
    FROM per_model JOIN model_setups USING (model_id) WHERE mean_auc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY family ORDER BY mean_auc DESC, model_id) = 1"""

TUNE_THRESHOLD = f"""
    WITH {VALID_SCORES},
    tuning AS (FROM usable WHERE fold >= 0),
    chosen AS (
        SELECT model_id, threshold,
            2 * count(*) FILTER (label = 1 AND score >= threshold)
                / (count(*) FILTER (score >= threshold) + sum(label)) AS cv_f1
        FROM (SELECT DISTINCT model_id, score AS threshold FROM tuning) JOIN tuning USING (model_id)
        GROUP BY model_id, threshold
        QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY cv_f1 DESC, threshold DESC) = 1),
    held_out AS (FROM chosen LEFT JOIN (FROM usable WHERE fold = -1) USING (model_id)),
    by_default AS (SELECT model_id, {THRESHOLD_METRICS} FROM held_out GROUP BY model_id),
    tuned AS (
        SELECT model_id, threshold, cv_f1, {THRESHOLD_METRICS}
        FROM (SELECT * REPLACE ((score >= threshold)::INT AS prediction) FROM held_out)
        GROUP BY model_id, threshold, cv_f1)
    SELECT tuned.* EXCLUDE (accuracy), by_default.f1 AS default_f1
    FROM tuned JOIN by_default USING (model_id)"""

WINNER_SIGNIFICANCE = f"""
    WITH {_PER_FOLD},
    winner AS (
        SELECT model_id AS winner_id FROM per_fold WHERE fold >= 0 AND roc_auc IS NOT NULL
        GROUP BY model_id ORDER BY round(avg(roc_auc), 9) DESC, model_id LIMIT 1),
    standing AS (
        SELECT model_id, {CARE_SITUATION} AS id, label, score FROM usable WHERE fold = -1
        QUALIFY row_number() OVER (PARTITION BY model_id, id ORDER BY score_id DESC) = 1),
    cases AS (
        SELECT other.model_id, winner_id, id, label, own.score AS w, other.score AS m
        FROM winner JOIN standing own ON own.model_id = winner_id
        JOIN standing other USING (id, label) WHERE other.model_id != winner_id),
    placed AS (
        SELECT a.model_id, a.winner_id, a.label,
            avg(1 + sign(a.w - b.w) * (a.label - b.label)) / 2 AS by_winner,
            avg(1 + sign(a.m - b.m) * (a.label - b.label)) / 2 AS by_model
        FROM cases a LEFT JOIN cases b ON a.model_id = b.model_id AND a.label = 1 - b.label
        GROUP BY a.model_id, a.winner_id, a.id, a.label)
    SELECT model_id, winner_id,
        count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
        avg(by_winner) FILTER (label = 1) AS winner_auc,
        avg(by_model) FILTER (label = 1) AS model_auc,
        sqrt(var_samp(by_winner - by_model) FILTER (label = 1) / n_positive
            + var_samp(by_winner - by_model) FILTER (label = 0) / n_negative) AS std_error,
        abs(winner_auc - model_auc) > 1.96 * std_error AS significant
    FROM placed GROUP BY model_id, winner_id"""
