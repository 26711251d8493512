"""DuckDB SQL for the expected results of the streaming queries once all input is processed."""

from __future__ import annotations

from twofold.datasets import CARE_SITUATION, PATIENT_FIELDS, PATIENTS
from twofold.queries.common_sql import (
    IS_CURRENT_ADMISSION,
    NUMBER,
    SCORED_ADMISSIONS,
    union,
)
from twofold.queries.evaluation_sql import (
    THRESHOLD_METRICS,
    VALID_SCORES,
    ranked_metrics_sql,
)
from twofold.queries.loading_sql import validated_records_sql
from twofold.queries.preparation_sql import DROP_DUPLICATES

STREAM_CSV_INGEST = f"""
    SELECT file_id, count(*) FILTER (is_kept) AS n_kept,
        count(*) FILTER (NOT is_kept) AS n_rejected,
        count(*) FILTER (is_kept AND survived_1_year IN (0, 1)) AS n_labelled
    FROM patient_files LEFT JOIN ({validated_records_sql("patient_files", PATIENT_FIELDS)}) USING (file_id)
    GROUP BY file_id"""

STREAM_DROP_DUPLICATES = DROP_DUPLICATES

STREAM_PREDICT = f"""
    WITH {SCORED_ADMISSIONS}
    SELECT {CARE_SITUATION}, record_id, probability, prediction
    FROM scored_admissions QUALIFY {IS_CURRENT_ADMISSION}"""

STREAM_METRICS = f"""
    WITH {VALID_SCORES}
    SELECT model_id, scored_at::DATE AS day, {THRESHOLD_METRICS} FROM usable GROUP BY 1, 2"""

STREAM_ROC_AUC = f"""
    WITH {VALID_SCORES},
    twice AS (SELECT *, unnest([scored_at::DATE, NULL]) AS day FROM usable)
    SELECT model_id, day, tp + fn AS n_positive, tn + fp AS n_negative, roc_auc
    FROM ({ranked_metrics_sql("twice", "model_id, day")})"""

STREAM_FEATURE_MOMENTS = union(
    f"""
    SELECT '{{name}}' AS feature, count(x) AS n_values, count(*) - count(x) AS n_missing,
        avg(x) AS mean, stddev_pop(x) AS deviation
    FROM (SELECT {NUMBER} AS x FROM admissions)""",
    PATIENTS.numeric,
)
