"""DuckDB SQL equivalents of the data cleaning and label preparation queries."""

from __future__ import annotations

from twofold.datasets import CARE_SITUATION, PASSENGER_FIELDS, PATIENT_FIELDS, PATIENTS
from twofold.queries.common_sql import (
    IS_CURRENT_ADMISSION,
    NUMBER,
    OUTCOMES,
    VALUE,
    render_each,
    union,
    upper,
)

_CLEAN = VALUE + " AS {name}"
_TRAINING_COLUMNS = render_each(
    _CLEAN, (n for n in PATIENT_FIELDS if not n.startswith("unnamed"))
)

DROP_DUPLICATES = (
    f"SELECT DISTINCT {render_each(_CLEAN, PASSENGER_FIELDS)} FROM passengers"
)

DROP_ALL_NULL_COLUMNS = union(
    f"""SELECT '{{name}}' AS column_name, {{place}} AS position, count({VALUE}) AS n_values,
        n_values > 0 AS kept FROM patients""",
    PATIENT_FIELDS,
)

FEATURES_AND_LABEL = f"""
    SELECT passengerid,
        {render_each(_CLEAN, ["pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"])},
        survived AS label
    FROM passengers"""

PREPARE_PATIENTS = f"""
    SELECT {CARE_SITUATION}, {render_each(NUMBER + " AS {name}", PATIENTS.numeric)},
        {upper("treated_with_drugs")} AS treated_with_drugs,
        patient_smoker, patient_rural_urban, patient_mental_condition,
        survived_1_year::DOUBLE AS label
    FROM patients"""

BINARIZE_LABEL = """
    SELECT student_id, (target IS NOT DISTINCT FROM 'Dropout')::INT AS label FROM students"""

ENCODE_LABEL = """
    SELECT student_id, target,
        if(target IS NULL, -1, dense_rank() OVER (ORDER BY target NULLS LAST) - 1)::INT AS code
    FROM students"""

VALIDATE_LABELS = f"""
    SELECT source, count(*) AS n_rows,
        count(*) FILTER (label = 1) AS n_positive,
        count(*) FILTER (label = 0) AS n_negative,
        count(*) FILTER (label IS NULL) AS n_missing,
        count(*) FILTER (label NOT IN (0, 1)) AS n_invalid,
        n_positive / nullif(n_positive + n_negative, 0) AS positive_share,
        n_positive > 0 AND n_negative > 0 AS trainable
    FROM (
        SELECT 'patients' AS source, survived_1_year AS label FROM patients
        UNION ALL SELECT 'passengers', survived FROM passengers
        UNION ALL SELECT 'students', label FROM ({BINARIZE_LABEL}))
    GROUP BY source"""

REFRESH_TRAINING_TABLE = f"""
    WITH {OUTCOMES},
    changes AS (
        SELECT * FROM (SELECT * FROM admissions QUALIFY {IS_CURRENT_ADMISSION})
        JOIN outcomes USING ({CARE_SITUATION}))
    SELECT {_TRAINING_COLUMNS}, 'kept' AS origin
    FROM patients ANTI JOIN changes USING ({CARE_SITUATION})
    UNION ALL
    SELECT {_TRAINING_COLUMNS},
        if({CARE_SITUATION} IN (SELECT {CARE_SITUATION} FROM patients), 'updated', 'inserted')
    FROM changes"""
