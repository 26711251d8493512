"""DuckDB SQL equivalents of the profiling queries, excluding the approximate ones."""

from __future__ import annotations

from twofold.datasets import (
    PASSENGER_IDS,
    PATIENT_FIELDS,
    PATIENT_IDS,
    PATIENTS,
    STUDENT_FIELDS,
)
from twofold.queries.common_sql import NUMBER, VALUE, render_each, union, upper

_IDS = render_each(
    "'{name}'", [*PASSENGER_IDS, *PATIENT_IDS, "student_id", "record_id"]
)

COLUMN_ROLES = union(
    f"""
    SELECT '{{name}}' AS source, column_name, cid::INT AS position,
        CASE WHEN column_name IN ('survived', 'target') THEN 'label'
            WHEN column_name IN ({_IDS}) THEN 'dropped'
            WHEN type IN ('INTEGER', 'BIGINT', 'DOUBLE') THEN 'numeric'
            WHEN type IN ('VARCHAR', 'BOOLEAN') THEN 'categorical' ELSE 'unused' END AS role,
        count(*) FILTER (cell IS NULL OR type = 'DOUBLE' AND cell LIKE '%nan') AS n_missing
    FROM (
        FROM (SELECT COLUMNS(*)::VARCHAR FROM {{name}})
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))))
    JOIN pragma_table_info('{{name}}') info ON info.name = column_name
    GROUP BY column_name, cid, type""",
    ["passengers", "students", "admissions"],
)

VALUE_COUNTS = union(
    """
    SELECT '{name}' AS column_name, {name}::VARCHAR AS value, count(*) AS n_rows,
        row_number() OVER (ORDER BY count(*) DESC, {name}::VARCHAR) AS position
    FROM patients WHERE {name} IS NOT NULL GROUP BY {name}""",
    ["patient_id", "diagnosed_condition", *PATIENTS.categorical, PATIENTS.label],
)

COUNT_DISTINCT = union(
    f"SELECT '{{name}}' AS column_name, count(DISTINCT {VALUE}) AS n_distinct FROM patients",
    PATIENT_FIELDS,
)

_STUDENT_COLUMNS = union(
    f"""SELECT '{{name}}' AS column_name, count(DISTINCT {VALUE}) AS n_distinct,
        any_value(typeof({{name}})) AS type FROM students""",
    STUDENT_FIELDS,
)
INFER_TASK = f"""
    SELECT column_name, n_distinct,
        CASE WHEN type = 'BOOLEAN' OR type = 'VARCHAR' AND n_distinct <= 20 THEN 'classification'
            WHEN n_distinct <= 2 THEN 'classification'
            WHEN type != 'VARCHAR' AND n_distinct > 20 THEN 'regression' ELSE 'error' END AS task
    FROM ({_STUDENT_COLUMNS})"""

_UNSEEN = union(
    """
    SELECT '{name}' AS feature, {name} AS value, count(*) AS n_rows,
        count(*) / (SELECT count(*) FROM admissions) AS share
    FROM arrived ANTI JOIN known USING ({name}) WHERE {name} IS NOT NULL GROUP BY {name}""",
    PATIENTS.categorical,
)
_UPPER_CASED = f"* REPLACE ({upper('treated_with_drugs')} AS treated_with_drugs)"
UNSEEN_CATEGORIES = f"""
    WITH known AS (SELECT {_UPPER_CASED} FROM patients),
    arrived AS (SELECT {_UPPER_CASED} FROM admissions)
    {_UNSEEN}"""

_TEXT_CELLS = "\nUNION ALL ".join(
    f"SELECT month, '{name}', {upper(name) if name in PATIENTS.upper_case else name} "
    "FROM both_tables"
    for name in PATIENTS.categorical
)

FEATURE_DRIFT = f"""
    WITH both_tables AS (
        SELECT *, 'training' AS month FROM patients
        UNION ALL BY NAME SELECT *, strftime(received_at, '%Y-%m') AS month FROM admissions),
    numbers(month, feature, x) AS (
        {union(f"SELECT month, '{{name}}', {NUMBER} FROM both_tables", PATIENTS.numeric)}),
    texts(month, feature, x) AS ({_TEXT_CELLS}),
    cuts AS (
        SELECT feature, [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)] AS cuts FROM (
            SELECT feature, list(x ORDER BY x) AS xs FROM numbers
            WHERE month = 'training' AND x IS NOT NULL GROUP BY feature)),
    cells(month, feature, bucket) AS (
        SELECT month, feature,
            if(x IS NULL, 'missing', coalesce(len([c FOR c IN cuts IF x > c]), 0)::VARCHAR)
        FROM numbers LEFT JOIN cuts USING (feature)
        UNION ALL
        SELECT month, feature, CASE WHEN x IS NULL THEN 'missing'
            WHEN bool_or(month = 'training') OVER (PARTITION BY feature, x) THEN '=' || x
            ELSE 'other' END
        FROM texts),
    shares AS (
        SELECT month, feature, bucket, count(*) AS n,
            count(*) / sum(count(*)) OVER (PARTITION BY month, feature) AS share
        FROM cells GROUP BY month, feature, bucket),
    grid AS (
        SELECT month, feature, bucket, n, greatest(share, 1e-4) AS a, greatest(earlier, 1e-4) AS p
        FROM (SELECT DISTINCT month, feature FROM cells WHERE month != 'training')
        JOIN (SELECT feature, bucket, max(share) FILTER (month = 'training') AS earlier
            FROM shares GROUP BY feature, bucket) USING (feature)
        LEFT JOIN shares USING (month, feature, bucket))
    SELECT month, feature, sum(n)::BIGINT AS n_rows,
        coalesce(sum(n) FILTER (bucket = 'missing'), 0)::BIGINT AS n_missing,
        sum((a - p) * ln(a / p)) AS psi
    FROM grid GROUP BY month, feature"""
