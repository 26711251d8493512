"""DuckDB SQL equivalents of the feature engineering queries."""

from __future__ import annotations

from twofold.datasets import PATIENTS, STUDENTS
from twofold.queries.common_sql import NUMBER, render_each, encoding_ctes, union

_MEDIAN_FILLED = f"coalesce({NUMBER}, (SELECT median({NUMBER}) FROM patients))"
_MEAN_FILLED = f"coalesce({NUMBER}, (SELECT avg({NUMBER}) FROM patients))"
_MODE_FILLED = """coalesce({name}, (
    SELECT {name} FROM patients WHERE {name} IS NOT NULL
    GROUP BY {name} ORDER BY count(*) DESC, {name} LIMIT 1))"""
_WIDTH = "(SELECT count(DISTINCT {name})::INT FROM patients)"
_BY_VALUE = "(SELECT list(DISTINCT {name} ORDER BY {name}) FROM patients WHERE {name} IS NOT NULL)"
_BY_FREQUENCY = """(
    SELECT list(v ORDER BY n DESC, v)
    FROM (SELECT {name} AS v, count(*) AS n FROM patients WHERE {name} IS NOT NULL GROUP BY v))"""
_FREQUENCY_CODE = f"list_position({_BY_FREQUENCY}, {{name}}) - 1"


def _select_admissions_sql(expr_template: str, columns: tuple[str, ...]) -> str:
    return f"SELECT record_id, {render_each(expr_template, columns)} FROM admissions"


def _indicators_sql(index_expr: str) -> str:
    return union(
        f"""SELECT record_id, '{{name}}' AS feature, {_WIDTH} AS width, {index_expr} AS hot_position
        FROM admissions""",
        PATIENTS.categorical,
    )


IMPUTE_MEDIAN = _select_admissions_sql(_MEDIAN_FILLED + " AS {name}", PATIENTS.numeric)
IMPUTE_MEAN = _select_admissions_sql(_MEAN_FILLED + " AS {name}_imp", PATIENTS.numeric)
IMPUTE_MODE = _select_admissions_sql(_MODE_FILLED + " AS {name}", PATIENTS.categorical)

STANDARD_SCALE = _select_admissions_sql(
    f"""({_MEDIAN_FILLED} - (SELECT avg({_MEDIAN_FILLED}) FROM patients))
        / (SELECT coalesce(nullif(stddev_pop({_MEDIAN_FILLED}), 0), 1) FROM patients)
        AS {{name}}""",
    PATIENTS.numeric,
)

STRING_INDEX = _select_admissions_sql(
    f"coalesce({_FREQUENCY_CODE}, {_WIDTH}) AS {{name}}_idx", PATIENTS.categorical
)
ONE_HOT = _indicators_sql(f"list_position({_BY_VALUE}, {_MODE_FILLED}) - 1")
ONE_HOT_INDEXED = _indicators_sql(_FREQUENCY_CODE)

_BLOCKS = union(
    f"SELECT '{{name}}' AS feature, {{place}} AS place, {_WIDTH} AS size",
    PATIENTS.categorical,
)
_NUMERIC_CELLS = union(
    f"""SELECT record_id, {{place}} AS position, coalesce({_MEAN_FILLED}, 0) AS value
    FROM admissions""",
    PATIENTS.numeric,
)
ASSEMBLE_FEATURES = f"""
    WITH blocks AS (
        SELECT *, {len(PATIENTS.numeric)} + sum(size) OVER (ORDER BY place) AS stop
        FROM ({_BLOCKS}))
    SELECT *, (SELECT max(stop)::INT FROM blocks) AS width FROM (
        {_NUMERIC_CELLS}
        UNION ALL
        SELECT record_id, (stop - size + hot_position)::INT, 1
        FROM ({ONE_HOT_INDEXED}) JOIN blocks USING (feature) WHERE hot_position IS NOT NULL)"""

PREPROCESS_COLUMNS = f"""
    WITH {encoding_ctes(PATIENTS, "patients", "admissions", "record_id")}
    SELECT id AS record_id, position, value FROM new_cells WHERE is_number OR value = 1"""

FEATURE_NAMES = f"""
    WITH {encoding_ctes(STUDENTS, "students", "students", "student_id")}
    SELECT position, feature, fill_value, center, scale FROM slots"""
