"""SQL fragments shared by the DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from twofold.datasets import CARE_SITUATION, PATIENTS
from twofold.operators.roles import ColumnRoles


def render_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template for each ``{name}`` and its index ``{place}``, and join the results."""
    return separator.join(
        template.format(name=name, place=i) for i, name in enumerate(names)
    )


def union(template: str, names: Iterable[str]) -> str:
    """Render one query per name and combine them with ``UNION ALL``."""
    return render_each(template, names, "\nUNION ALL ")


def upper(expr: str) -> str:
    """Uppercase with full Unicode case mapping; DuckDB alone would keep ß as one letter."""
    return f"upper(replace({expr}, 'ß', 'SS'))"


NUMBER = "if(isnan({name}::DOUBLE), NULL, {name}::DOUBLE)"
VALUE = "if(typeof({name}) = 'DOUBLE' AND {name}::VARCHAR LIKE '%nan', NULL, {name})"


def encoding_ctes(
    roles: ColumnRoles, train_table: str, scoring_table: str, scoring_key: str
) -> str:
    """Build the standard encoding CTEs: ``slots``, ``seen_cells`` and ``new_cells``."""

    def unpivot_numeric(table: str, key: str) -> str:
        select_clause = (
            f"SELECT {key} AS id, {{place}} AS place, '{{name}}' AS name, {NUMBER} AS x"
        )
        return union(f"{select_clause} FROM {table}", roles.numeric)

    def unpivot_categorical(table: str, key: str) -> str:
        return "\nUNION ALL ".join(
            f"SELECT {key} AS id, {i} AS place, '{name}' AS name, "
            f"{upper(name) if name in roles.upper_case else name} AS x FROM {table}"
            for i, name in enumerate(roles.categorical, len(roles.numeric))
        )

    def encode_features(table: str, key: str) -> str:
        return f"""
        SELECT id, position, true AS is_number, (coalesce(x, fill_value) - center) / scale AS value
        FROM ({unpivot_numeric(table, key)}) JOIN slots USING (place)
        UNION ALL
        SELECT id, position, false, coalesce((x = category)::DOUBLE, fill_value)
        FROM ({unpivot_categorical(table, key)}) JOIN slots USING (place)"""

    return f"""
    filled AS (
        SELECT place, name, median(x) OVER (PARTITION BY place) AS fill, coalesce(x, fill) AS y
        FROM ({unpivot_numeric(train_table, roles.key[0])})),
    slots AS (
        SELECT (row_number() OVER (ORDER BY place, category) - 1)::INT AS position, * FROM (
            SELECT place, NULL::VARCHAR AS category, 'num__' || name AS feature, fill AS fill_value,
                avg(y) AS center, if(min(y) = max(y), 1, stddev_pop(y)) AS scale
            FROM filled WHERE fill IS NOT NULL GROUP BY place, name, fill
            UNION ALL
            SELECT place, x, 'cat__' || name || '_' || x,
                (row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, x) = 1)::DOUBLE, 0, 1
            FROM ({unpivot_categorical(train_table, roles.key[0])}) WHERE x IS NOT NULL GROUP BY place, name, x)),
    seen_cells AS ({encode_features(train_table, roles.key[0])}),
    new_cells AS ({encode_features(scoring_table, scoring_key)})"""


def densities(train_table: str, key: str, label: str) -> str:
    """Build the ``densities`` CTE, which fits Gaussian naive Bayes on ``seen_cells``."""
    return f"""
    densities AS (
        SELECT {label} AS label, position, count(*) / (SELECT count(*) FROM {train_table}) AS prior,
            avg(value) AS mean,
            var_pop(value) + 1e-9 * (
                SELECT max(v) FROM (SELECT var_pop(value) AS v FROM seen_cells GROUP BY position)
            ) AS variance
        FROM seen_cells JOIN {train_table} ON id = {key} GROUP BY 1, 2)"""


SCORED_ADMISSIONS = f"""
    known AS (SELECT * FROM patients WHERE survived_1_year IN (0, 1)),
    {encoding_ctes(PATIENTS, "known", "admissions", "record_id")},
    {densities("known", CARE_SITUATION, PATIENTS.label)},
    odds AS (
        SELECT id AS record_id, ln(any_value(yes.prior / other.prior)) + sum(
            ln(other.variance / yes.variance) + (pow(value - other.mean, 2) / other.variance
                - pow(value - yes.mean, 2) / yes.variance)) / 2 AS score
        FROM new_cells
        JOIN densities yes ON yes.position = new_cells.position AND yes.label = 1
        JOIN densities other ON other.position = new_cells.position AND other.label = 0
        GROUP BY id),
    scored_admissions AS (
        SELECT *, 1 / (1 + exp(least(-score, 700))) AS probability, (score > 0)::INT AS prediction
        FROM admissions JOIN odds USING (record_id))"""

IS_CURRENT_ADMISSION = f"""row_number() OVER (
    PARTITION BY {CARE_SITUATION} ORDER BY recorded_at DESC NULLS LAST, record_id DESC) = 1"""

OUTCOMES = f"""
    outcomes AS (
        SELECT {CARE_SITUATION}, survived_1_year FROM followups WHERE survived_1_year IN (0, 1)
        QUALIFY row_number() OVER (
            PARTITION BY {CARE_SITUATION} ORDER BY reported_at DESC NULLS LAST, survived_1_year
        ) = 1)"""
