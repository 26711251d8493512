"""DuckDB SQL for the stored folds. Only sizes are computed, because row assignment is random."""

from __future__ import annotations

WRITE_TRAINING_SETS = """
    WITH known AS (
        SELECT survived_1_year AS label, row_number() OVER (PARTITION BY survived_1_year) AS place
        FROM patients WHERE survived_1_year IN (0, 1)),
    sizes AS (
        SELECT (count(*) + 4) // 5 AS n_test,
            (2 * sum(label) * n_test + count(*) - 1) // (2 * count(*)) AS n_positive
        FROM known),
    marked AS (
        SELECT label, place <= (SELECT if(label = 1, n_positive, n_test - n_positive) FROM sizes)
            AS is_test
        FROM known),
    dealt AS (
        SELECT *, row_number() OVER (PARTITION BY is_test ORDER BY label) - 1 AS turn FROM marked)
    SELECT if(is_test, -1, turn % 5)::INT AS fold, label, count(*) AS n_rows, count(*) AS n_ids
    FROM dealt GROUP BY ALL"""
