"""DuckDB reference queries for classifiers with a closed-form solution."""

from __future__ import annotations

from twofold.datasets import CARE_SITUATION, PASSENGERS, STUDENTS
from twofold.queries.common_sql import SCORED_ADMISSIONS, densities, encoding_ctes

GAUSSIAN_NB = f"""
    WITH {encoding_ctes(STUDENTS, "students", "students", "student_id")},
    {densities("students", "student_id", "(target IS NOT DISTINCT FROM 'Dropout')::INT")}
    SELECT label, feature, prior, mean, variance FROM densities JOIN slots USING (position)"""

PREDICT = f"""
    WITH {SCORED_ADMISSIONS}
    SELECT record_id, {CARE_SITUATION}, probability, prediction FROM scored_admissions"""

KNN = f"""
    WITH known AS (SELECT DISTINCT ON (passengerid) * FROM passengers WHERE survived IN (0, 1)),
    asked AS (SELECT DISTINCT ON (passengerid) * FROM passengers WHERE survived IS NULL),
    {encoding_ctes(PASSENGERS, "known", "asked", "passengerid")},
    nearest AS (
        SELECT a.id, b.id AS neighbour_id, row_number() OVER (
            PARTITION BY a.id ORDER BY round(sum(pow(a.value - b.value, 2)), 9), b.id) AS place
        FROM new_cells a JOIN seen_cells b USING (position)
        GROUP BY a.id, b.id QUALIFY place <= 5)
    SELECT id AS passengerid, arg_min(neighbour_id, place) AS nearest_id,
        avg(survived) AS probability, (probability > 0.5)::INT AS prediction
    FROM nearest JOIN known ON neighbour_id = known.passengerid GROUP BY id"""
