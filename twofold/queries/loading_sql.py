"""DuckDB SQL equivalents of the CSV loading queries."""

from __future__ import annotations

from collections.abc import Mapping

from twofold.datasets import PASSENGER_FIELDS, PATIENT_FIELDS, STUDENT_FIELDS
from twofold.queries.common_sql import render_each
from twofold.sources.csv import MISSING_TOKENS

_LATIN_1 = "array_to_string([chr(('0x' || b)::INT) FOR b IN regexp_extract_all(hex(content), '..')], '')"
_TEXT_AND_SEPARATOR = {
    "passenger_files": ("content", ","),
    "student_files": ("content", ";"),
    "patient_files": (_LATIN_1, ","),
}


def _parsed_records_sql(table: str) -> str:
    """Build SQL that parses CSV files into one row per record.

    Each row has ``file_id``, the file's ``header`` and ``fields``, with nulls for missing values.
    """
    text_expr, delimiter = _TEXT_AND_SEPARATOR[table]
    lines = rf"""regexp_extract_all(ltrim({text_expr}, chr(65279)), '(?:"[^"]*"|[^"\r\n])+')"""
    tokens = f"""regexp_extract_all(line || '{delimiter}', '((?:"[^"]*"|[^"{delimiter}])*).', 1)"""
    unquoted = f"""[if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN {tokens}]"""
    return f"""
    SELECT file_id, header,
        [if(f IN ('', {render_each("'{name}'", MISSING_TOKENS)}), NULL, f) FOR f IN record] AS fields
    FROM (
        SELECT file_id, lines[1] AS header, unnest(lines[2:]) AS record
        FROM (SELECT file_id, [{unquoted} FOR line IN {lines}] AS lines FROM {table}))"""


def validated_records_sql(table: str, fields: Mapping[str, str]) -> str:
    """Build SQL that casts all CSV records to the schema and flags valid ones with ``is_kept``."""
    casts = [
        f"try_cast(fields[{i}] AS {t}) AS {n}"
        for i, (n, t) in enumerate(fields.items(), 1)
    ]
    casts_valid = render_each(
        "(fields[{place} + 1] IS NULL) = ({name} IS NULL)", fields, " AND "
    )
    return f"""
    SELECT file_id, {", ".join(casts)}, len(fields) <= len(header) AND {casts_valid} AS is_kept
    FROM ({_parsed_records_sql(table)})"""


def _valid_records_sql(table: str, fields: Mapping[str, str]) -> str:
    return f"SELECT * EXCLUDE (is_kept) FROM ({validated_records_sql(table, fields)}) WHERE is_kept"


def _inferred_schema_sql(table: str) -> str:
    return rf"""
    SELECT '{table}' AS source, position::INT AS position,
        coalesce(nullif(arg_min(header[position + 1], file_id), ''), 'Unnamed: ' || position)
            AS column_name,
        CASE WHEN count(v) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(v, ' *[+-]?\d+ *'))
                AND count(try_cast(v AS BIGINT)) = count(v) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
                THEN 'double'
            WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type,
        count(v) AS n_values
    FROM (
        SELECT *, fields[position + 1] AS v
        FROM (SELECT *, unnest(range(len(header))) AS position FROM ({_parsed_records_sql(table)}))
        WHERE len(fields) <= len(header))
    GROUP BY position"""


CSV_SCAN = _valid_records_sql("passenger_files", PASSENGER_FIELDS)
CSV_SCAN_DELIMITER = _valid_records_sql("student_files", STUDENT_FIELDS)
CSV_SCAN_ENCODING = _valid_records_sql("patient_files", PATIENT_FIELDS)
CSV_INFER_SCHEMA = "\nUNION ALL".join(map(_inferred_schema_sql, _TEXT_AND_SEPARATOR))
