"""Reference DuckDB SQL for the corpus query columns that have an exact definition."""

from __future__ import annotations

import string

_TEXT = "coalesce(text, '')"
_LOWER = f"translate({_TEXT}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_PLAIN_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _word_windows_sql(table: str, key: str, width: str | int) -> str:
    """Build SQL that selects each ``width``-word ``phrase`` in ``w`` and its 0-based ``start``."""
    starts = f"range(len(w) - {width} + 1)"
    return f"""
    SELECT {key}, {width} AS width, unnest({starts}) AS start,
        unnest([array_to_string(w[i + 1 : i + {width}], ' ') FOR i IN {starts}]) AS phrase
    FROM {table}"""


BENCHMARK_CONTAMINATION = f"""
    WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
    items AS (SELECT coalesce(item_id::VARCHAR, '') AS item, {_PLAIN_WORDS} AS w FROM benchmark),
    patterns AS ({_word_windows_sql("items", "item", "least(len(w), 13)")} WHERE len(w) > 0),
    hits AS (
        SELECT doc_id, item, unnest(range(start, start + width)) AS place
        FROM ({_word_windows_sql("docs, (SELECT DISTINCT width AS size FROM patterns)", "doc_id", "size")})
        JOIN (SELECT item, phrase FROM patterns) USING (phrase))
    SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(w) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""

WORD_LIKELIHOODS = f"""
    WITH RECURSIVE checksums(doc_id, step, state) AS (
        SELECT doc_id, 0, 4294967295 FROM documents
        UNION ALL
        SELECT doc_id, step + 1, xor(state >> 1, 3988292384 * (
            xor(state, ascii((doc_id::VARCHAR)[step // 8 + 1]) >> (step % 8)) & 1))
        FROM checksums WHERE step < 8 * length(doc_id::VARCHAR)),
    tokens AS (
        SELECT doc_id, xor(state, 4294967295) % 7 = 2 AS held_out,
            unnest(list_append({_WORDS.format(_LOWER)}, ' ')) AS token
        FROM documents JOIN checksums USING (doc_id) WHERE step = 8 * length(doc_id::VARCHAR)),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
        sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY doc_id, held_out, n"""

LICENSE_PHRASES = f"""
    WITH docs AS (SELECT doc_id, {_PLAIN_WORDS} AS w FROM documents),
    named(phrase, label) AS (
        VALUES ('mit license', 'mit'), ('apache license', 'apache'),
            ('general public license', 'gpl')),
    places AS (
        FROM ({_word_windows_sql("docs", "doc_id", 2)} UNION ALL {_word_windows_sql("docs", "doc_id", 3)})
        JOIN named USING (phrase))
    SELECT doc_id, n_words, count(start) AS n_base, min(start) AS first_word,
        max(start) AS last_word,
        coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM (SELECT doc_id, len(w) AS n_words FROM docs) LEFT JOIN places USING (doc_id)
    GROUP BY doc_id, n_words"""

TEXT_MEASURES = f"""
    WITH docs AS (
        SELECT doc_id, text, {_WORDS.format(_TEXT)} AS w,
            [l FOR l IN string_split({_TEXT}, chr(10)) IF len({_WORDS.format("l")}) > 0] AS lines
        FROM documents),
    repeated AS (
        FROM ({_word_windows_sql("docs", "doc_id", 8)})
        QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
    covered AS (
        SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) AS steps(step)
        GROUP BY doc_id)
    SELECT doc_id, len(w) AS n_words, coalesce(length(array_to_string(w, '')), 0) AS word_chars,
        len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
        n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM docs LEFT JOIN covered USING (doc_id)"""
