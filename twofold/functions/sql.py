"""Helpers for safely rendering identifiers and literals as Spark SQL."""

from __future__ import annotations

import math
import numbers
import re
from collections.abc import Iterable
from typing import Any

_PLAIN_TEXT = re.compile(r"[\w .,:;#/<>=-]*", re.ASCII)


def quote(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote(name) for name in names]


def literal(value: Any) -> str:
    """Render None, a boolean, a number, a string or a sequence of these as an exact SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, bool | numbers.Integral):
        return str(value)
    if isinstance(value, numbers.Real):
        return f"{float(value)!r}D" if math.isfinite(value) else f"DOUBLE('{value}')"
    if isinstance(value, str):
        # Hex literals are unaffected by the session's escaping and variable substitution settings.
        is_plain = _PLAIN_TEXT.fullmatch(value)
        return (
            f"'{value}'" if is_plain else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    return f"array({', '.join(map(literal, value))})"


def typed_array(expressions: Iterable[str], element_type: str) -> str:
    """Build an array expression that keeps its element type even when empty."""
    return f"CAST(array({', '.join(expressions)}) AS ARRAY<{element_type}>)"


def row_hash(seed: int, names: Iterable[str]) -> str:
    """Build a seeded 64-bit hash of the columns that distinguishes null positions."""
    hash_inputs = [f"isnull({column}), {column}" for column in quote_identifiers(names)]
    return f"xxhash64({literal(seed)}, {', '.join(hash_inputs)})"
