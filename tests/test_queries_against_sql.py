"""Check that each query with reference SQL returns the same rows as that SQL run in DuckDB."""

import importlib
import pkgutil

import pytest

from tests.support import assert_matches_sql
from twofold import queries


def discover_sql_queries():
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql"):
            functions = vars(importlib.import_module(module.name.removesuffix("_sql")))
            for name, sql in vars(importlib.import_module(module.name)).items():
                if name.isupper() and name.lower() in functions:
                    yield pytest.param(functions[name.lower()], sql, id=name.lower())


@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
def test_query_matches_reference_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)
