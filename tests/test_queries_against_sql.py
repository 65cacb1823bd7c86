"""Check every query that has a SQL definition against the result from DuckDB."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import huddle.queries
from tests.compare import assert_matches_sql


def _collect_query_params() -> list:
    module_infos = pkgutil.iter_modules(huddle.queries.__path__, "huddle.queries.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return [
        pytest.param(query, getattr(module, f"{name.upper()}_SQL"), id=name)
        for module in modules
        for name, query in vars(module).items()
        if getattr(query, "__module__", None) == module.__name__
        and hasattr(module, f"{name.upper()}_SQL")
    ]


@pytest.mark.parametrize(("query", "statement"), _collect_query_params())
def test_query_matches_reference_sql(spark, odd_dir, query, statement):
    assert_matches_sql(query(spark, odd_dir), statement, odd_dir)
