"""Check that every query with a reference SQL statement returns the same result as that SQL."""

import importlib
from pathlib import Path

import pytest

from mindgauge import plans
from mindgauge.plans.cohorts.queries import extract_sessions
from mindgauge.plans.screening.queries import chance_check
from mindgauge.plans.statements import load_statement
from tests.compare import assert_matches_sql


def discover_sql_queries():
    for path in sorted(Path(plans.__file__).parent.glob("*/*.sql")):
        module = importlib.import_module(f"{plans.__name__}.{path.parent.name}.queries")
        if hasattr(module, path.stem):
            yield pytest.param(getattr(module, path.stem), id=path.stem)


@pytest.mark.parametrize("query", list(discover_sql_queries()))
def test_query_matches_sql(spark, dirty_dir, query):
    assert_matches_sql(
        query(spark, dirty_dir), load_statement(query.__name__), dirty_dir
    )


@pytest.mark.parametrize("query", [extract_sessions, chance_check])
def test_query_matches_sql_with_broadcasts_disabled(
    spark, dirty_dir, no_broadcasts, query
):
    assert_matches_sql(
        query(spark, dirty_dir), load_statement(query.__name__), dirty_dir
    )
