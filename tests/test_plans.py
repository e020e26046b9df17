"""Check that plans match their reference SQL, where it exists, and all handle empty input."""

from functools import partial

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import TINY_ROW_LIMITS
from tests.rows import write_tables
from tests.side_by_side import run_selected
from tripwake.plans.catalog import PLANS
from tripwake.plans.sql import statement, statement_names
from tripwake.schemas import TABLE_SCHEMAS


def run_plan(spark, data_dir: str, limits: dict, name: str):
    session = spark.newSession()
    for limit, value in limits.items():
        session.conf.set(limit.key, value)
    return PLANS[name](session, data_dir).toArrow()


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    yield from run_selected(request, partial(run_plan, spark, sample_dir, {}))


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    yield from run_selected(request, partial(run_plan, spark, odd_dir, TINY_ROW_LIMITS))


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )
    yield from run_selected(request, partial(run_plan, spark, data_dir, {}))


@pytest.mark.parametrize("name", statement_names())
def test_matches_sql_on_sample_tables(sample_results, sample_dir, name):
    assert_matches_sql(sample_results[name].result(), statement(name), sample_dir)


@pytest.mark.parametrize("name", statement_names())
def test_matches_sql_on_edge_cases_with_skewed_keys_split(odd_results, odd_dir, name):
    result = odd_results[name].result()
    assert result.num_rows > 0
    assert_matches_sql(result, statement(name), odd_dir)


@pytest.mark.parametrize("name", PLANS)
def test_returns_no_rows_on_empty_tables(empty_results, name):
    assert empty_results[name].result().num_rows == 0
