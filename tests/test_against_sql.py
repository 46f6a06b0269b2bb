"""Check every exact (non-approximate) query against its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import rosterloom
from rosterloom.cli import get_builtin_queries
from rosterloom.statements import load_statement
from tests.support.compare import assert_matches_sql
from tests.support.fixtures import FOLDER_SETTINGS, session_settings

QUERIES = get_builtin_queries()
STATEMENT_NAMES = {
    path.stem for path in Path(rosterloom.__file__).parent.glob("*/sql/*.sql")
}


@pytest.fixture(scope="module", params=FOLDER_SETTINGS)
def comparisons(request, spark):
    """Run the selected comparisons on one folder concurrently, as each alone leaves cores idle."""
    folder = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]

    def compare(name):
        assert_matches_sql(QUERIES[name](spark, folder), folder, load_statement(name))

    with session_settings(spark, FOLDER_SETTINGS[request.param]), ThreadPoolExecutor(
        4
    ) as pool:
        query_names = dict.fromkeys(
            item.callspec.params["name"] for item in selected_tests
        )
        yield {name: pool.submit(compare, name) for name in query_names}


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENT_NAMES])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
