"""Check each query against its reference SQL, if any, on typical, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import forgemart
from forgemart.catalog import named_queries
from forgemart.runtime import clone_session
from tests.comparing import assert_matches_statement
from tests.odd_data import make_edge_case_tables
from tests.samples import write_inputs
from tests.sessions import LARGE_DATA_SETTINGS

QUERIES = named_queries()
SQL_STATEMENT_NAMES = {
    path.stem for path in Path(forgemart.__file__).parent.glob("*/sql/*.sql")
}


@pytest.fixture(scope="module", params=["usual", "odd", "empty"])
def outcomes(request, spark, data_root, tmp_path_factory):
    """Run the selected queries in a thread pool; yield the input directory and futures by name."""
    conf = LARGE_DATA_SETTINGS if request.param == "odd" else {}
    if request.param == "usual":
        input_dir = f"{data_root}/sf0.01"
    else:
        tables = make_edge_case_tables(seed=1) if request.param == "odd" else {}
        input_dir = write_inputs(tmp_path_factory.mktemp(request.param), tables)

    def run_query(name):
        return QUERIES[name](clone_session(spark, conf), input_dir).toArrow()

    tests = request.session.items
    selected_params = [
        test.callspec.params for test in tests if test.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        query_names = [
            params["name"]
            for params in selected_params
            if params["outcomes"] == request.param
        ]
        yield input_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(outcomes, name):
    input_dir, futures = outcomes
    result = futures[name].result()
    if name in SQL_STATEMENT_NAMES:
        assert_matches_statement(result, name, input_dir)
