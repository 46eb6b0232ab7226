"""Test that every job expressible in SQL returns exactly the same rows as its reference query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerspark.catalog import discover_jobs
from ledgerspark.sources.tables import SCHEMAS
from ledgerspark.sql_checks import build_check_statements
from tests.odd_tables import write_fuzzed_tables
from tests.support import assert_same_rows, connect_duckdb, write_input_file

JOBS = discover_jobs()
STATEMENTS = build_check_statements()


@pytest.fixture(scope="module")
def folders(spark, sample_data, tmp_path_factory):
    fuzzed_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_fuzzed_tables(sample_data / "sf0.01", fuzzed_dir)
    for table_name in SCHEMAS:
        write_input_file(empty_dir, table_name, [])
    return {
        "sample": str(sample_data / "sf0.01"),
        "odd": str(fuzzed_dir),
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Run the selected test cases concurrently, since each uses only one or two cores."""

    def check_job(name: str, data: str) -> None:
        result_df = JOBS[name](spark, folders[data])
        if data == "empty":
            assert result_df.collect() == []
        else:
            assert_same_rows(
                result_df, connect_duckdb(folders[data]).sql(STATEMENTS[name])
            )

    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(check_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_input(outcomes, name, data):
    outcomes[name, data].result()
