"""Compare each built-in job with its reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from tests.builders import (
    JOBS,
    collect_multiset,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)
JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]


@pytest.fixture(scope="module")
def exports(sample_data, awkward_export, empty_export):
    sample_path = str(sample_data / "sf0.001")
    return {"sample": sample_path, "awkward": awkward_export, "empty": empty_export}


@pytest.fixture(scope="module")
def outcomes(request, spark, exports):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""

    def run_job(name, export):
        result_df = JOBS[name](spark, exports[export])
        expected = (
            run_sql(exports[export], get_reference_sql(name))
            if name in JOBS_WITH_SQL
            else None
        )
        rows = collect_multiset(result_df)
        plan = get_physical_plan(result_df)
        return SimpleNamespace(
            columns=result_df.dtypes, rows=rows, plan=plan, expected=expected
        )

    selected_params = [
        i.callspec.params for i in request.session.items if i.module is request.module
    ]
    cases = dict.fromkeys(
        (params["name"], params["export"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(outcomes, name, export):
    result = outcomes[name, export].result()
    expected_columns, expected_rows = result.expected
    assert expected_rows or export != "awkward"
    assert result.columns == expected_columns
    assert result.rows == expected_rows


@pytest.mark.parametrize("export", ["awkward"])
@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cross_joins_or_python_udfs(outcomes, name, export):
    plan = outcomes[name, export].result().plan
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("export", ["empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_handles_empty_tables(outcomes, name, export):
    expected_row_count = 27 if name == "column_lineage_map" else 0
    assert outcomes[name, export].result().rows.total() == expected_row_count
