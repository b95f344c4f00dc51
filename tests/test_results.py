"""Check that every job with an exact expected result matches its reference SQL query."""

from datetime import timedelta

import pytest

from isotherm.jobs import all_jobs
from isotherm.statements import get_result_sql
from tests.comparing import assert_matches_sql, assert_same_table, run_duckdb_sql
from tests.plans import UNSCALABLE_PLAN_PATTERN, plan_of, watched_session

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_result_sql(job)]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
def test_job_matches_reference_sql(spark, sources, dataset, name):
    source = sources[dataset]
    with watched_session(spark) as (session, written_dfs):
        result_df = JOBS[name](session, source)
    assert_matches_sql(result_df, JOBS[name], source)

    dfs_to_check = [*written_dfs, result_df] if dataset == "awkward" else [result_df]
    assert not [
        plan
        for plan in map(plan_of, dfs_to_check)
        if UNSCALABLE_PLAN_PATTERN.search(plan)
    ]


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_estimate_and_model_jobs_return_no_rows_for_empty_input(spark, sources, name):
    assert JOBS[name](spark, sources["empty"]).collect() == []


@pytest.mark.parametrize(
    ("name", "parameters", "default_sql", "changed_sql"),
    [
        ("reading_gaps", {"longer_than": timedelta(hours=1)}, "> 86400", "> 3600"),
        (
            "station_trailing_avg_temp",
            {"span": timedelta(seconds=10)},
            "7199999999",
            "9999999",
        ),
        (
            "hourly_temp_series_by_location",
            {"longest_gap": timedelta(hours=2)},
            "<= 24",
            "<= 2",
        ),
        ("stream_red_alert_bursts", {"gap": timedelta(0)}, "600e6", "0"),
        ("stuck_sensors", {"fewest_times": 2}, ">= 5", ">= 2"),
        (
            "clipped_avg_temp_by_station",
            {"deviations": 2.0},
            "3 * stddev",
            "2 * stddev",
        ),
        ("backfill_late_pairs", {"patience": timedelta(days=9)}, ">= 21", ">= 777600"),
    ],
)
def test_job_matches_reference_sql_with_custom_parameters(
    spark, sources, name, parameters, default_sql, changed_sql
):
    source = sources["medium"]
    sql = get_result_sql(JOBS[name])
    assert default_sql in sql
    expected = run_duckdb_sql(source, sql.replace(default_sql, changed_sql))
    assert_same_table(JOBS[name](spark, source, **parameters).toArrow(), expected)


@pytest.mark.parametrize(
    ("name", "parameters"),
    [
        ("reading_gaps", {"longer_than": timedelta(0)}),
        ("stream_alert_reading_pairs", {"lanes": 0}),
    ],
)
def test_rejects_zero_valued_parameters_that_would_drop_rows(
    spark, sources, name, parameters
):
    with pytest.raises(ValueError, match="must be positive"):
        JOBS[name](spark, sources["empty"], **parameters)
