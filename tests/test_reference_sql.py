"""Library jobs against their reference SQL, run by DuckDB over the same tables."""

import os
from pathlib import Path

import pytest

from airlake import jobs
from tests.compare import differences, duckdb_over

SQL_DIR = Path(jobs.__file__).parent / "plans" / "sql"
ORDERED = {"weather_march", "budget_report", "budget_report_all_months", "alert_history_recent"}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    return folder, duckdb_over(folder)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, tables, name):
    folder, con = tables
    got = getattr(jobs, name)(spark, folder).collect()
    expected = con.execute((SQL_DIR / f"{name}.sql").read_text()).fetchall()
    assert differences(got, expected, ordered=name in ORDERED) == ""
