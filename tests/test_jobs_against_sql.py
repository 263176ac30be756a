"""Compare every job expressible in SQL with its reference query, on sample and edge-case data."""

import pytest

from callweave.cli import discover_jobs
from callweave.plans import fields
from callweave.plans.sql import list_statement_names, statement
from tests.compare import assert_matches_sql

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(JOBS.keys() & list_statement_names())
SINGLE_FIELD_JOBS = sorted(
    name for name, job in JOBS.items() if job.__module__ == fields.__name__
)

# Summary sentence selection is subjective, so it is covered by test_summaries instead.
OFFLINE_SUMMARY_JOBS = {"call_overview", "insert_select", "load_calls", "project_calls"}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    ignored_columns = ("call_summary",) if name in OFFLINE_SUMMARY_JOBS else ()
    assert_matches_sql(
        JOBS[name](spark, data_dir), statement(name), data_dir, ignored_columns
    )


@pytest.mark.parametrize("name", SINGLE_FIELD_JOBS)
def test_single_field_job_matches_full_extraction(spark, awkward_dir, name):
    sql = f"SELECT audiofile, {name} FROM ({statement('extract_call_details')})"
    assert_matches_sql(JOBS[name](spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        "adjusted_representative_scores",
        "approx_distinct_identifiers",
        "claim_timeline",
        "discover_call_topics",
        "intent_quality_totals",
        "learn_call_intent",
        "link_call_cases",
        "list_landing_files",
        "load_calls",
        "merge_call_changes",
        "partition_table_function",
        "retry_until_valid",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert JOBS[name](spark, empty_dir).collect() == []
