import duckdb
import pytest

from callweave.llm import jobs, statements


@pytest.mark.parametrize(
    "job, sql",
    [
        pytest.param(
            jobs.find_benchmark_leaks,
            statements.BENCHMARK_CONTAMINATION_SQL,
            id="leaks",
        ),
        pytest.param(
            jobs.join_similar_documents,
            statements.SIMILARITY_COMPONENTS_SQL,
            id="similar",
        ),
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        result_df = job(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert sorted(result_df.collect()) == sorted(expected.fetchall())
