"""Compare reports that have no exact SQL equivalent against brute-force implementations."""

import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from callweave.operators.cases import link_cases
from callweave.operators.effects import fit_row_effects
from callweave.operators.reports import DailyReport, build_scorecard, detect_surges
from callweave.operators.vocabulary import IdentifierSketches
from callweave.plans import reports
from callweave.plans.sql import statement
from callweave.sources.inputs import read_input
from tests.compare import assert_same_rows, collect_rows, run_sql, read_table_rows
from tests.fakes import call, make_df

IDENTIFIER = re.compile(r"\b(?:CLM|POL)[0-9]+\b", re.ASCII)


def brute_force_cases(texts):
    neighbours = defaultdict(set)
    for text in texts:
        identifiers = set(IDENTIFIER.findall(text or ""))
        for identifier in identifiers:
            neighbours[identifier] |= identifiers
    rows = []
    while neighbours:
        case, frontier = set(), {next(iter(neighbours))}
        while frontier:
            case |= frontier
            frontier = set().union(*map(neighbours.pop, frontier)) - case
        claims = sum(identifier.startswith("CLM") for identifier in case)
        fields = {
            "case_id": min(case),
            "case_claims": claims,
            "case_policies": len(case) - claims,
        }
        rows += [{"identifier": identifier, **fields} for identifier in case]
    return rows


def test_linked_cases_match_breadth_first_search(spark, data_dir):
    texts = [row["conversation"] for row in read_table_rows(data_dir, "raw_calls")]
    assert_same_rows(
        collect_rows(reports.link_call_cases(spark, data_dir)), brute_force_cases(texts)
    )


def test_long_chains_and_hubs_are_linked_across_chunks(spark):
    texts = [f"POL{n} POL{n + 1}" for n in range(1500) if n != 1000]
    texts += [f"CLM{n} POL700" for n in range(1000)] + [
        "CLM5000",
        "CLM5001 CLM5001",
        None,
    ]
    calls = make_df(spark, "conversation STRING", [(text,) for text in texts])
    assert_same_rows(
        collect_rows(link_cases(calls, links_per_chunk=100)), brute_force_cases(texts)
    )


def solve_adjusted_scores_dense(ratings):
    levels = sorted({(axis, rating[axis]) for rating in ratings for axis in (0, 1)})
    design = np.array(
        [[rating[axis] == name for axis, name in levels] for rating in ratings], float
    )
    labels = np.array([rating[2] for rating in ratings], float)
    normal_matrix = design.T @ design + 5 * np.eye(len(levels))
    effects = np.linalg.solve(normal_matrix, design.T @ (labels - labels.mean()))
    return {
        name: labels.mean() + effect
        for (axis, name), effect in zip(levels, effects)
        if axis == 0
    }


def test_adjusted_scores_match_dense_solver(spark, data_dir):
    sql = f"""
        SELECT representative, reviewer_id, promoter_label
        FROM call_reviews JOIN ({statement("current_call_fields")}) USING (audiofile)
        WHERE representative IS NOT NULL AND reviewer_id IS NOT NULL
            AND promoter_label BETWEEN 10 AND 100
    """
    ratings = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    expected = [
        {
            "representative": name,
            "reviews": len(labels),
            "raw_score": np.mean(labels),
            "adjusted_score": score,
        }
        for name, score in solve_adjusted_scores_dense(ratings).items()
        if (
            labels := [
                label for representative, _, label in ratings if representative == name
            ]
        )
    ]
    assert_same_rows(
        collect_rows(reports.adjusted_representative_scores(spark, data_dir)), expected
    )


def test_effects_for_unbalanced_design_match_dense_solver(spark):
    rng = random.Random(1)
    ratings = [
        (name, rater, rng.randint(10, 100)) for name in "abc" for rater in range(2)
    ]
    cells = make_df(
        spark,
        "row STRING, column INT, total BIGINT, count BIGINT",
        [(*r, 1) for r in ratings[1:]],
    )
    fitted = fit_row_effects(cells, 5.0).select("row", "adjusted_mean")
    assert dict(fitted.collect()) == pytest.approx(
        solve_adjusted_scores_dense(ratings[1:]), rel=1e-10
    )


def test_effects_for_many_cells_with_hot_column_key(spark):
    # One rater scores each row once (30 or 70); shrinkage reduces the deviation of 20 to 20 / 6.
    columns = "id AS row", "0 AS column", "1 AS count", "30 + id % 2 * 40 AS total"
    cells = spark.range(250_000).selectExpr(*columns)
    fitted = (
        fit_row_effects(cells, 5.0)
        .selectExpr("total", "round(adjusted_mean * 6, 6)")
        .distinct()
    )
    assert sorted(fitted.collect()) == [(30, 280), (70, 320)]


def test_batch_and_incremental_sketches_estimate_distinct_identifiers(
    spark, data_dir, tmp_path
):
    mentions = defaultdict(list)
    for row in read_table_rows(data_dir, "raw_calls"):
        for identifier in IDENTIFIER.findall(
            row["datetime"] and row["conversation"] or ""
        ):
            kind = "claim" if identifier.startswith("CLM") else "policy"
            for month in (f"{row['datetime']:%Y-%m}", "ALL"):
                mentions[kind, month].append(identifier)
    calls = read_input(spark, data_dir, "raw_calls")
    incremental = IdentifierSketches(spark, str(tmp_path))
    for parity in (0, 1):
        incremental.add(calls.filter(f"hour(landed_at) % 2 = {parity}"))
    for result in (
        reports.approx_distinct_identifiers(spark, data_dir),
        incremental.by_month(),
    ):
        rows = {(row.identifier_kind, row.call_month): row for row in result.collect()}
        assert rows.keys() == mentions.keys()
        for key, ids in mentions.items():
            assert rows[key].mentions == len(ids)
            assert rows[key].distinct_estimate == pytest.approx(
                len(set(ids)), rel=0.05, abs=2
            )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    durations = defaultdict(list)
    sql = f"SELECT call_intent, duration FROM ({statement('raw_call_fields')})"
    for row in run_sql(sql, data_dir).to_pylist():
        if row["call_intent"] and 0 < (row["duration"] or 0) < math.inf:
            for group in (row["call_intent"], "ALL"):
                durations[group].append(row["duration"])
    rows = reports.approx_duration_quantiles(spark, data_dir).collect()
    assert {row.call_intent: row.calls for row in rows} == {
        k: len(v) for k, v in durations.items()
    }
    for row in rows:
        ranked = list(enumerate(sorted(durations[row.call_intent]), start=1))
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            tolerance = 0.002 * row.calls + 1
            assert estimate in [
                value
                for rank, value in ranked
                if abs(rank - quantile * row.calls) <= tolerance
            ]


def test_incremental_refresh_matches_full_refresh(
    spark, awkward_dir, tmp_path, lexicon
):
    calls = read_input(spark, awkward_dir, "raw_calls")
    full, incremental = (
        DailyReport(spark, str(tmp_path / name), lexicon) for name in "ab"
    )
    full.refresh(calls, 1)
    late_calls = calls.filter("month(landed_at) = 6")
    incremental.refresh(calls.filter("month(landed_at) <> 6"), 1)
    for _ in range(2):
        incremental.refresh(late_calls, 2)
    assert_same_rows(
        *(
            collect_rows(report.read().drop("refreshed"))
            for report in (incremental, full)
        )
    )
    refreshed = incremental.read().filter("refreshed").select("datetime")
    assert set(refreshed.collect()) == set(late_calls.select("datetime").collect())


def test_surge_requires_more_than_three_times_baseline(spark):
    calls = [call("x", "status", day) for day in range(1, 29)] * 4
    calls += [
        call("x", text, 29) for text in ["status"] * 12 + ["renew"] * 10 + [""] * 9
    ]
    last_day = (
        detect_surges(make_df(spark, "raw_calls", calls))
        .filter("baseline IS NOT NULL")
        .collect()
    )
    assert {row.call_intent: (row.baseline, row.surge) for row in last_day} == {
        "Claim Status": (4.0, False),
        "Policy Renewal": (0.0, True),
        "General Inquiry": (0.0, False),
    }


def test_ties_share_rank_and_low_volume_representatives_are_unranked(spark, lexicon):
    texts = {
        "This is Al. Sorry.": 5,
        "This is Bo. Sorry.": 6,
        "This is Cy.": 5,
        "This is Di. Sorry.": 4,
    }
    calls = [
        call(f"{text}{n}", text) for text, count in texts.items() for n in range(count)
    ]
    ranks = build_scorecard(make_df(spark, "raw_calls", calls), lexicon).select(
        "representative", "promoter_rank"
    )
    assert dict(ranks.collect()) == {"Al": 1, "Bo": 1, "Cy": 3, "Di": None}
