"""Call-centre reports aggregated by day, intent and representative."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_format,
    datediff,
    expr,
    isnotnull,
    lower,
    percentile_approx,
    unix_date,
    when,
    zeroifnull,
)

from callweave.functions.identifiers import NOT_FOUND
from callweave.functions.values import valid_duration_or_null
from callweave.operators.projection import with_pushdown_barrier
from callweave.operators.rules import intent, with_call_fields
from callweave.operators.sentiment import Lexicon
from callweave.operators.skew import lookup_join, number_rows
from callweave.sources.table import KeyedTable
from callweave.workspace import checkpoint

ALL = "ALL"
_DELIVERY = "delivery"


class DailyReport:
    """Incrementally maintained daily volume, handling time, sentiment and resolution metrics.

    The table stores sums and counts rather than means, so late-arriving calls are merged into
    their day without rereading earlier calls. Only the days present in a batch are written.
    """

    def __init__(self, spark: SparkSession, path: str, lexicon: Lexicon):
        self._lexicon = lexicon
        self._days = KeyedTable(
            spark,
            path,
            "datetime DATE, calls BIGINT, transcribed BIGINT, timed_calls BIGINT,"
            " duration_sum DOUBLE, sentiment_sum DOUBLE, negative_calls BIGINT,"
            " resolved_calls BIGINT",
            keys=["datetime"],
        )

    def refresh(self, new_calls: DataFrame, batch_id: int) -> None:
        """Add ``new_calls`` to the daily totals. Idempotent per batch; batch IDs must increase."""
        duration = valid_duration_or_null(col("duration"))
        calls = with_call_fields(self._lexicon.score(new_calls), "resolved")
        daily_totals = calls.groupBy("datetime").agg(
            count("*").alias("calls"),
            count("conversation").alias("transcribed"),
            count(duration).alias("timed_calls"),
            F.sum(duration).alias("duration_sum"),
            F.sum("call_sentiment").alias("sentiment_sum"),
            count_if(col("call_sentiment") < 0).alias("negative_calls"),
            count_if("resolved").alias("resolved_calls"),
        )
        self._days.add(daily_totals, {_DELIVERY: batch_id})

    def read(self) -> DataFrame:
        """Return one row per day. ``refreshed`` flags the days updated by the latest batch."""
        return self._days.read().selectExpr(
            "datetime",
            "calls",
            "transcribed",
            "try_divide(duration_sum, timed_calls) AS mean_duration",
            "round(try_divide(sentiment_sum, transcribed), 9) AS mean_sentiment",
            "negative_calls",
            "try_divide(resolved_calls, transcribed) AS resolved_share",
            f"revision = {self._days.history.version().number} AS refreshed",
        )


def build_scorecard(
    calls: DataFrame, lexicon: Lexicon, min_calls_to_rank: int = 5
) -> DataFrame:
    """Compute volume and mean scores per representative, ranked by promoter score.

    Ties share a rank.
    """
    fields = (
        "representative",
        "first_call_resolution",
        "promoter_score",
        "call_quality",
    )
    scored = with_call_fields(lexicon.score(calls), *fields)
    scorecards = checkpoint(
        with_pushdown_barrier(scored.select(*fields, "duration", "call_sentiment"))
        .filter("representative IS NOT NULL")
        .groupBy("representative")
        .agg(
            count("*").alias("calls"),
            avg(valid_duration_or_null(col("duration"))).alias("mean_duration"),
            F.round(avg("call_sentiment"), 9).alias("mean_sentiment"),
            avg("first_call_resolution").alias("mean_resolution"),
            avg("promoter_score").alias("mean_promoter"),
            expr("avg(int(call_quality = 'Good'))").alias("good_share"),
        )
        .selectExpr(
            "*", f"IF(calls >= {min_calls_to_rank}, -mean_promoter, NULL) AS standing"
        )
    )
    ranks = (
        number_rows(
            scorecards.filter("standing IS NOT NULL"),
            [],
            ["standing", "representative"],
        )
        .groupBy("standing")
        .agg(F.min("row_no").cast("int").alias("promoter_rank"))
    )
    return lookup_join(scorecards, ranks, ["standing"]).drop("standing")


def compute_dashboard_totals(calls: DataFrame, details: DataFrame) -> DataFrame:
    """Cube call counts and mean scores by month, intent and quality, with ``ALL`` for subtotals."""
    dimensions = {
        "call_month": date_format("datetime", "yyyy-MM"),
        "call_intent": lower("call_intent"),
        "call_quality": col("call_quality"),
    }
    return (
        details.join(calls.select("audiofile", "datetime"), "audiofile")
        .withColumns(dimensions)
        .fillna("unknown", list(dimensions))
        .cube(*dimensions)
        .agg(
            count("*").alias("calls"),
            avg("first_call_resolution").alias("mean_resolution"),
            avg("promoter_score").alias("mean_promoter"),
            count_if(col("claim_number") != NOT_FOUND).alias("with_claim"),
        )
        .fillna(ALL, list(dimensions))
    )


def detect_surges(
    calls: DataFrame,
    baseline_days: int = 28,
    min_calls: int = 10,
    surge_factor: int = 3,
) -> DataFrame:
    """Count calls per day and intent, flagging spikes relative to the trailing daily mean."""
    daily_counts = checkpoint(
        calls.filter("datetime IS NOT NULL AND conversation IS NOT NULL")
        .groupBy("datetime", intent(col("conversation")).alias("call_intent"))
        .agg(count("*").alias("calls"))
    )
    baseline_window = (
        Window.partitionBy("call_intent")
        .orderBy(unix_date("datetime"))
        .rangeBetween(-baseline_days, -1)
    )
    history_days = datediff("datetime", daily_counts.select(F.min("datetime")).scalar())
    rolling_sum = when(
        history_days >= baseline_days, zeroifnull(F.sum("calls").over(baseline_window))
    )
    is_surge = (
        f"calls >= {min_calls} AND calls * {baseline_days} > recent * {surge_factor}"
    )
    return daily_counts.withColumn("recent", rolling_sum).selectExpr(
        *daily_counts.columns,
        f"recent / {baseline_days} AS baseline",
        f"({is_surge}) IS TRUE AS surge",
    )


def compute_duration_quantiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Compute approximate p50, p90 and p99 call durations per intent and overall.

    The relative rank error is ``1 / accuracy``.
    """
    valid_calls = calls.filter(
        isnotnull("conversation") & valid_duration_or_null(col("duration")).isNotNull()
    )
    return (
        valid_calls.select(intent(col("conversation")).alias("call_intent"), "duration")
        .rollup("call_intent")
        .agg(
            count("*").alias("calls"),
            percentile_approx("duration", [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        .fillna(ALL, ["call_intent"])
        .selectExpr(
            "call_intent", "calls", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )
