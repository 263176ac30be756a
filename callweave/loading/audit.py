"""Load auditing: data quality metrics for the raw feed and reconciliation of the three tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    isnull,
    length,
    lit,
    ltrim,
    to_date,
)

from callweave.functions.values import digest, name_too_long, valid_duration_or_null
from callweave.schemas import CALL_COLUMNS, ENRICHED_COLUMN_RENAMES

LATE_AFTER_DAYS = 2
_SENTIMENT_COLUMN = "call_sentiment"


def count_rows_by_stage(
    raw_df: DataFrame,
    dialogues_df: DataFrame,
    enriched_df: DataFrame,
    by: Sequence[str | Column],
) -> DataFrame:
    """Count each table's rows, and enriched rows with a sentiment, grouped ``by`` call columns."""
    reverse_renames = {
        enriched_name: name for name, enriched_name in ENRICHED_COLUMN_RENAMES.items()
    }
    stages = {
        "raw": raw_df,
        "dialogue": dialogues_df,
        "enriched": enriched_df.withColumnsRenamed(reverse_renames),
    }
    tagged_dfs = [
        df.select(
            *CALL_COLUMNS,
            lit(stage).alias("stage"),
            (
                col(_SENTIMENT_COLUMN) if _SENTIMENT_COLUMN in df.columns else lit(None)
            ).alias(_SENTIMENT_COLUMN),
        )
        for stage, df in stages.items()
    ]
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*by)
        .agg(
            *[
                count_if(col("stage") == stage).alias(f"{stage}_rows")
                for stage in stages
            ],
            count(_SENTIMENT_COLUMN).alias("scored_rows"),
        )
    )


def reconcile(
    raw_df: DataFrame, dialogues_df: DataFrame, enriched_df: DataFrame
) -> DataFrame:
    """Count rows that are missing or duplicated between stages, per call date.

    Content digests are recomputed, so rows modified in storage are also detected.
    """
    content_digest = digest(*CALL_COLUMNS).alias("content")
    counts_df = count_rows_by_stage(
        raw_df, dialogues_df, enriched_df, by=["datetime", content_digest]
    )
    aggregations = {
        "raw_rows": "sum(raw_rows)",
        "dialogue_rows": "sum(dialogue_rows)",
        "enriched_rows": "sum(enriched_rows)",
        "missing_dialogues": "sum(greatest(raw_rows - dialogue_rows, 0))",
        "missing_enriched": "sum(greatest(dialogue_rows - enriched_rows, 0))",
        "surplus_enriched": "sum(greatest(enriched_rows - dialogue_rows, 0))",
        "in_step": "bool_and(raw_rows = dialogue_rows AND dialogue_rows = enriched_rows)",
    }
    return counts_df.groupBy("datetime").agg(
        *[expr(sql).alias(name) for name, sql in aggregations.items()]
    )


def feed_profile(raw_df: DataFrame) -> DataFrame:
    """Profile missing values, invalid values, late-arriving rows and duplicates per landing day."""
    landing_day = to_date("landed_at")
    conversation = col("conversation")
    quality_checks = {
        "no_date": isnull("datetime"),
        "no_name": isnull("audiofile"),
        "no_link": isnull("presigned_url_path"),
        "no_text": conversation.isNull() | (ltrim(conversation, lit(" \t\r\n")) == ""),
        "long_names": name_too_long(col("audiofile")),
        "bad_durations": valid_duration_or_null(col("duration")).isNull(),
        "late_rows": datediff(landing_day, "datetime") > LATE_AFTER_DAYS,
    }
    return raw_df.groupBy(landing_day.alias("landing_day")).agg(
        count("*").alias("row_count"),
        count_distinct(digest(*CALL_COLUMNS)).alias("distinct_rows"),
        *[
            count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ],
        F.max(length(conversation)).alias("longest_text"),
    )
