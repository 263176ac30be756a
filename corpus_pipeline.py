"""Pipeline that converts raw documents into token shards for training.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Every stage except the last returns documents with the same columns as its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callweave.llm.decontamination import drop_contaminated
from callweave.llm.jaccard_join import drop_near_duplicates
from callweave.llm.jobs import read_table, standard_mix, standard_shards
from callweave.llm.language_id import LanguageIdentifier
from callweave.workspace import written


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop the documents it rejects."""
    return LanguageIdentifier.fit(docs).drop_rejected(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (Jaccard >= 80% on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, min_percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights. Each document appears zero, one or two times."""
    return standard_mix(docs).documents()


def write_training_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Write the token shards and return one row per sequence."""
    return standard_shards(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("token_shards", write_training_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result before the next stage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
