"""Predefined corpus jobs over a directory of ``documents``, ``benchmark`` and ``labels`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from callweave.llm.corpus import in_fold
from callweave.llm.decontamination import find_contamination
from callweave.llm.jaccard_join import jaccard_components
from callweave.llm.language_id import LanguageIdentifier
from callweave.llm.licenses import scan_licenses
from callweave.llm.lm_scoring import score_documents
from callweave.llm.mixing import DataMixture, round_robin_weights
from callweave.llm.secret_scan import GENERIC_RULES, scan_secrets
from callweave.llm.token_shards import write_token_shards
from callweave.llm.tokenizer import Vocabulary
from callweave.llm.toxicity import ToxicityModel
from callweave.sources.inputs import repartition_if_small
from callweave.workspace import new_scratch_path


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    path = f"{data_dir.rstrip('/')}/{table}.parquet"
    return repartition_if_small(spark.read.parquet(path), path)


def standard_mix(documents: DataFrame) -> DataMixture:
    """Build a mixture with round-robin weights 3, 1, 2, a 1.5x corpus budget and up to 2 passes."""
    return DataMixture(
        documents, round_robin_weights([3, 1, 2]), budget_share=1.5, max_passes=2
    )


def standard_shards(documents: DataFrame) -> DataFrame:
    """Write token shards to a new ``folder`` in shared scratch space and return their sequences."""
    output_dir = new_scratch_path(documents.sparkSession, "token-shards")
    return write_token_shards(documents, output_dir, Vocabulary()).withColumn(
        "folder", lit(output_dir)
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's sampled word count and its source's target in the standard mix."""
    return standard_mix(read_table(spark, data_dir)).report()


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    documents = read_table(spark, data_dir)
    held_out = in_fold(2, 4)
    predictions = LanguageIdentifier.fit(documents.filter(~held_out)).predict(documents)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licenses and license notices in each document."""
    return scan_licenses(read_table(spark, data_dir))


def materialize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token shards in training order, and list the sequences."""
    return standard_shards(read_table(spark, data_dir))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of generic-rule matches."""
    kinds = [rule.kind for rule in GENERIC_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*selected_kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one of five label folds from training."""
    documents = read_table(spark, data_dir)
    held_out = in_fold(0, 5)
    model = ToxicityModel.fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return model.score(documents).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have at least 90% Jaccard similarity."""
    return jaccard_components(read_table(spark, data_dir), width=3, min_percent=90)


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram log probability, training on six of seven folds."""
    return score_documents(read_table(spark, data_dir), held_out=in_fold(2, 7))


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with ten-word benchmark passages."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(read_table(spark, data_dir), benchmark)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
