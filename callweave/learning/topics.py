"""Unsupervised topic clustering of calls, using k-means with cosine distance on TF-IDF vectors.

Both broadcast tables in this module have just one small row per topic.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    explode,
    log,
    row_number,
    sort_array,
    struct,
)

from callweave.functions.text import LETTERS_PATTERN, words
from callweave.functions.values import digest
from callweave.learning.text_model import warn_if_not_converged
from callweave.workspace import checkpoint

# Number of hash buckets. Feature hashing retains every word, regardless of vocabulary size.
WORD_BUCKETS = 1 << 14

# Words above this document frequency are treated as stop words and get zero weight.
_COMMONEST_SHARE = 0.3

# Rare words are mostly names. Weights decay below about this document frequency, but never to zero.
_FADING_SHARE = 0.01

# Sentinel term added to every call, so that counting terms also counts calls.
_ALL_CALLS_MARKER = ""


def cluster_call_topics(
    calls: DataFrame,
    num_topics: int = 12,
    words_per_topic: int = 5,
    max_iterations: int = 50,
) -> DataFrame:
    """Return the ``topic_no`` and topic keywords for each call that contains at least one word.

    Clustering stops when the centroids converge, or with a warning after ``max_iterations``.
    """
    terms = array_append(array_distinct(words(col("conversation"))), _ALL_CALLS_MARKER)
    tokenized_df = checkpoint(
        calls.filter(col("conversation").rlike(LETTERS_PATTERN)).select(
            "audiofile",
            digest("conversation").alias("transcript"),
            terms.alias("terms"),
        )
    )
    # Deduplicate transcripts so that a frequently repeated recorded message cannot bias the topics.
    transcripts = checkpoint(
        tokenized_df.dropDuplicates(["transcript"]).select("terms")
    )
    if transcripts.isEmpty():
        return tokenized_df.selectExpr(
            "audiofile", "1 AS topic_no", "'' AS topic_words"
        )
    clustered_df = _fit(transcripts, num_topics, max_iterations).transform(tokenized_df)
    assignments_df = clustered_df.selectExpr(
        "audiofile", "terms", "prediction + 1 AS topic_no"
    )
    topic_words_df = broadcast(_describe_topics(assignments_df, words_per_topic))
    return assignments_df.join(topic_words_df, "topic_no", "left").select(
        "audiofile", "topic_no", "topic_words"
    )


def _fit(transcripts: DataFrame, num_topics: int, max_iterations: int) -> PipelineModel:
    hasher = HashingTF(
        inputCol="terms", outputCol="present", binary=True, numFeatures=WORD_BUCKETS
    )
    hashed_df = hasher.transform(transcripts)
    doc_freqs = hashed_df.select(Summarizer.mean(col("present"))).first()[0].toArray()
    is_informative = (doc_freqs > 0) & (doc_freqs <= _COMMONEST_SHARE)
    weights = -np.log(np.where(is_informative, doc_freqs, 1)) * np.sqrt(
        doc_freqs / (doc_freqs + _FADING_SHARE)
    )
    # A small weight on the sentinel avoids zero vectors for calls with no informative words.
    weights[hasher.indexOf(_ALL_CALLS_MARKER)] = 1e-3
    idf_scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="present", outputCol="features"
    )
    kmeans = KMeans(k=num_topics, distanceMeasure="cosine", solver="row", seed=1)
    kmeans.setMaxIter(max_iterations)
    kmeans_model = kmeans.fit(
        checkpoint(idf_scaler.transform(hashed_df).select("features"))
    )
    warn_if_not_converged(kmeans_model.summary.numIter, max_iterations)
    return PipelineModel([hasher, idf_scaler, kmeans_model])


def _describe_topics(assignments_df: DataFrame, words_per_topic: int) -> DataFrame:
    """Return each topic's keywords: words frequent in the topic but much less frequent overall."""
    term_counts_df = checkpoint(
        assignments_df.select("topic_no", explode("terms").alias("term"))
        .groupBy("topic_no", "term")
        .count()
        .withColumn(
            "share", col("count") / F.sum("count").over(Window.partitionBy("term"))
        )
    )
    is_word = col("term") != _ALL_CALLS_MARKER
    topic_shares_df = term_counts_df.filter(~is_word).selectExpr(
        "topic_no", "share AS topic_share"
    )
    weight = col("count") * log(col("share") / col("topic_share"))
    rank_window = Window.partitionBy("topic_no").orderBy(weight.desc(), "term")
    ranked_terms = sort_array(collect_list(struct("place", "term")))["term"]
    return (
        term_counts_df.filter(is_word)
        .join(broadcast(topic_shares_df), "topic_no")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= words_per_topic)
        .groupBy("topic_no")
        .agg(array_join(ranked_terms, " ").alias("topic_words"))
    )
