"""Train, save and apply Spark ML linear models on text features."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from math import ceil

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    array_prepend,
    col,
    concat,
    lit,
    nanvl,
    stddev_pop,
)

from callweave.functions.text import word_ngrams, words
from callweave.functions.values import bind
from callweave.workspace import checkpoint

# Feature hashing retains every term and keeps model size independent of data size.
# Models with many classes get fewer buckets per class.
TERM_BUCKETS = 1 << 16
MAX_COEFFICIENTS = 1 << 19
_MIN_TERM_BUCKETS = 1 << 11

_MIN_EXAMPLES_PER_TASK = 1_500
_TOKEN_PATTERN = r"\p{L}+|[.!?]"


def extract_terms(text: Column) -> Column:
    """Return unigrams and bigrams of words and sentence terminators. The result is never empty."""
    tokens = array_prepend(words(text, _TOKEN_PATTERN), "^")
    return bind(tokens, lambda unigrams: concat(unigrams, word_ngrams(unigrams, 2)))


@dataclass(frozen=True)
class TextModel:
    """An L2-regularized linear model on binary ``terms`` features, saved under ``path``.

    String labels train a classifier and numeric labels a regressor. ``penalty`` is relative to the
    summed loss, so regularization weakens as the training set grows. Training stops when the loss
    changes by less than ``tolerance``, or with a warning after ``max_iterations``.
    """

    path: str
    penalty: float
    max_iterations: int = 100
    tolerance: float = 1e-4

    def train(self, train_df: DataFrame) -> bool:
        """Fit ``label`` on ``terms`` and save the model. Return False if ``train_df`` is empty."""
        train_df = checkpoint(
            train_df.select(array_distinct("terms").alias("terms"), "label")
        )
        num_examples = train_df.count()
        if not num_examples:
            return False
        classes = []
        if dict(train_df.dtypes)["label"] == "string":
            classes = sorted(
                row.label for row in train_df.select("label").distinct().collect()
            )
        num_buckets = max(_MIN_TERM_BUCKETS, MAX_COEFFICIENTS // max(1, len(classes)))
        hasher = HashingTF(inputCol="terms", outputCol="features", binary=True)
        hasher.setNumFeatures(min(TERM_BUCKETS, num_buckets))
        # Each optimizer iteration is a Spark job, so coalesce to avoid nearly empty tasks.
        features_df = checkpoint(hasher.transform(train_df).select("features", "label"))
        features_df = features_df.coalesce(ceil(num_examples / _MIN_EXAMPLES_PER_TASK))
        if classes:
            stages = self._fit_classes(
                features_df, self.penalty / num_examples, classes
            )
        else:
            stages = self._fit_number(features_df, self.penalty / num_examples)
        PipelineModel([hasher, *stages]).save(self.path)
        return True

    def apply(self, df: DataFrame) -> DataFrame:
        """Load the saved model and add ``prediction``, plus ``confidence`` for a classifier."""
        scored_df = PipelineModel.load(self.path).transform(df)
        if "probability" not in scored_df.columns:
            return scored_df.select(*df.columns, "prediction")
        # A model trained on a single class has no finite scores, so its confidence defaults to 1.
        confidence = nanvl(array_max(vector_to_array("probability")), lit(1.0))
        return scored_df.select(
            *df.columns, "prediction", confidence.alias("confidence")
        )

    def _fit_classes(
        self, train_df: DataFrame, penalty: float, classes: list[str]
    ) -> list[Transformer]:
        class_index = array_position(lit(classes), col("label")) - 1
        estimator = LogisticRegression(labelCol="class_no", predictionCol="guess_no")
        return [
            self._fit_ridge(
                estimator, train_df.withColumn("class_no", class_index), penalty
            ),
            IndexToString(inputCol="guess_no", outputCol="prediction", labels=classes),
        ]

    def _fit_number(self, train_df: DataFrame, penalty: float) -> list[Transformer]:
        # Spark divides the penalty by the label standard deviation; multiply to cancel that out.
        label_stddev = train_df.select(stddev_pop("label")).first()[0]
        return [
            self._fit_ridge(
                LinearRegression(solver="l-bfgs"), train_df, penalty * label_stddev
            )
        ]

    def _fit_ridge(
        self, estimator: Estimator, train_df: DataFrame, penalty: float
    ) -> Transformer:
        model = estimator.setParams(
            regParam=penalty,
            standardization=False,
            maxIter=self.max_iterations,
            tol=self.tolerance,
        ).fit(train_df)
        warn_if_not_converged(model.summary.totalIterations, self.max_iterations)
        return model


def warn_if_not_converged(iterations: int, max_iterations: int) -> None:
    """Log a warning if training reached the iteration limit."""
    if iterations >= max_iterations:
        logging.getLogger(__name__).warning(
            "A fit had not converged after %d steps.", iterations
        )


def train_and_predict(
    model: TextModel, train_df: DataFrame, inference_df: DataFrame
) -> DataFrame:
    """Fit on ``train_df`` and score ``inference_df``. Predict null if there is no training data."""
    if model.train(train_df):
        return model.apply(inference_df)
    label_type = train_df.schema["label"].dataType
    return inference_df.withColumns(
        {
            "prediction": lit(None).cast(label_type),
            "confidence": lit(None).cast("double"),
        }
    )
