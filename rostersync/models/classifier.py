"""Logistic regression over token sets, shared by the three classification jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostersync.functions.text import ColumnOrName
from rostersync.sources.workspace import materialize


def word_tokens(text: ColumnOrName, prefix: str) -> Column:
    """Split text into lowercase words formatted as ``<prefix>:<word>``. Null text gives an empty array."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))


def _hash_features(df: DataFrame, buckets: int) -> DataFrame:
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=buckets, binary=True
    ).transform(df)


@dataclass(frozen=True)
class TokenClassifier:
    """Binary classifier that predicts a probability from the array column ``tokens``.

    Tokens are hashed into a fixed number of buckets, so the model does not grow with the data.
    """

    model: LogisticRegressionModel

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        label_column: str,
        penalty: float,
        buckets: int = 2**16,
    ) -> TokenClassifier:
        """Fit the model on rows with ``tokens`` and a boolean label.

        ``penalty`` is the precision of a Gaussian prior on each weight (L2 regularization): it shrinks
        rare tokens' weights toward zero and matters less as the data grows. Duplicate examples become
        weighted rows, and one example without tokens is added per class so that any input can be fitted.
        """
        example_counts = examples.groupBy(
            "tokens", F.col(label_column).cast("bigint").alias("label")
        ).count()
        pseudo_examples = examples.sparkSession.range(2, numPartitions=1).select(
            F.array(), "id", F.lit(1)
        )
        weighted = materialize(example_counts.union(pseudo_examples))
        total = weighted.agg(F.sum("count")).first()[0]
        estimator = LogisticRegression(
            weightCol="count",
            regParam=penalty / total,
            standardization=False,
            maxIter=30,
        )
        return cls(estimator.fit(_hash_features(weighted, buckets)))

    @classmethod
    def load(cls, path: str) -> TokenClassifier:
        """Load a saved model."""
        return cls(LogisticRegressionModel.load(path))

    def save(self, path: str) -> None:
        """Save the model. Fails if the path already exists."""
        self.model.save(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``score``, rounded to six decimals to hide noise from summation order."""
        predictions = self.model.transform(_hash_features(df, self.model.numFeatures))
        probability = F.round(vector_to_array(F.col("probability"))[1], 6)
        return predictions.select(*df.columns, probability.alias("score")).drop(
            "tokens"
        )
