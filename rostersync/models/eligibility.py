"""Predict from job titles which posts are eligible for accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rostersync.models.classifier import TokenClassifier, word_tokens


def _with_tokens(posts: DataFrame) -> DataFrame:
    return posts.withColumn("tokens", word_tokens("description", "title"))


def train(posts: DataFrame) -> TokenClassifier:
    """Train on posts with a ``description`` and a boolean ``listed`` label."""
    return TokenClassifier.train(_with_tokens(posts), "listed", penalty=1.0)


def score(model: TokenClassifier, posts: DataFrame) -> DataFrame:
    """Add ``score``, the probability that a post is eligible given its ``description``."""
    return model.score(_with_tokens(posts))
