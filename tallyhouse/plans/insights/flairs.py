"""Flair suggestions from a naive Bayes classifier over the words in post titles.

Most flairs have too few posts to train on, but the same flair text recurs across communities. Word
likelihoods are therefore learned per flair text (``topic``); only the prior is community-specific.
The model is stored as DataFrames, so neither the vocabulary nor the flairs have to fit in memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    upper,
)

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.values import FIXED_POINT_SCALE, to_fixed_point, total
from tallyhouse.model.forum import FLAIRS, POSTS
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.scratch import materialize, materialize_measuring
from tallyhouse.sources.targets import Source

TRAIN_BEFORE = date(2025, 10, 1)

BACKGROUND_WORDS = 2000.0
"""Pseudo-count that smooths each topic towards the word distribution of all training titles."""


@dataclass(frozen=True)
class FlairModel:
    """Naive Bayes model, stored as log-likelihood ratios against the overall word distribution.

    Each in-vocabulary word adds its ``lift`` for the flair's topic (0 if unseen in that topic) and
    subtracts a ``cost`` that depends only on the topic.

    Attributes:
        options: ``community_id, flair_id, topic, prior, cost``.
        vocabulary: ``word, word_uses``.
        lifts: ``topic, word, lift``.
    """

    options: DataFrame
    vocabulary: DataFrame
    lifts: DataFrame

    @classmethod
    def fit(cls, posts: DataFrame, flairs: DataFrame) -> FlairModel:
        """Fit the model on labelled posts. Both inputs need ``flair_id`` and ``topic`` columns."""
        words = posts.select("topic", explode(tokenize_title()).alias("word"))
        counts = words.groupBy("topic", "word").agg(count("*").alias("uses"))
        counts, total_word_count = materialize_measuring(counts, total("uses"))
        vocabulary = counts.groupBy("word").agg(F.sum("uses").alias("word_uses"))

        smoothing = col("word_uses") * BACKGROUND_WORDS / max(total_word_count, 1)
        lift = _fixed_point_log1p(col("uses") / smoothing).alias("lift")
        lifts = lookup_join(counts, vocabulary, "word").select("topic", "word", lift)
        costs = counts.groupBy("topic").agg(
            _fixed_point_log1p(F.sum("uses") / BACKGROUND_WORDS).alias("cost")
        )
        priors = posts.groupBy("flair_id").agg(
            _fixed_point_log1p(count("*")).alias("prior")
        )
        candidate_flairs = lookup_join(flairs, costs, "topic", "left").join(
            priors, "flair_id", "left"
        )
        return cls(
            materialize(candidate_flairs.fillna(0)), vocabulary, materialize(lifts)
        )

    def suggest(self, posts: DataFrame) -> DataFrame:
        """Predict the community's most likely flair for each ``post_id, community_id, title``."""
        word = explode_outer(tokenize_title()).alias("word")
        words = posts.repartition("post_id").select("post_id", "community_id", word)
        words = lookup_join(
            lookup_join(words, self.vocabulary, "word", "left"),
            self.options,
            "community_id",
        )
        log_likelihood = expr("sum(if(word_uses IS NULL, 0, coalesce(lift, 0) - cost))")
        relative_score = col("score") - F.max("score").over(
            Window.partitionBy("post_id")
        )
        return (
            lookup_join(words, self.lifts, ["topic", "word"], "left")
            .groupBy("post_id", "flair_id")
            .agg((F.max("prior") + log_likelihood).alias("score"))
            .withColumn("lead", relative_score / FIXED_POINT_SCALE)
            .groupBy("post_id")
            .agg(
                expr("min(flair_id) FILTER (WHERE lead = 0) AS suggested_flair_id"),
                expr("1 / sum(exp(lead)) AS confidence"),
            )
        )


def tokenize_title() -> Column:
    """Split the full ``title`` into distinct lowercase words, in any Unicode script."""
    words = regexp_extract_all(lower(upper("title")), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(words)


def suggest_flairs(
    spark: SparkSession, source: Source, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Suggest one of the community's flairs for each post, using a model trained on earlier titles.

    Trains on posts created before ``train_before`` that have a flair from their own community, and
    scores all other posts, ignoring any existing flair. ``confidence`` is the model's probability.
    """
    forum = Forum(spark, source)
    topic_expr = "coalesce(lower(trim(text)), concat('#', id)) AS topic"
    flairs = forum[FLAIRS].selectExpr("id AS flair_id", "community_id", topic_expr)
    is_before_cutoff = (col("created_at") < timestamp_ntz_literal(train_before)).alias(
        "early"
    )
    posts = forum[POSTS].select(
        expr("id AS post_id"), "community_id", "flair_id", "title", is_before_cutoff
    )
    posts = lookup_join(posts, flairs, ["flair_id", "community_id"], "left")
    is_training = expr("topic IS NOT NULL AND early IS TRUE")
    model = FlairModel.fit(posts.filter(is_training), flairs)
    return model.suggest(
        posts.filter(~is_training).select("post_id", "community_id", "title")
    )


def _fixed_point_log1p(value: Column) -> Column:
    return to_fixed_point(log1p(value))
