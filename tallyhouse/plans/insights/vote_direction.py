"""Prediction of whether a vote is an upvote or a downvote.

The model is a logistic regression with an effect per (community, post type), voter and post. The
coefficients don't fit on one machine, so each group of effects is stored as a DataFrame and fitted
in turn by regularized Newton steps, holding the other groups fixed (block coordinate descent).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.model.forum import POST_VOTES, POSTS, VOTE_VALUES
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.forum import Forum
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.targets import Source

TRAIN_BEFORE = date(2025, 11, 1)

# Key columns and L2 penalty for each group of effects, in fitting order.
EFFECT_PENALTIES = {
    ("community_id", "type"): 50.0,
    ("user_id",): 1.2,
    ("post_id",): 1.2,
}


@dataclass(frozen=True)
class VoteModel:
    """Upvote log odds, as an intercept (``base``) plus tables of per-key ``effect`` values."""

    base: float
    effects: tuple[DataFrame, ...] = ()

    @classmethod
    def fit(cls, votes: DataFrame, steps: int = 1) -> VoteModel:
        """Fit on votes with a ``value`` of -1 or 1 and the key columns of ``EFFECT_PENALTIES``."""
        num_upvotes, num_downvotes = votes.selectExpr(
            "count_if(value = 1)", "count_if(value = -1)"
        ).first()
        model = cls(math.log((num_upvotes + 1) / (num_downvotes + 1)))
        residual = expr("sum(int(value = 1) - up_probability) AS residual")
        curvature = expr("sum(up_probability * (1 - up_probability)) AS curvature")
        effects: dict[tuple[str, ...], DataFrame] = {}
        for key, penalty in [*EFFECT_PENALTIES.items()] * steps:
            stats = model.predict(votes).groupBy(*key).agg(residual, curvature)
            numerator = col("residual")
            if key in effects:
                stats = stats.join(effects[key], list(key))
                numerator = numerator + expr("curvature * effect")
            effect = (numerator / (col("curvature") + penalty)).alias("effect")
            effects[key] = materialize(stats.select(*key, effect))
            model = cls(model.base, tuple(effects.values()))
        return model

    def predict(self, votes: DataFrame) -> DataFrame:
        """Add ``up_probability``. Voters and posts not seen in training have an effect of 0."""
        scored = votes.withColumn("log_odds", lit(self.base))
        for effect in self.effects:
            scored = lookup_join(
                scored, effect, effect.columns[:-1], "left", profile=votes
            )
            scored = scored.selectExpr(
                *votes.columns, "log_odds + coalesce(effect, 0) AS log_odds"
            )
        return scored.selectExpr(
            *votes.columns, "1 / (1 + exp(-log_odds)) AS up_probability"
        )


def predict_vote_direction(
    spark: SparkSession,
    source: Source,
    train_before: date = TRAIN_BEFORE,
    steps: int = 1,
) -> DataFrame:
    """Train on post votes before ``train_before`` and predict upvote probability for later ones.

    The output includes each vote's actual ``value`` for evaluation. Each group of effects is fitted
    with ``steps`` Newton steps, and each step scans the training votes once.
    """
    forum = Forum(spark, source)
    votes = forum[POST_VOTES].filter(
        col("value").isin(*VOTE_VALUES) & isnotnull("voted_at")
    )
    posts = forum[POSTS].selectExpr(
        "id AS post_id", "community_id", "coalesce(type, '') AS type"
    )
    votes = materialize(lookup_join(votes, posts, "post_id"))
    is_training = col("voted_at") < timestamp_ntz_literal(train_before)
    predictions = VoteModel.fit(votes.filter(is_training), steps).predict(
        votes.filter(~is_training)
    )
    return predictions.select("user_id", "post_id", "value", "up_probability")
