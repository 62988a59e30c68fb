"""Sample forums of any size, for demonstrations and load tests."""

from tallyhouse.plans.seed.samples import (
    forum_seed,
    seed_comment_votes,
    seed_comments,
    seed_post_votes,
    seed_posts,
    seed_subscriptions,
    seed_to_warehouse,
)

__all__ = [
    "forum_seed",
    "seed_comment_votes",
    "seed_comments",
    "seed_post_votes",
    "seed_posts",
    "seed_subscriptions",
    "seed_to_warehouse",
]
