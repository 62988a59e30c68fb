"""Jobs that load the forum's operational tables and apply calls to them in bulk."""

from tallyhouse.plans.forum.authoring import add_comments, add_posts
from tallyhouse.plans.forum.deletes import (
    delete_communities_cascade,
    delete_flairs_set_null,
    delete_posts_cascade,
    delete_users_cascade,
    delete_users_restrict,
)
from tallyhouse.plans.forum.load import forum_load
from tallyhouse.plans.forum.replay import forum_replay_calls
from tallyhouse.plans.forum.scores import (
    avg_post_score,
    karma_rebuild,
    post_count_per_user,
    score_drift_repair,
)
from tallyhouse.plans.forum.subscriptions import merge_subscriptions
from tallyhouse.plans.forum.votes import (
    cast_comment_votes,
    cast_post_votes,
    upsert_votes,
)

__all__ = [
    "add_comments",
    "add_posts",
    "avg_post_score",
    "cast_comment_votes",
    "cast_post_votes",
    "delete_communities_cascade",
    "delete_flairs_set_null",
    "delete_posts_cascade",
    "delete_users_cascade",
    "delete_users_restrict",
    "forum_load",
    "forum_replay_calls",
    "karma_rebuild",
    "merge_subscriptions",
    "post_count_per_user",
    "score_drift_repair",
    "upsert_votes",
]
