"""Advanced analytics: graph analysis, sketch-based approximations and machine learning models."""

from tallyhouse.plans.insights.anomalies import unusual_transactions
from tallyhouse.plans.insights.estimates import (
    approx_amount_percentiles,
    approx_busiest_posts,
    approx_monthly_voters,
)
from tallyhouse.plans.insights.flairs import suggest_flairs
from tallyhouse.plans.insights.networks import (
    author_influence,
    mutual_upvoters,
    transfer_groups,
    transfer_trace,
)
from tallyhouse.plans.insights.overlap import approx_community_overlap
from tallyhouse.plans.insights.recommendations import recommend_communities
from tallyhouse.plans.insights.segments import segment_accounts
from tallyhouse.plans.insights.vote_direction import predict_vote_direction

__all__ = [
    "approx_amount_percentiles",
    "approx_busiest_posts",
    "approx_community_overlap",
    "approx_monthly_voters",
    "author_influence",
    "mutual_upvoters",
    "predict_vote_direction",
    "recommend_communities",
    "segment_accounts",
    "suggest_flairs",
    "transfer_groups",
    "transfer_trace",
    "unusual_transactions",
]
