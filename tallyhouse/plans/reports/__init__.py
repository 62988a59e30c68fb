"""Dashboard reports on the forum's votes and users."""

from tallyhouse.plans.reports.activity import (
    report_user_retention,
    report_votes_per_day,
)
from tallyhouse.plans.reports.breakdowns import (
    report_drill_across,
    report_vote_subtotals,
    report_votes_per_flair,
)
from tallyhouse.plans.reports.dashboard import dashboard_refresh
from tallyhouse.plans.reports.rankings import (
    report_community_scores,
    report_top_comments,
    report_top_posts,
)

__all__ = [
    "dashboard_refresh",
    "report_community_scores",
    "report_drill_across",
    "report_top_comments",
    "report_top_posts",
    "report_user_retention",
    "report_vote_subtotals",
    "report_votes_per_day",
    "report_votes_per_flair",
]
