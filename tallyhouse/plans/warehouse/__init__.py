"""Full loads, incremental loads and audits for the forum's star-schema warehouse."""

from tallyhouse.plans.warehouse.audit import calendar_gaps, warehouse_reconcile
from tallyhouse.plans.warehouse.dimensions import (
    dim_comment,
    dim_date_covering,
    dim_flair,
    dim_post,
    dim_sub,
    dim_user,
)
from tallyhouse.plans.warehouse.facts import (
    fact_comment_vote,
    fact_post_daily,
    fact_post_vote,
)
from tallyhouse.plans.warehouse.history import post_daily_snapshot
from tallyhouse.plans.warehouse.incremental import (
    dim_comment_append,
    warehouse_incremental_votes,
)
from tallyhouse.plans.warehouse.load import warehouse_load
from tallyhouse.plans.warehouse.sync import warehouse_sync
from tallyhouse.plans.warehouse.user_history import dim_user_history, fact_user_calls

__all__ = [
    "calendar_gaps",
    "dim_comment",
    "dim_comment_append",
    "dim_date_covering",
    "dim_flair",
    "dim_post",
    "dim_sub",
    "dim_user",
    "dim_user_history",
    "fact_comment_vote",
    "fact_post_daily",
    "fact_post_vote",
    "fact_user_calls",
    "post_daily_snapshot",
    "warehouse_incremental_votes",
    "warehouse_load",
    "warehouse_reconcile",
    "warehouse_sync",
]
