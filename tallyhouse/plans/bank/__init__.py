"""Bank jobs: data loading, statements, currency conversion, cards, transfers and the star schema.

Accounts and transactions have at-least-once delivery, so every job deduplicates them.
"""

from tallyhouse.plans.bank.accounts import account_info_by_name, open_accounts
from tallyhouse.plans.bank.cards import (
    active_cards,
    cards_due_for_renewal,
    delete_cards_by_id,
    delete_cards_guarded,
    purge_expired_cards,
)
from tallyhouse.plans.bank.conversion import (
    convert_amounts,
    convert_amounts_asof,
    rate_gaps,
)
from tallyhouse.plans.bank.deletes import delete_bank_rows_guarded
from tallyhouse.plans.bank.holdings import branch_assets, client_holdings
from tallyhouse.plans.bank.load import bank_load
from tallyhouse.plans.bank.statements import (
    account_statements,
    account_statements_bgn,
    monthly_statements,
)
from tallyhouse.plans.bank.warehouse import bank_warehouse_load

__all__ = [
    "account_info_by_name",
    "account_statements",
    "account_statements_bgn",
    "active_cards",
    "bank_load",
    "bank_warehouse_load",
    "branch_assets",
    "cards_due_for_renewal",
    "client_holdings",
    "convert_amounts",
    "convert_amounts_asof",
    "delete_bank_rows_guarded",
    "delete_cards_by_id",
    "delete_cards_guarded",
    "monthly_statements",
    "open_accounts",
    "purge_expired_cards",
    "rate_gaps",
]
