"""The bank star schema: a date dimension, five other dimensions and the transaction fact table."""

from dataclasses import replace

from tallyhouse.model.bank import BANK_ACCOUNTS, BANK_TRANSACTIONS
from tallyhouse.model.spec import BIGINT, INT, MONEY_TOTAL, Field, TableSpec, fields
from tallyhouse.model.warehouse import DIM_DATE


def _dimension(name: str, description: str, key: str, *columns: str) -> TableSpec:
    """Build a dimension spec from a surrogate key and account columns, natural key first."""
    return TableSpec(
        name, description, (Field(key, BIGINT), *BANK_ACCOUNTS.pick(*columns)), (key,)
    )


DIM_BANK_DATE = replace(DIM_DATE, name="dim_bank_date")

DIM_ACCOUNT = _dimension(
    "dim_account",
    "One row per account.",
    "account_key",
    "account_id",
    "iban",
    "state",
    "opened_at",
)

DIM_CLIENT = _dimension(
    "dim_client",
    "One row per client.",
    "client_key",
    "client_id",
    "first_name",
    "last_name",
)

DIM_BRANCH = _dimension(
    "dim_branch",
    "One row per branch.",
    "branch_key",
    "bank_code",
    "bank_name",
    "branch_name",
)

DIM_ACCOUNT_TYPE = _dimension(
    "dim_account_type", "One row per type.", "type_key", "account_type"
)

DIM_CURRENCY = _dimension(
    "dim_currency", "One row per currency.", "currency_key", "currency_code"
)

BANK_DIMENSIONS = (DIM_ACCOUNT, DIM_CLIENT, DIM_BRANCH, DIM_ACCOUNT_TYPE, DIM_CURRENCY)

FACT_TRANSACTION = TableSpec(
    "fact_transaction",
    "One row per transaction, with the sender's client, branch and type.",
    (
        *fields(
            transaction_id=BIGINT, date_key=INT, sender_key=BIGINT, receiver_key=BIGINT
        ),
        *fields(
            client_key=BIGINT, branch_key=BIGINT, type_key=BIGINT, currency_key=BIGINT
        ),
        *BANK_TRANSACTIONS.pick("state", "amount"),
        Field("amount_bgn", MONEY_TOTAL),
    ),
    key=("transaction_id",),
    sort_by=("date_key",),
)
