"""Jobs to open and look up bank accounts."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.text import folded
from tallyhouse.model.bank import BANK_ACCOUNTS, BANK_CARDS, BANK_TRANSACTIONS, BOOKED
from tallyhouse.model.spec import MONEY, SMALLINT, TableSpec
from tallyhouse.operators.inserts import insert_rows, new_rows
from tallyhouse.operators.joins import flag_matches
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import overwrite_tables
from tallyhouse.sources.targets import Source, writes_to_target

# Every new account sends this amount, in its own currency, to this IBAN.
WELCOME_IBAN = "BG18REVLL122223233"
WELCOME_AMOUNT = Decimal("5.00")

NEW_ACCOUNTS_FROM = date(2025, 12, 1)

ACCOUNT_DETAIL_COLUMNS = (
    "account_id",
    "client_id",
    "first_name",
    "last_name",
    "iban",
    "balance",
    "currency_code",
    "account_type",
    "bank_name",
    "branch_name",
    "state",
)

WELCOMED_ACCOUNTS = TableSpec(
    "welcomed_accounts",
    "The accounts that have had their welcome transaction, each with that transaction's id.",
    BANK_TRANSACTIONS.pick("account_id", "transaction_id"),
    key=("account_id",),
)


def welcome_transactions(
    accounts_df: DataFrame, iban: str = WELCOME_IBAN, amount: Decimal = WELCOME_AMOUNT
) -> DataFrame:
    """Return one booked transaction per new account, dated at ``opened_at`` and without an ID.

    The new account is the sender, and balances are not updated. Also supports streaming DataFrames.
    """
    return accounts_df.select(
        "account_id",
        lit(iban).alias("receiver_iban"),
        lit(amount).cast(MONEY).alias("amount"),
        "currency_code",
        col("opened_at").alias("created_on"),
        lit(BOOKED).cast(SMALLINT).alias("state"),
    )


def find_accounts_by_holder(
    accounts_df: DataFrame, first_name: str, last_name: str
) -> DataFrame:
    """Return account details for the given holder name, ignoring case and trailing spaces.

    A balance that overflows ``MONEY`` is returned as null.
    """
    for column, name in (("first_name", first_name), ("last_name", last_name)):
        accounts_df = accounts_df.filter(folded(column) == folded(lit(name)))
    details_df = accounts_df.select(*ACCOUNT_DETAIL_COLUMNS).distinct()
    return details_df.withColumn("balance", col("balance").try_cast(MONEY))


def account_info_by_name(
    spark: SparkSession,
    source: Source,
    first_name: str = "Velmira",
    last_name: str = "Dostravek",
) -> DataFrame:
    """Return the accounts of all clients with the given name, regardless of account state."""
    return find_accounts_by_holder(
        Bank(spark, source)[BANK_ACCOUNTS], first_name, last_name
    )


@writes_to_target
def open_accounts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    new_from: date = NEW_ACCOUNTS_FROM,
) -> DataFrame:
    """Insert the accounts opened since ``new_from``; append and return their welcome transactions.

    New accounts with an unknown card are quarantined. Transaction IDs continue from the current
    maximum, in ``account_id`` order. Accounts that got a welcome transaction in a previous run are
    treated as existing.
    """
    bank = Bank(spark, source)
    welcomed_df = bank.or_empty(WELCOMED_ACCOUNTS)
    transactions_df = bank[BANK_TRANSACTIONS]
    accounts_df = bank[BANK_ACCOUNTS].distinct().join(welcomed_df, "account_id", "left")
    is_new = (col("opened_at") >= timestamp_ntz_literal(new_from)) & isnull(
        "transaction_id"
    )
    existing_df, new_df = (
        accounts_df.filter(condition).drop("transaction_id")
        for condition in (~is_new, is_new)
    )

    new_df = materialize(
        flag_matches(new_df, bank[BANK_CARDS].select("card_id"), "has_card")
    )
    valid_df = new_df.filter("has_card")
    welcome_txns_df = welcome_transactions(valid_df)
    welcome_txns_df = new_rows(
        transactions_df, welcome_txns_df, BANK_TRANSACTIONS, order_by=["account_id"]
    )
    welcome_txns_df = materialize(welcome_txns_df.select(*BANK_TRANSACTIONS.columns))
    rejected_df = new_df.filter("NOT has_card").withColumn(
        "reason", lit("unknown_card")
    )
    overwrite_tables(
        {
            BANK_ACCOUNTS: insert_rows(existing_df, valid_df, BANK_ACCOUNTS),
            BANK_TRANSACTIONS: insert_rows(
                transactions_df.distinct(), welcome_txns_df, BANK_TRANSACTIONS
            ),
            WELCOMED_ACCOUNTS: insert_rows(
                welcomed_df, welcome_txns_df, WELCOMED_ACCOUNTS
            ),
            BANK_ACCOUNTS.quarantine(): rejected_df,
        },
        target,
    )
    return welcome_txns_df
