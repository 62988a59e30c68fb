"""Table specs for the bank's four export files and the nine normalized tables loaded from them."""

from dataclasses import replace
from datetime import date

from tallyhouse.model.spec import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    MONEY,
    MONEY_TOTAL,
    NOW,
    SMALLINT,
    TEXT,
    TIMESTAMP,
    Field,
    ForeignKey,
    TableSpec,
    fields,
)

BASE_CURRENCY = "BGN"

# Names of the bank's seed currencies; exports contain only the codes.
CURRENCY_NAMES = {"BGN": "lev", "EUR": "euro", "USD": "dollar", "GBP": "pound sterling"}

CLOSING_DAY = date(2025, 12, 31)
"""The default as-of business date for jobs."""

# State column values: CLOSED, ACTIVE and FROZEN for accounts and cards, BOOKED for transactions.
CLOSED = 0
ACTIVE = 1
FROZEN = 2
BOOKED = 1


def _id(name: str) -> Field:
    return Field(name, BIGINT, required=True)


def _text_field(name: str, max_length: int) -> Field:
    return Field(name, TEXT, required=True, max_length=max_length)


def _state_field(default: int) -> Field:
    return Field("state", SMALLINT, required=True, default=default)


BANK_CARDS = TableSpec(
    "bank_cards",
    "Payment cards; validation_date is the expiry.",
    (
        _id("card_id"),
        _text_field("card_number", 19),
        _text_field("cvv", 3),
        Field("validation_date", TIMESTAMP, required=True),
        _state_field(0),
    ),
    key=("card_id",),
    identity=True,
)

BANK_ACCOUNTS = TableSpec(
    "bank_accounts",
    "Accounts with their holder, branch, type and currency spelled out.",
    (
        _id("account_id"),
        _text_field("iban", 34),
        # Exports use the narrower MONEY type, which can overflow once transfers are settled.
        Field("balance", MONEY_TOTAL, required=True),
        _text_field("bank_code", 11),
        _text_field("bank_name", 150),
        _text_field("branch_name", 150),
        _id("client_id"),
        _text_field("first_name", 150),
        _text_field("last_name", 150),
        _text_field("national_id", 15),
        _text_field("account_type", 100),
        _text_field("currency_code", 3),
        _id("card_id"),
        _state_field(ACTIVE),
        Field("opened_at", TIMESTAMP, required=True, default=NOW),
    ),
    key=("account_id",),
    identity=True,
    redelivered=True,
    foreign_keys=(ForeignKey(("card_id",), BANK_CARDS),),
)

BANK_TRANSACTIONS = TableSpec(
    "bank_transactions",
    "Payments from an account to an IBAN, in any currency.",
    (
        _id("transaction_id"),
        _id("account_id"),
        _text_field("receiver_iban", 34),
        Field("amount", MONEY, required=True),
        _text_field("currency_code", 3),
        Field("created_on", TIMESTAMP, required=True, default=NOW),
        _state_field(BOOKED),
    ),
    key=("transaction_id",),
    identity=True,
    redelivered=True,
    foreign_keys=(ForeignKey(("account_id",), BANK_ACCOUNTS),),
)

EXCHANGE_RATES = TableSpec(
    "exchange_rates",
    "Daily rates as handed in, with dd.MM.yyyy text dates and no key.",
    fields(currency_code=TEXT, exchange_date=TEXT, sell=DOUBLE, buy=DOUBLE),
)

EXPORT = (BANK_CARDS, BANK_ACCOUNTS, BANK_TRANSACTIONS, EXCHANGE_RATES)
"""The source files in the bank's export."""

BANKS = TableSpec(
    "banks",
    "One row per branch.",
    (
        _id("bank_id"),
        *BANK_ACCOUNTS.pick("bank_code", "bank_name", "branch_name"),
        Field("rating", TEXT, max_length=5),
        Field("assets_amount", MONEY),
    ),
    key=("bank_id",),
    identity=True,
    unique=("bank_code",),
)

CURRENCIES = TableSpec(
    "currencies",
    "The currencies of accounts and transactions; cbdc marks a central bank's digital currency.",
    (
        _id("currency_id"),
        BANK_ACCOUNTS.field("currency_code"),
        Field("currency_name", TEXT, max_length=15),
        Field("cbdc", BOOLEAN, required=True, default=False),
    ),
    key=("currency_id",),
    identity=True,
    unique=("currency_code",),
)

ACCOUNT_TYPES = TableSpec(
    "account_types",
    "The kinds of account on offer.",
    (
        _id("account_type_id"),
        BANK_ACCOUNTS.field("account_type"),
        Field("type_code", TEXT, max_length=3),
    ),
    key=("account_type_id",),
    identity=True,
    unique=("account_type",),
)

HOLDERS = TableSpec(
    "users",
    "The people who hold accounts, one row per national id.",
    (
        _id("user_id"),
        *BANK_ACCOUNTS.pick("first_name", "last_name", "national_id"),
        _state_field(ACTIVE),
    ),
    key=("user_id",),
    identity=True,
    unique=("national_id",),
)

CLIENTS = TableSpec(
    "clients",
    "Client relationships; one person can have several.",
    (_id("client_id"), _id("user_id")),
    key=("client_id",),
    identity=True,
    foreign_keys=(ForeignKey(("user_id",), HOLDERS),),
)

CARDS = replace(BANK_CARDS, name="cards")

ACCOUNTS = TableSpec(
    "accounts",
    "Accounts, referring by id to their branch, client, type, currency and card.",
    (
        *BANK_ACCOUNTS.pick("account_id", "iban", "balance"),
        _id("bank_id"),
        _id("client_id"),
        _id("account_type_id"),
        _id("currency_id"),
        *BANK_ACCOUNTS.pick("card_id", "state", "opened_at"),
    ),
    key=("account_id",),
    identity=True,
    foreign_keys=(
        ForeignKey(("bank_id",), BANKS),
        ForeignKey(("client_id",), CLIENTS),
        ForeignKey(("account_type_id",), ACCOUNT_TYPES),
        ForeignKey(("currency_id",), CURRENCIES),
        ForeignKey(("card_id",), CARDS),
    ),
)

TRANSACTIONS = TableSpec(
    "transactions",
    "Payments, referring by id to their account and currency.",
    (
        *BANK_TRANSACTIONS.pick(
            "transaction_id", "account_id", "receiver_iban", "amount"
        ),
        _id("currency_id"),
        *BANK_TRANSACTIONS.pick("created_on", "state"),
    ),
    key=("transaction_id",),
    identity=True,
    foreign_keys=(
        ForeignKey(("account_id",), ACCOUNTS),
        ForeignKey(("currency_id",), CURRENCIES),
    ),
)

BANK = (
    BANKS,
    CURRENCIES,
    ACCOUNT_TYPES,
    HOLDERS,
    CLIENTS,
    CARDS,
    ACCOUNTS,
    TRANSACTIONS,
)
"""The normalized tables loaded from the card, account and transaction exports, parents first."""

DAILY_RATES = TableSpec(
    "daily_rates",
    "One rate per currency and day: sell is BGN per unit and buy is units per BGN.",
    (
        _text_field("currency_code", 3),
        Field("exchange_date", DATE, required=True),
        Field("buy", DOUBLE, required=True, default=1.0),
        Field("sell", DOUBLE, required=True, default=1.0),
        Field("source_rows", BIGINT),
    ),
    key=("currency_code", "exchange_date"),
)
