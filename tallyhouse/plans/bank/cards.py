"""Listing and deleting cards.

A card may be deleted only if it has expired and no account references it. A card that expires
today is still valid.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    datediff,
    expr,
    lit,
    to_date,
)

from tallyhouse.functions.dates import timestamp_ntz_literal, month_start
from tallyhouse.functions.values import first_matching_label
from tallyhouse.model.bank import ACTIVE, BANK_ACCOUNTS, BANK_CARDS, CLOSED, CLOSING_DAY
from tallyhouse.model.spec import BIGINT, DATE, MONEY, TEXT, Tables, TableSpec, fields
from tallyhouse.operators.deletes import DeleteRestrictedError, delete_restrict
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.sets import create_literal_df
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.tables import overwrite_table
from tallyhouse.sources.targets import Source, writes_to_target

CARD_DELETE_REQUESTS = TableSpec(
    "card_delete_requests",
    "The outcome of the request to delete each month's cards, with the counts behind it.",
    fields(
        expiry_month=DATE,
        outcome=TEXT,
        cards=BIGINT,
        valid_cards=BIGINT,
        referenced_cards=BIGINT,
        deleted_cards=BIGINT,
    ),
    key=("expiry_month",),
)


def cards_in_use(cards: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per active account with an active card, excluding the CVV and national ID.

    A balance that overflows ``MONEY`` is returned as null.
    """
    is_active = col("state") == ACTIVE
    holder_cols = ("account_id", "first_name", "last_name")
    card_cols = ("card_number", "validation_date")
    balance_cols = ("balance", "currency_code", "account_type")
    holders = (
        accounts.filter(is_active)
        .select("card_id", *holder_cols, *balance_cols)
        .distinct()
    )
    holders = holders.withColumn("balance", col("balance").try_cast(MONEY))
    cards = cards.filter(is_active).select("card_id", *card_cols)
    return lookup_join(holders, cards, "card_id", profile=accounts).select(
        *holder_cols, *card_cols, *balance_cols
    )


def delete_expired_cards(bank: Tables, card_ids: DataFrame, today: date) -> DataFrame:
    """Delete the given cards on an all-or-nothing basis and return the remaining cards.

    Raises:
        DeleteRestrictedError: If any card is still valid (checked first) or is referenced by an
            account.
    """
    requested_cards = bank[BANK_CARDS].join(
        card_ids.toDF("card_id").distinct(), "card_id", "left_semi"
    )
    valid_cards = requested_cards.filter(_is_valid(today))
    if not valid_cards.isEmpty():
        message = "Nothing was deleted: not all cards have expired."
        raise DeleteRestrictedError(message, {BANK_CARDS: valid_cards})
    result = delete_restrict(bank, (BANK_CARDS, BANK_ACCOUNTS), {BANK_CARDS: card_ids})
    return result.remaining[BANK_CARDS]


def get_card_status(cards: DataFrame, accounts: DataFrame, today: date) -> DataFrame:
    """Return each card's expiry date, state, ``valid`` flag and ``accounts`` count."""
    account_counts = accounts.groupBy("card_id").agg(
        count_distinct("account_id").alias("accounts")
    )
    cards = cards.select(
        "card_id", "validation_date", "state", _is_valid(today).alias("valid")
    )
    return cards.join(account_counts, "card_id", "left").fillna(0, "accounts")


def evaluate_card_delete_requests(
    bank: Tables, requests: DataFrame, today: date
) -> DataFrame:
    """Evaluate delete requests, given as ``request_id, card_id`` rows, against the stored cards."""
    card_status = get_card_status(bank[BANK_CARDS], bank[BANK_ACCOUNTS], today)
    card_status = card_status.selectExpr("card_id", "valid AS is_valid", "accounts")
    cards = materialize(lookup_join(requests.distinct(), card_status, "card_id"))
    outcome = _delete_outcome(bool_or("is_valid"), F.max("accounts") > 0).alias(
        "outcome"
    )
    results = lookup_join(cards, cards.groupBy("request_id").agg(outcome), "request_id")
    return results.select("request_id", "card_id", "is_valid", "accounts", "outcome")


def active_cards(
    spark: SparkSession, source: Source, view: str = "active_cards"
) -> DataFrame:
    """List active cards on active accounts with their holder and balance.

    Also registers the result as the temporary view named by ``view``. Expiry is not checked, and a
    card shared by two accounts appears twice.
    """
    bank = Bank(spark, source)
    cards = cards_in_use(bank[BANK_CARDS], bank[BANK_ACCOUNTS])
    cards.createOrReplaceTempView(view)
    return cards


def cards_due_for_renewal(
    spark: SparkSession,
    source: Source,
    today: date = CLOSING_DAY,
    notice_days: int = 60,
) -> DataFrame:
    """List the active cards that expire within ``notice_days`` so that they can be reissued.

    Cards are not deactivated on expiry, so those with negative ``days_left`` are included.
    """
    bank = Bank(spark, source)
    expiring_cards = bank[BANK_CARDS].filter(
        ~_is_valid(today + timedelta(days=notice_days + 1))
    )
    return cards_in_use(expiring_cards, bank[BANK_ACCOUNTS]).select(
        "account_id",
        "first_name",
        "last_name",
        expr("right(rtrim(card_number), 4) AS card_ending"),
        "validation_date",
        datediff(to_date("validation_date"), lit(today)).alias("days_left"),
    )


@writes_to_target
def delete_cards_guarded(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    today: date = CLOSING_DAY,
) -> DataFrame:
    """Delete cards in all-or-nothing batches by expiry month and write the remaining cards.

    Returns each month's outcome: ``deleted``, or rejected as ``still_valid`` or ``referenced``.
    """
    bank = Bank(spark, source)
    month = month_start("validation_date").alias("expiry_month")
    requests = (
        get_card_status(bank[BANK_CARDS], bank[BANK_ACCOUNTS], today)
        .groupBy(month)
        .agg(
            expr("count(*) AS cards"),
            expr("count_if(valid) AS valid_cards"),
            expr("count_if(accounts > 0) AS referenced_cards"),
        )
        .withColumn(
            "outcome",
            _delete_outcome(expr("valid_cards > 0"), expr("referenced_cards > 0")),
        )
        .withColumn("deleted_cards", expr("if(outcome = 'deleted', cards, 0)"))
    )
    requests = overwrite_table(requests, CARD_DELETE_REQUESTS, target)
    deleted_months = requests.filter("outcome = 'deleted'").select("expiry_month")
    remaining_cards = lookup_join(
        bank[BANK_CARDS].select("*", month), deleted_months, "expiry_month", "left_anti"
    )
    overwrite_table(remaining_cards, BANK_CARDS, target)
    return requests


@writes_to_target
def purge_expired_cards(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    today: date = CLOSING_DAY,
) -> DataFrame:
    """Delete expired, unreferenced cards, write the rest, and return why each was retained."""
    bank = Bank(spark, source)
    outcome = _delete_outcome(col("valid"), col("accounts") > 0).alias("kept_because")
    card_status = get_card_status(bank[BANK_CARDS], bank[BANK_ACCOUNTS], today)
    card_status = card_status.select(
        "card_id", "validation_date", "state", outcome, "accounts"
    )
    remaining_cards = materialize(card_status.filter("kept_because <> 'deleted'"))
    overwrite_table(
        bank[BANK_CARDS].join(remaining_cards, "card_id", "left_semi"),
        BANK_CARDS,
        target,
    )
    return remaining_cards


@writes_to_target
def delete_cards_by_id(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    requests: Sequence[tuple[int, int]] | None = None,
    today: date = CLOSING_DAY,
) -> DataFrame:
    """Apply all-or-nothing delete requests and report which cards block the rejected ones.

    ``requests`` holds ``(request_id, card_id)`` pairs; unknown cards are ignored. By default,
    each card number with a closed card forms one request for all cards with that number. Returns
    each request's cards with its outcome: ``deleted``, ``still_valid`` or ``referenced``.
    """
    bank = Bank(spark, source)
    if requests is None:
        requests_df = _build_closed_card_requests(bank[BANK_CARDS])
    else:
        requests_df = create_literal_df(
            spark, requests, request_id="long", card_id="long"
        )
    results = materialize(evaluate_card_delete_requests(bank, requests_df, today))
    deleted_cards = results.filter("outcome = 'deleted'")
    overwrite_table(
        bank[BANK_CARDS].join(deleted_cards, "card_id", "left_anti"), BANK_CARDS, target
    )
    return results


def _build_closed_card_requests(cards: DataFrame) -> DataFrame:
    """Build requests for cards sharing a closed card's number, keyed by their lowest card ID."""
    normalized_cards = cards.selectExpr(
        "card_id", "state", "replace(card_number, ' ', '') AS number"
    )
    card_numbers = normalized_cards.groupBy("number").agg(
        F.min("card_id").alias("request_id"),
        bool_or(col("state") == CLOSED).alias("closed"),
    )
    requested_cards = lookup_join(
        normalized_cards, card_numbers.filter("closed"), "number"
    )
    return materialize(requested_cards.select("request_id", "card_id"))


def _is_valid(today: date) -> Column:
    return col("validation_date") >= timestamp_ntz_literal(today)


def _delete_outcome(is_valid: Column, is_referenced: Column) -> Column:
    return first_matching_label(
        {"still_valid": is_valid, "referenced": is_referenced}, otherwise="deleted"
    )
