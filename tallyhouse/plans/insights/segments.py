"""Account segmentation by payment activity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    count_distinct,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
    to_date,
)

from tallyhouse.functions.text import folded
from tallyhouse.model.bank import BANK_ACCOUNTS, BANK_TRANSACTIONS, CLOSING_DAY
from tallyhouse.plans.bank.transfers import booked
from tallyhouse.sources.bank import Bank
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.targets import Source


def compute_payment_features(
    transactions: DataFrame, accounts: DataFrame, today: date
) -> DataFrame:
    """Return each paying account's booked ``payments``, distinct ``payees`` and ``idle_days``."""
    dated_payments = booked(transactions).filter("created_on IS NOT NULL")
    payee = folded("receiver_iban").alias("payee")
    idle_days = datediff(lit(today), to_date(F.max("created_on")))
    return (
        dated_payments.select("transaction_id", "account_id", "created_on", payee)
        .distinct()
        .groupBy("account_id")
        .agg(
            count("*").alias("payments"),
            count_distinct("payee").alias("payees"),
            greatest(idle_days, lit(0)).alias("idle_days"),
        )
        .join(accounts.select("account_id").distinct(), "account_id")
    )


def cluster_by_counts(
    df: DataFrame, count_cols: Sequence[str], segments: int, seed: int
) -> DataFrame:
    """Add a ``segment`` using k-means on the standardized logs of non-negative ``count_cols``.

    The log transform prevents a few high-volume outliers from each forming their own segment.
    """
    log_cols = [log1p(name) for name in count_cols]
    stats = df.agg(*(struct(avg(col), stddev_pop(col)) for col in log_cols)).first()
    if not any(stddev for _, stddev in stats):
        return df.withColumn("segment", lit(0))
    standardized = [
        (col - mean) / (stddev or 1) for col, (mean, stddev) in zip(log_cols, stats)
    ]
    features = df.withColumn("features", array_to_vector(array(*standardized)))
    model = KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment").fit(
        features
    )
    return model.transform(features).drop("features")


def segment_accounts(
    spark: SparkSession,
    source: Source,
    today: date = CLOSING_DAY,
    segments: int = 5,
    seed: int = 42,
) -> DataFrame:
    """Cluster paying accounts by payment frequency, number of distinct payees and recency."""
    bank = Bank(spark, source)
    features = materialize(
        compute_payment_features(bank[BANK_TRANSACTIONS], bank[BANK_ACCOUNTS], today)
    )
    return cluster_by_counts(
        features, ["payments", "payees", "idle_days"], segments, seed
    )
