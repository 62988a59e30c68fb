"""Bank data source, backed by either an export or the normalized tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.model.bank import (
    ACCOUNT_TYPES,
    ACCOUNTS,
    BANK_ACCOUNTS,
    BANK_CARDS,
    BANK_TRANSACTIONS,
    BANKS,
    CARDS,
    CLIENTS,
    CURRENCIES,
    HOLDERS,
    TRANSACTIONS,
)
from tallyhouse.model.spec import TableSpec
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.snapshot import Snapshot

# Maps each exported table to its normalized table, followed by the lookup tables to join to it.
_NORMALIZED_TABLES = {
    BANK_CARDS: (CARDS,),
    BANK_ACCOUNTS: (ACCOUNTS, BANKS, ACCOUNT_TYPES, CURRENCIES, CLIENTS, HOLDERS),
    BANK_TRANSACTIONS: (TRANSACTIONS, CURRENCIES),
}


class Bank(Snapshot):
    """Snapshot that denormalizes bank tables to the export schema, so jobs run on either layout."""

    def open(self, table: TableSpec) -> DataFrame:
        normalized_table, *lookup_tables = _NORMALIZED_TABLES.get(table, (table,))
        if (
            normalized_table is table
            or self.newest(table, normalized_table) is not normalized_table
        ):
            return super().open(table)
        df = self[normalized_table]
        for lookup in lookup_tables:
            new_columns = [name for name in lookup.columns if name not in df.columns]
            df = lookup_join(
                df, self[lookup].select(*lookup.key, *new_columns), lookup.key
            )
        return df.select(*table.columns)
