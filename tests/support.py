"""Helpers to build small exports, collect results, and read output tables without Spark.

All names, card numbers, national IDs and IBANs here are synthetic test data.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.model import bank, forum
from tallyhouse.model.spec import TableSpec

EXPORT_TABLES = (*forum.EXPORT, *bank.EXPORT)

START_TIME = datetime(2025, 12, 20)


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` minutes after ``START_TIME``."""
    return START_TIME + timedelta(minutes=minutes)


def user(id: int, **columns) -> dict:
    return {"id": id, "username": f"member{id}", **columns}


def community(id: int, **columns) -> dict:
    return {"id": id, "name": f"section{id}", **columns}


def make_flair(id: int, community_id: int, **columns) -> dict:
    return {"id": id, "community_id": community_id, **columns}


def post(id: int, user_id: int = 1, community_id: int = 1, **columns) -> dict:
    return {"id": id, "user_id": user_id, "community_id": community_id, **columns}


def make_comment(post_id: int, seq: int, user_id: int = 1, **columns) -> dict:
    return {"post_id": post_id, "seq": seq, "user_id": user_id, **columns}


def make_subscription(user_id: int, community_id: int, **columns) -> dict:
    return {"user_id": user_id, "community_id": community_id, **columns}


def make_vote(user_id: int, post_id: int, value: int | None = 1, **columns) -> dict:
    return {"user_id": user_id, "post_id": post_id, "value": value, **columns}


def make_call(
    event_id: int, op: str, called_at: datetime | None = None, **columns
) -> dict:
    """Return a call row; ``called_at`` defaults to ``event_id`` minutes after ``START_TIME``."""
    return {
        "event_id": event_id,
        "op": op,
        "called_at": called_at or at(event_id),
        **columns,
    }


def make_user_change(
    change_id: int, user_id: int | None, minute: float, **columns
) -> dict:
    return {
        "change_id": change_id,
        "user_id": user_id,
        "changed_at": at(minute),
        **columns,
    }


def make_card(card_id: int, expires: str = "2030-01-31", **columns) -> dict:
    return {
        "card_id": card_id,
        "card_number": f"{card_id:016}",
        "cvv": "000",
        "validation_date": datetime.fromisoformat(expires),
        "state": 1,
        **columns,
    }


def account(account_id: int, balance: str = "0", **columns) -> dict:
    return {
        "account_id": account_id,
        "iban": f"XX{account_id}",
        "balance": Decimal(balance),
        "bank_code": "BRANCH1",
        "bank_name": "Test bank",
        "branch_name": "Head office",
        "client_id": account_id,
        "first_name": "Ada",
        "last_name": "Tester",
        "national_id": f"ID{account_id}",
        "account_type": "current",
        "currency_code": "BGN",
        "card_id": 1,
        "state": 1,
        "opened_at": datetime(2024, 1, 1),
        **columns,
    }


def make_payment(
    transaction_id: int, account_id: int | None, amount: str | None, **columns
) -> dict:
    return {
        "transaction_id": transaction_id,
        "account_id": account_id,
        "receiver_iban": "ELSEWHERE",
        "amount": amount and Decimal(amount),
        "currency_code": "BGN",
        "created_on": START_TIME,
        "state": 1,
        **columns,
    }


def make_exchange_rate(
    currency_code: str | None,
    exchange_date: str | None,
    sell: float | None,
    buy: float | None,
) -> dict:
    return {
        "currency_code": currency_code,
        "exchange_date": exchange_date,
        "sell": sell,
        "buy": buy,
    }


def write_rows(path: Path, table: TableSpec, rows: Iterable[dict]) -> None:
    """Write one Parquet file; columns missing from a row are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema)), path
    )


def write_export(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all thirteen export files; tables that aren't passed are written empty."""
    assert set(tables) <= {table.name for table in EXPORT_TABLES}
    for table in EXPORT_TABLES:
        write_rows(folder / f"{table.name}.parquet", table, tables.get(table.name, ()))
    return str(folder)


def read_export(folder: str | Path) -> dict[str, list[dict]]:
    """Return the rows of all thirteen export files, keyed by table name."""
    names = (table.name for table in EXPORT_TABLES)
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() for name in names
    }


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows as tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def read_sorted_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    """Read a Parquet table as sorted tuples, optionally selecting only ``columns``."""
    table = pq.read_table(
        f"{folder}/{table_name}.parquet", columns=list(columns) or None
    )
    return sort_rows(row.values() for row in table.to_pylist())


def list_table_names(folder: str) -> set[str]:
    """Return the names of the tables in a folder."""
    return {path.stem for path in Path(folder).glob("*.parquet")}


def create_duckdb_connection(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each export file."""
    connection = duckdb.connect()
    for table in EXPORT_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{folder}/{table.name}.parquet'"
        )
    return connection
