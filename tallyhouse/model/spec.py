"""Building blocks for declaring table schemas and constraints.

Parquet does not enforce constraints, so specs are plain metadata applied by the readers, writers,
checks and deletes.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
MONEY = DecimalType(19, 4)
MONEY_TOTAL = DecimalType(38, 4)
SMALLINT = ShortType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

NOW = object()
"""Sentinel for a column that defaults to the insert timestamp."""


@dataclass(frozen=True)
class Field:
    """A column definition. ``max_length`` counts code points and ignores trailing spaces."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    allowed: tuple[int, ...] = ()
    default: object = None


class OnDelete(Enum):
    """The referential action applied to a child row when its parent row is deleted."""

    RESTRICT = auto()
    CASCADE = auto()
    SET_NULL = auto()


@dataclass(frozen=True)
class ForeignKey:
    """Columns that reference the primary key of ``parent``.

    An ``implied`` foreign key follows transitively from the table's other foreign keys. Deletes
    apply it so that they also cover rows whose direct parent is missing, but checks skip it to
    avoid reporting the same orphan twice.
    """

    columns: tuple[str, ...]
    parent: TableSpec
    on_delete: OnDelete = OnDelete.RESTRICT
    implied: bool = False

    def keys_in(self, parent_df: DataFrame) -> DataFrame:
        """Select the primary key of ``parent_df``, renamed to the child's foreign key columns."""
        return parent_df.select(*self.parent.key).toDF(*self.columns)


@dataclass(frozen=True, eq=False, repr=False)
class TableSpec:
    """A table's schema, constraints and storage layout.

    Attributes:
        key: The primary key columns.
        identity: Whether the key is auto-generated on insert.
        redelivered: Whether redelivery can produce exact duplicate rows.
        unique: Text columns with a unique constraint, ignoring case and trailing spaces.
        partition_by: Partition columns, with one directory per value.
        sort_by: Columns by which each file is sorted, so that readers can skip pages.
    """

    name: str
    description: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    identity: bool = False
    redelivered: bool = False
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    def __repr__(self) -> str:
        return f"TableSpec({self.name!r})"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [field.name for field in self.fields if field.required]

    @property
    def inserted_at(self) -> str | None:
        """The name of the insert timestamp column, if any."""
        return next((field.name for field in self.fields if field.default is NOW), None)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields for reuse in another table spec."""
        return tuple(self.field(name) for name in names)

    def quarantine(self) -> TableSpec:
        """Return the spec of the quarantine table for this table's rejected rows."""
        return TableSpec(
            f"{self.name}_rejected",
            f"Rows of {self.name} that were set aside, each with the first rule that it breaks.",
            (*self.fields, Field("reason", TEXT, required=True)),
        )


Tables = Mapping[TableSpec, DataFrame]
"""DataFrames keyed by table spec: either a directory snapshot or a plain dict."""


def fields(**types: DataType) -> tuple[Field, ...]:
    """Build unconstrained fields from column names and types."""
    return tuple(Field(name, data_type) for name, data_type in types.items())
