"""Test corpus builders and pure-Python reference implementations for validating the operators.

All texts are synthetic test data, and some are intentionally corrupted.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Columns that no operator should read, named to collide with the columns that operators create.
CONFLICTING_COLUMN_NAMES = (
    "key row rest place size copies repeat origin line node score held_out position a.b"
)

_EXTRA_FIELDS = [
    *((name, pa.string()) for name in CONFLICTING_COLUMN_NAMES.split()),
    ("tags", pa.map_("string", "int8")),
]

SCHEMAS = {
    "documents": pa.schema(
        [
            ("doc_id", "int64"),
            *((name, "string") for name in ("text", "lang", "source")),
            *_EXTRA_FIELDS,
        ]
    ),
    "benchmark": pa.schema([("item_id", "int64"), ("text", "string"), *_EXTRA_FIELDS]),
    "embeddings": pa.schema(
        [
            ("vec_id", "int64"),
            ("embedding", pa.list_(pa.float32())),
            ("label", "int32"),
            *_EXTRA_FIELDS,
        ]
    ),
}


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> dict:
    extra_fields = dict.fromkeys(CONFLICTING_COLUMN_NAMES.split(), "extra") | {
        "tags": [("tag", 1)]
    }
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        **extra_fields,
    }


def write_corpus(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the three corpus tables as Parquet. Omitted tables are written with no rows."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(list(tables.get(name, ())), schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def create_documents_df(spark, texts: Iterable[str | None]):
    """Return a documents DataFrame for the texts, with sequential IDs starting at 0."""
    return spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    ).coalesce(2)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def assign_fold(doc_id: int | None, num_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


def find_connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[list[int]]:
    """Return the connected component of each of the ``num_nodes`` nodes."""
    components: dict[int, list[int]] = {}
    for start in (node for node in range(num_nodes) if node not in components):
        component = components[start] = [start]
        for node in component:
            for other in (
                other for other in range(num_nodes) if other not in components
            ):
                if has_edge(node, other):
                    component.append(other)
                    components[other] = component
    return [components[node] for node in range(num_nodes)]


def edit_distance(left: Sequence, right: Sequence) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_item != right_item),
                )
            )
    return row[-1]
