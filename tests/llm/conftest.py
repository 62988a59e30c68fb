"""Corpus fixtures shared by all operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_document, write_corpus


@pytest.fixture(scope="session")
def benchmark(data_root) -> list[dict]:
    """Return the smallest benchmark plus synthetic short, empty, duplicate and null-ID items."""
    items = pq.read_table(data_root / "sf0.001" / "benchmark.parquet").to_pylist()
    texts = ["Quokka zebra?", None, "", "?!", "la " * 12, items[0]["text"]]
    edge_cases = [
        {"item_id": 1000 + index, "text": text} for index, text in enumerate(texts)
    ]
    return [*items, *edge_cases, items[1], {"item_id": None, "text": "nameless item"}]


@pytest.fixture(scope="session")
def documents(data_root, benchmark) -> list[dict]:
    """Return the smallest documents table plus synthetic edge-case rows."""
    base_rows = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    rows = [
        make_document(row["doc_id"], row["text"], row["lang"], row["source"])
        for row in base_rows
    ]
    english_texts = [
        row["text"] for row in rows if row["lang"] == "en" and len(row["text"]) > 900
    ]
    texts = [
        *(
            None,
            "",
            " \t\n\x0b\x0c\r",
            "12 34 %",
            "one",
            "Two words",
            "ÀÉ İ K no break 🙂\x00",
        ),
        " ".join(english_texts)
        + " Released under the MIT License. "
        + benchmark[3]["text"],
        "x" * 70_000,
        f"{benchmark[0]['text'].upper()} and {benchmark[1]['text'][:150]}",
        "The QUOKKA, zebra; a nameless item. " + "la " * 30,
        "ends in quokka",
        "zebra begins this one",
        "CC BY-NC-SA, cc by nc\nnot released under the MIT license; Apache License, Version 2.0",
    ]
    rows += [make_document(2**40 + index, text) for index, text in enumerate(texts)]
    rows += [
        make_document(None, english_texts[0]),
        make_document(None, None, None, None),
    ]
    rows += [make_document(-5, "a b", lang=None), make_document(901, "", source="void")]
    rows += [make_document(3, "Another text under an id that is taken.", source=None)]
    rows += [make_document(900, english_texts[1] + " extra", source="Ünique")]
    return rows + [rows[7]] * 3


@pytest.fixture(scope="session")
def corpus(tmp_path_factory, documents, benchmark) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), documents=documents, benchmark=benchmark
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no_corpus"))
