"""Test line deduplication against a brute-force edit distance check of all earlier lines."""

import random

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.lines import dedup_lines
from tests.llm.corpus import (
    make_document,
    edit_distance,
    create_documents_df,
    write_corpus,
)
from tests.support import sort_rows, collect_sorted_rows


@pytest.mark.parametrize("max_edits, min_chars", [(0, 3), (1, 1), (2, 4)])
def test_removes_only_near_duplicates_of_earlier_lines(
    shuffling_spark, max_edits, min_chars
):
    rng = random.Random(max_edits)

    def apply_random_edits(line):
        for _ in range(rng.randrange(5)):
            pos = rng.randrange(len(line) + 1)
            line = (
                line[:pos]
                + rng.choice(["", "a", "é", "🙂"])
                + line[pos + rng.randrange(2) :]
            )
        return line

    originals = ["".join(rng.choices("abé🙂", k=rng.randrange(16))) for _ in range(60)]
    texts = [
        [apply_random_edits(rng.choice(originals)) for _ in range(5)] for _ in range(50)
    ]

    expected, seen = [], set()
    for doc_id, lines in enumerate(texts):
        removed = []
        for line_index, line in ((i, line) for i, line in enumerate(lines) if line):
            candidates = (
                other for other in seen if min(len(line), len(other)) >= min_chars
            )
            if line in seen or any(
                edit_distance(line, other) <= max_edits for other in candidates
            ):
                removed.append(line_index)
            seen.add(line)
        deduped_text = "\n".join(
            line for line_index, line in enumerate(lines) if line_index not in removed
        )
        expected.append((doc_id, deduped_text, 5, len(removed), removed))

    documents_df = create_documents_df(shuffling_spark, map("\n".join, texts))
    assert (
        collect_sorted_rows(dedup_lines(documents_df, max_edits, min_chars)) == expected
    )


def test_short_lines_require_exact_match_and_blank_lines_are_preserved(spark, tmp_path):
    # The page texts are synthetic.
    first_page = "Advertisement\n\n版权所有\nPage 1\n}"
    cases = [
        (1, first_page, first_page, 5, 0),
        (2, " Advertisement\r\n\n \t\nPage 2\n版权所有\n}", "\n \t\nPage 2", 6, 3),
        (3, "Read more\n \t\nRead more\nAdvertisement", "Read more\n \t", 4, 2),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[make_document(*case[:2]) for case in cases]
    )
    expected = [(doc_id, *result) for doc_id, _, *result in cases]
    assert collect_sorted_rows(jobs.line_dedup(spark, corpus_dir)) == expected


def test_handles_edge_case_rows_large_clusters_and_long_lines(spark, tmp_path):
    footer = "Subscribe to our newsletter"
    long_line = "".join(random.Random(0).choices("abc", k=60_000))
    page_lines = [f"You are reading page {chr(0x4E00 + i)}" for i in range(2000)]
    cases = [
        (
            None,
            f"The very first line\n{footer}",
            f"The very first line\n{footer}",
            2,
            0,
        ),
        (1, f"Short\n\n  {footer}!\r\nShort\n", "Short\n\n", 5, 2),
        *[(2, "The line of a repeated row", "The line of a repeated row", 1, 0)] * 2,
        (2, footer, "", 1, 1),
        (3, None, None, 0, 0),
        (4, "", "", 1, 0),
        (
            5,
            f"{long_line}\n{long_line[:-9]}x{long_line[-9:]}\nxy{long_line}",
            f"{long_line}\nxy{long_line}",
            3,
            1,
        ),
        (6, "\n".join(page_lines), page_lines[0], 2000, 1999),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[make_document(*case[:2]) for case in cases]
    )
    expected = sort_rows((doc_id, *result) for doc_id, _, *result in cases)
    assert collect_sorted_rows(jobs.line_dedup(spark, corpus_dir)) == expected
