"""Test license scanning against brute-force rule matching. The notices are synthetic."""

import re

import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.license_rules import CONFIDENCE, PLAIN_PHRASE_RULES, RULES
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.corpus import alphanumeric_words, create_documents_df
from tests.support import sort_rows, collect_sorted_rows

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: Apache-2.0": ["apache-2"],
    "SPDX-License-Identifier: Homemade-1.0": ["unknown"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "the GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License, version 3, or the GPL": ["agpl-3", "gpl"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc-sa",
    ],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "This is not licensed under the MIT license but the 3-clause BSD license.": [
        "bsd-3-clause"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Tous droits réservés": ["all-rights-reserved"],
    "Er kommt mit der Bahn; submit licenses to the general.": [],
}


def detect_licenses_brute_force(text):
    """Match every rule at every word offset, then compare detections pairwise for suppression."""
    normalized = f" {' '.join(alphanumeric_words(text))} "
    detections = [
        (
            first_word := normalized.count(" ", 0, match.start()),
            first_word + match[1].count(" "),
            rule_index,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f" (?=({rule.pattern}) )", normalized)
    ]

    def suppresses(hit, other):
        priority = RULES[hit[2]].priority
        other_priority = RULES[other[2]].priority
        if priority != other_priority:
            return (
                priority < other_priority and hit[0] <= other[1] and other[0] <= hit[1]
            )
        return (
            hit[0] <= other[0]
            and other[1] <= hit[1]
            and (hit[:2] != other[:2] or hit < other)
        )

    return sorted(
        (*hit, RULES[hit[2]].label, any(suppresses(other, hit) for other in detections))
        for hit in detections
    )


@pytest.fixture(scope="module")
def scanned(spark):
    texts = [*NOTICES, " ".join(NOTICES) * 2, "cc by nc " * 20_000]
    return {
        texts[row.doc_id]: row
        for row in scan_licenses(create_documents_df(spark, texts)).collect()
    }


def test_every_rule_pattern_requires_its_keyword():
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 250
    for rule in RULES:
        top_level_pattern = re.sub(
            r"\((?:[^()]|\([^()]*\))*\)(?:[?+]|\{.*?\}\??)?", " ", rule.pattern
        )
        assert "|" not in top_level_pattern
        assert rule.keyword in top_level_pattern.split(), rule


@pytest.mark.parametrize("notice", NOTICES)
def test_reports_most_specific_license(scanned, notice):
    assert scanned[notice].labels == NOTICES[notice]


def test_prefiltered_windowed_scan_matches_brute_force(scanned):
    for text, row in scanned.items():
        if len(text) < 10_000:
            assert list(map(tuple, row.detections)) == detect_licenses_brute_force(text)
        else:
            assert [hit.first_word for hit in row.detections] == list(
                range(0, 60_000, 3)
            )


def test_report_counts_plain_phrase_matches_even_when_suppressed(
    spark, corpus, documents
):
    keywords = {rule.keyword for rule in RULES}

    def build_expected_row(row):
        words = alphanumeric_words(row["text"])
        detections = (
            detect_licenses_brute_force(row["text"])
            if keywords.intersection(words)
            else []
        )
        plain_hits = [hit for hit in detections if RULES[hit[2]] in PLAIN_PHRASE_RULES]
        unsuppressed_hits = [hit for hit in detections if not hit[4] and hit[3]]
        starts = [hit[0] for hit in plain_hits] or [None]
        hit_groups = (plain_hits, plain_hits + unsuppressed_hits)
        labels = (",".join(sorted({hit[3] for hit in group})) for group in hit_groups)
        score = max(
            (CONFIDENCE[RULES[hit[2]].priority] for hit in unsuppressed_hits), default=0
        )
        return (
            row["doc_id"],
            len(words),
            len(plain_hits),
            starts[0],
            starts[-1],
            *labels,
            score,
        )

    assert collect_sorted_rows(jobs.license_scan(spark, corpus)) == sort_rows(
        map(build_expected_row, documents)
    )
