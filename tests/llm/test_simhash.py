"""Test SimHash components against a pairwise comparison of bit-by-bit reference fingerprints."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm import jobs
from tallyhouse.llm.simhash import link_fingerprints
from tests.llm.corpus import find_connected_components, spaced_words
from tests.plans import PlanRecorder
from tests.support import sort_rows, collect_sorted_rows


def compute_reference_simhash(text):
    words = spaced_words(text)
    shingles = (
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    )
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int("".join(bits) or "0", 2)


def test_components_match_brute_force(spark, corpus, documents):
    fingerprints = [compute_reference_simhash(row["text"]) for row in documents]
    components = find_connected_components(
        len(fingerprints),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= 3,
    )
    ids = [row["doc_id"] for row in documents]
    component_ids = [
        min(ids[member] for member in component if ids[member] is not None)
        for component in components
    ]
    actual = collect_sorted_rows(
        jobs.simhash_duplicates(spark, corpus), "doc_id", "fingerprint", "component_id"
    )
    assert actual == sort_rows(
        zip(ids, (f"{value:016x}" for value in fingerprints), component_ids)
    )


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_links_within_hamming_distance_regardless_of_bit_positions(
    shuffling_spark, distance
):
    rng = random.Random(distance)

    def flip_random_bits(value, count, bits=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(bits, count))

    originals = [rng.getrandbits(64) for _ in range(150)]
    near_duplicates = [
        flip_random_bits(original, rng.randint(1, distance + 1))
        for original in originals
    ]
    dense_cluster = [
        flip_random_bits(flip_random_bits(originals[0], 5, range(24)), 1, range(60, 64))
        for _ in range(300)
    ]
    fingerprints = list(
        {*originals, *near_duplicates, *dense_cluster, 0, 2**63, 2**64 - 1}
    )
    signed = [int.from_bytes(value.to_bytes(8), signed=True) for value in fingerprints]

    fingerprints_df = shuffling_spark.createDataFrame(zip(signed), "fingerprint long")
    edges = {
        frozenset(edge)
        for edge in link_fingerprints(fingerprints_df, distance, tile_size=16).collect()
    }
    actual = find_connected_components(
        len(fingerprints), lambda i, j: {signed[i], signed[j]} in edges
    )
    expected = find_connected_components(
        len(fingerprints),
        lambda i, j: (fingerprints[i] ^ fingerprints[j]).bit_count() <= distance,
    )
    assert list(map(set, actual)) == list(map(set, expected))


def test_tiles_are_not_broadcast_despite_small_size_estimate(
    spark, corpus, monkeypatch
):
    *_, plans = PlanRecorder(monkeypatch).run(jobs.simhash_duplicates, spark, corpus)
    assert set(re.findall(r"(\w+Join) \[[^\]]*other_tile#", plans)) == {"SortMergeJoin"}


def test_joins_documents_to_components_without_broadcast(spark, corpus, capsys):
    jobs.simhash_duplicates(spark, corpus).explain()
    assert re.findall(r"\w+Join", capsys.readouterr().out) == ["SortMergeJoin"]
