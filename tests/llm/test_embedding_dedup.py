"""Test NN-descent deduplication against a brute-force pairwise comparison."""

import numpy as np
import pytest

from tallyhouse.llm import dense_groups, embedding_dedup, jobs
from tallyhouse.llm.embedding_dedup import link_embeddings
from tallyhouse.llm.nn_descent import NNDescentConfig, has_converged
from tests.llm.corpus import find_connected_components, write_corpus
from tests.support import sort_rows, collect_sorted_rows


def generate_clustered_vectors(rng, sizes, noise):
    centroids = rng.standard_normal((len(sizes), 32)).repeat(sizes, axis=0)
    return (centroids + noise * rng.standard_normal(centroids.shape)).astype(np.float32)


def build_adjacency_matrix(vectors, labels):
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    same_label = np.equal.outer(labels, labels)
    return (
        (normalized @ normalized.T >= 0.93)
        & same_label
        & ~np.eye(len(vectors), dtype=bool)
    )


def test_links_and_components_match_brute_force(shuffling_spark, tmp_path, monkeypatch):
    monkeypatch.setattr(dense_groups, "TILE_SIZE", 50)
    rng = np.random.default_rng(1)
    angles = np.arange(6) * 0.3
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 30))
    )
    clusters = [
        generate_clustered_vectors(rng, [1] * 150 + [2] * 20 + [12, 25, 130], 0.1),
        generate_clustered_vectors(rng, [90], 0.24),
    ]
    vectors = np.vstack(
        [*clusters, generate_clustered_vectors(rng, [200, 2], 0), chain]
    ).astype(np.float32)
    labels = [0] * (len(vectors) - 7) + [1] * 7
    ids = [*rng.permutation(len(vectors)).tolist()]
    ids[-20] = ids[-21]

    adjacency = build_adjacency_matrix(vectors, labels)
    components = find_connected_components(len(ids), lambda i, j: adjacency[i, j])
    component_ids = [
        min(ids[member] for member in component) for component in components
    ]
    expected = list(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            component_ids,
            np.equal(ids, component_ids).tolist(),
        )
    )

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    singletons = [(vector, 0) for vector in [*invalid_vectors, [1.0, 2.0]]] + [
        (vectors[0].tolist(), None)
    ] * 2
    singletons = [(-1 - i, *singleton) for i, singleton in enumerate(singletons)]
    singletons.append((None, vectors[0].tolist(), 0))
    expected += [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]

    rows = [*zip(ids, vectors.tolist(), labels), *singletons]
    records = (dict(zip(["vec_id", "embedding", "label"], row)) for row in rows)
    result_df = jobs.embedding_duplicates(
        shuffling_spark, write_corpus(tmp_path, embeddings=records)
    )
    assert collect_sorted_rows(result_df) == sort_rows((*row, 1.0) for row in expected)


def test_audit_retries_with_more_seeds_until_recall_target_is_met(spark, caplog):
    vectors = generate_clustered_vectors(np.random.default_rng(2), [2] * 450, 0.25)
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    actual = link_embeddings(
        embeddings_df, NNDescentConfig(neighbours=2, tables=2, bucket_size=64), 0.9
    ).collect()

    recall = (
        sum(row.n_links for row in actual)
        / build_adjacency_matrix(vectors, [0] * len(rows)).sum()
    )
    assert "recall of only" in caplog.text
    assert 0.9 <= recall == pytest.approx(actual[0].recall)


def create_embeddings_df(spark, vectors):
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )


def stub_neighbor_search(monkeypatch, pairs, saturated_ids):
    """Stub the nearest-neighbor search to return only the given ID pairs."""

    def fake_descend(points_df, *_):
        node_by_id = dict(points_df.select("first_id", "node").collect())
        rows = [
            (node_by_id[src], node_by_id[dst], True, src in saturated_ids, False)
            for src, dst in pairs
        ]
        schema = "node long, neighbour long, is_link boolean, saturated boolean, fresh boolean"
        return points_df.sparkSession.createDataFrame(rows, schema).localCheckpoint()

    monkeypatch.setattr(embedding_dedup, "descend", fake_descend)


def test_recovers_links_missed_by_search_near_dense_groups(spark, monkeypatch):
    monkeypatch.setattr(dense_groups, "TILE_SIZE", 16)
    group_angles = np.linspace(0, 0.1, 40)
    angles = np.array(
        [
            *group_angles,
            *(group_angles + 0.46),
            *(group_angles + 1.28),
            -0.37,
            -0.36,
            0.92,
            0.92,
            3,
        ]
    )
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    stub_neighbor_search(
        monkeypatch, [(i, i - 1) for i in range(120) if i % 40], range(120)
    )

    degrees = build_adjacency_matrix(vectors, [0] * len(vectors)).sum(axis=1).tolist()
    expected = [(i, degree, 0 if degree else i) for i, degree in enumerate(degrees)]
    result_df = link_embeddings(create_embeddings_df(spark, vectors), attempts=1)
    assert (
        collect_sorted_rows(result_df.select("vec_id", "n_links", "component_id"))
        == expected
    )


def test_audit_detects_rare_missed_links_outside_dense_group(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "AUDIT_POINTS", 40)
    vectors = generate_clustered_vectors(
        np.random.default_rng(5), [300] + [2] * 4 + [1] * 200, 0.05
    )
    stub_neighbor_search(
        monkeypatch, [(i, i - 1) for i in [*range(1, 300), 301]], range(300)
    )
    assert (
        link_embeddings(create_embeddings_df(spark, vectors), attempts=1).first().recall
        == 0.25
    )


def test_recall_is_null_when_audit_finds_no_links(spark):
    result_df = link_embeddings(create_embeddings_df(spark, np.eye(5)))
    assert collect_sorted_rows(result_df) == [(i, 0, i, True, None) for i in range(5)]


def test_saturated_neighbor_lists_do_not_cause_early_convergence(spark):
    neighbors_df = spark.range(5000).selectExpr(
        "true AS is_link", "id > 9 AS saturated", "id < 5 fresh"
    )
    assert not neighbors_df.agg(has_converged(NNDescentConfig())).first()[0]
    assert (
        neighbors_df.filter("NOT fresh")
        .agg(has_converged(NNDescentConfig()))
        .first()[0]
    )


def count_links_in_single_group(spark, vectors):
    rows = [(0, node, vector, 2) for node, vector in enumerate(vectors.tolist())]
    schema = "component long, node long, embedding array<double>, copies long"
    return collect_sorted_rows(
        dense_groups.count_links(spark.createDataFrame(rows, schema), 0.93)
    )


def test_links_across_core_and_rings_are_counted_once(shuffling_spark, monkeypatch):
    monkeypatch.setattr(dense_groups, "TILE_SIZE", 20)
    angles = np.random.default_rng(3).normal(0, 0.9, 400)
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    degrees = build_adjacency_matrix(vectors, [0] * 400).sum(axis=1).tolist()
    expected = [(node, degree, 2 * degree) for node, degree in enumerate(degrees)]
    assert count_links_in_single_group(shuffling_spark, vectors) == expected


def test_tight_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    original_tile_pairs = dense_groups._tile_pairs
    pair_counts = []

    def spy_tile_pairs(tiled_df):
        pair_counts.append(original_tile_pairs(tiled_df).count())
        return original_tile_pairs(tiled_df)

    monkeypatch.setattr(dense_groups, "_tile_pairs", spy_tile_pairs)
    actual = count_links_in_single_group(
        spark, generate_clustered_vectors(np.random.default_rng(4), [5000], 0.05)
    )
    assert actual == [(node, 4999, 9998) for node in range(5000)]
    assert pair_counts == [0]
