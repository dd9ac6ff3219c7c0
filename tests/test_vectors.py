"""Tests that check nearest-neighbour search against brute force and PCA against the exact covariance matrix."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.functions.nearest import TopKNeighbours
from tallyhouse.functions.quantisers import ranking_distances
from tallyhouse.operators import directions, neighbours
from tallyhouse.operators.directions import Summary
from tallyhouse.operators.lanes import map_lanes
from tallyhouse.operators.neighbours import nearest_neighbours
from tallyhouse.operators.shortlists import IndexScan
from tallyhouse.operators.vector_index import VectorIndex, build_vector_index
from tallyhouse.plans.catalogue.embeddings import label_axes, similar_vectors
from tallyhouse.sources.catalog import read_table
from tallyhouse.sources.stored import StoredTable
from tallyhouse.sources.workspace import materialize
from tests.support import write_input_file, collect_rows, settings


def read_valid_vectors(data_dir):
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    vectors = (
        (row["vec_id"], row["label"], np.array(row["embedding"] or [], float))
        for row in rows
    )
    return [row for row in vectors if len(row[2]) and np.isfinite(row[2]).all()]


def write_embeddings(data_dir, vectors, n_files=1, label_fn=lambda vec_id: None):
    rows = [
        {"vec_id": n, "embedding": list(vector), "label": label_fn(n)}
        for n, vector in enumerate(vectors)
    ]
    return [
        write_input_file(data_dir, "embeddings", rows[file_index::n_files])
        for file_index in range(n_files)
    ][0]


def validate_and_compute_recall(result_df, data_dir, k=10):
    """Assert that each neighbour list is complete, sorted and has exact similarities, then return recall@k."""
    vectors_by_dim = defaultdict(dict)
    neighbours_by_id = defaultdict(list)
    hits = []
    for vec_id, _, vector in read_valid_vectors(data_dir):
        if vector.any():
            vectors_by_dim[len(vector)][vec_id] = vector / np.linalg.norm(vector)
    for vec_id, *entry in sorted(collect_rows(result_df)):
        neighbours_by_id[vec_id].append(entry)
    for unit_vectors in vectors_by_dim.values():
        matrix, row_index = np.stack(list(unit_vectors.values())), {
            vec_id: n for n, vec_id in enumerate(unit_vectors)
        }
        for vec_id, unit_vector in unit_vectors.items():
            actual, cosines = neighbours_by_id.pop(vec_id, []), matrix @ unit_vector
            cosines[row_index[vec_id]] = -np.inf
            assert [rank for rank, _, _ in actual] == list(
                range(1, min(k + 1, len(unit_vectors)))
            )
            assert actual == sorted(actual, key=lambda entry: (-entry[2], entry[1]))
            assert len({neighbour_id for _, neighbour_id, _ in actual}) == len(actual)
            assert all(
                abs(similarity - cosines[row_index[neighbour_id]]) < 1e-9
                for _, neighbour_id, similarity in actual
            )
            hits += [
                (cosines > similarity + 1e-5).sum() < k for _, _, similarity in actual
            ]
    assert not neighbours_by_id
    return np.mean(hits)


def build_index(spark, data_dir, **options):
    vectors_df = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return VectorIndex.open(
        materialize(build_vector_index(vectors_df, **options), "test")
    )


def test_sample_is_fully_indexed_and_reported_recall_matches_actual(
    spark, samples, tmp_path
):
    recall = validate_and_compute_recall(
        similar_vectors(spark, str(samples / "sf0.1"), str(tmp_path)), samples / "sf0.1"
    )
    [search_stats] = StoredTable(spark, f"{tmp_path}/searches").read().collect()
    assert (
        recall >= 0.93
        and search_stats.recall == pytest.approx(recall, abs=0.02)
        and search_stats.probed_share < 1
    )
    assert (
        VectorIndex.open(StoredTable(spark, f"{tmp_path}/index").read()).entries.count()
        == 2000
    )


def test_clustered_vectors_with_many_duplicates_need_few_probes(
    spark, as_if_large, tmp_path
):
    rng = np.random.default_rng(0)
    clustered = (
        rng.normal(size=(60, 15)).repeat(50, axis=0) + rng.normal(size=(3000, 15)) / 5
    )
    data_dir = write_embeddings(
        tmp_path,
        [*clustered, *[clustered[0]] * 1500, *rng.normal(size=(30, 4))],
        n_files=3,
    )
    result = nearest_neighbours(
        build_index(spark, data_dir, max_training_values=30_000),
        k=10,
        shard_bytes=1_200,
    )
    assert (
        validate_and_compute_recall(result.rows, data_dir) >= 0.93
        and result.probed_share < 0.1
    )


def test_search_is_widened_when_recall_is_below_target(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbours, "_share_to_probe", lambda *_: 0.0)
    data_dir = write_embeddings(
        tmp_path, np.random.default_rng(1).normal(size=(400, 32))
    )
    result = nearest_neighbours(build_index(spark, data_dir), k=10)
    assert (
        result.shortlist > 33
        and validate_and_compute_recall(result.rows, data_dir) >= 0.93
    )


def test_full_query_set_is_searched_once_regardless_of_widening(
    spark, tmp_path, monkeypatch
):
    query_counts = []
    original_shortlists = IndexScan.shortlists

    def spy_shortlists(scan, queries_df, *args):
        query_counts.append(queries_df.count())
        return original_shortlists(scan, queries_df, *args)

    monkeypatch.setattr(IndexScan, "shortlists", spy_shortlists)
    monkeypatch.setattr(neighbours, "_share_to_probe", lambda *_: 0.5)
    data_dir = write_embeddings(
        tmp_path, np.random.default_rng(4).normal(size=(600, 64))
    )
    result = nearest_neighbours(build_index(spark, data_dir), k=10)
    assert (
        result.shortlist > 33
        and validate_and_compute_recall(result.rows, data_dir) >= 0.93
    )
    assert set(query_counts[:-1]) == {200} and query_counts[-1] == 600


def test_lane_count_depends_on_probe_count_not_shuffle_partitions(spark):
    entries_df = spark.range(100_000).selectExpr("id % 3 AS shard", "id AS vec_id")
    probes_df = spark.range(60_000).selectExpr(
        "bigint(id < 5) AS shard", "string(id) AS digest"
    )

    def summarise_lane(shard_entries, batches):
        ids = shard_entries["vec_id"].to_numpy()
        shards = np.concatenate([batch["shard"].to_numpy() for batch in batches])
        [shard] = np.unique(shards)
        is_shard_complete = np.array_equal(np.sort(ids), np.arange(shard, 100_000, 3))
        yield pa.record_batch(
            {"n_visits": [len(shards)], "is_whole": [is_shard_complete]}
        )

    for max_probes_per_lane in (60_000, 4_000):
        with settings(spark, {"spark.sql.shuffle.partitions": "500"}):
            lanes = map_lanes(
                probes_df,
                entries_df,
                summarise_lane,
                "n_visits bigint, is_whole boolean",
                max_probes_per_lane,
            ).collect()
        assert all(
            lane.is_whole and lane.n_visits < 1.1 * max_probes_per_lane
            for lane in lanes
        )
        assert sum(lane.n_visits for lane in lanes) == 60_000
        assert len(lanes) <= 1 + max(
            spark.sparkContext.defaultParallelism, 60_000 // max_probes_per_lane
        )


@pytest.mark.parametrize("size", [1, 33, 4000])
def test_incremental_top_k_matches_full_sort(size):
    rng = np.random.default_rng(size)
    # Small integers give exact distances of both signs, and many ties.
    queries, candidates = (
        rng.integers(-2, 3, (n, 5)).astype(np.float32) for n in (400, 3000)
    )
    top_k = TopKNeighbours(queries, size)
    all_distances = np.full((400, 3000), np.inf)
    for candidate_indices in np.split(
        np.arange(3000), [1, 20, 1500, *range(1540, 3000, 40)]
    ):
        query_indices = np.flatnonzero(rng.random(400) < 0.7)
        top_k.offer(query_indices, candidates[candidate_indices], candidate_indices[0])
        all_distances[np.ix_(query_indices, candidate_indices)] = ranking_distances(
            queries[query_indices], candidates[candidate_indices]
        )
    actual_distances, actual_indices = top_k.result()
    expected_indices = np.argsort(all_distances, axis=1, kind="stable")[:, :size]
    expected_distances = np.take_along_axis(all_distances, expected_indices, axis=1)
    assert np.array_equal(actual_distances[:, :3000], expected_distances)
    assert np.array_equal(
        actual_indices[np.isfinite(actual_distances)],
        expected_indices[np.isfinite(expected_distances)],
    )


def test_search_supports_external_query_vectors(spark, samples):
    data_dir = str(samples / "sf0.01")
    rng = np.random.default_rng(3)
    ids, _, indexed_vectors = map(np.array, zip(*read_valid_vectors(data_dir)))
    queries = [indexed_vectors[7], *rng.normal(size=(99, 64))]
    rows = [(n, vector.tolist()) for n, vector in enumerate(queries)] + [
        (100, [1.0]),
        (101, None),
    ]
    result = nearest_neighbours(
        build_index(spark, data_dir),
        5,
        spark.createDataFrame(rows, "id int, v array<double>"),
    )
    cosines = (
        np.stack(queries) @ indexed_vectors.T / np.linalg.norm(indexed_vectors, axis=1)
    )
    expected = {
        (n, neighbour_id)
        for n, query_cosines in enumerate(cosines)
        for neighbour_id in ids[np.argsort(-query_cosines)[:5]]
    }
    pairs = collect_rows(result.rows.select("vec_id", "neighbour_id"))
    assert (
        len(pairs) == 500
        and (0, ids[7]) in pairs
        and len(expected.intersection(pairs)) >= 0.92 * 500
    )


def test_search_handles_edge_case_vectors_of_mixed_dimensions(spark, awkward):
    assert validate_and_compute_recall(similar_vectors(spark, awkward), awkward) == 1


def assert_principal_components(result_df, data_dir):
    vectors_by_group = defaultdict(list)
    rows_by_group = defaultdict(list)
    for _, label, vector in read_valid_vectors(data_dir):
        vectors_by_group[label, len(vector)].append(vector)
    for label, n_dims, *rest in collect_rows(result_df):
        rows_by_group[label, n_dims].append(rest)
    assert rows_by_group.keys() == {
        group for group, vectors in vectors_by_group.items() if len(vectors) > 1
    }
    for (label, n_dims), rows in rows_by_group.items():
        vectors = np.stack(vectors_by_group[label, n_dims])
        n_components = min(5, n_dims, len(vectors) - 1)
        covariance = np.atleast_2d(np.cov(vectors.T))
        actual = np.array(sorted(rows)).reshape(n_components, n_dims, -1)
        components = actual[:, :, -1]
        top_eigenvalues = np.linalg.eigvalsh(covariance)[::-1][:n_components]
        assert actual[-1, -1, :4] == pytest.approx(
            [n_components, n_dims, len(vectors), np.trace(covariance)]
        )
        assert components @ components.T == pytest.approx(
            np.eye(n_components), abs=1e-9
        )
        for variances in (
            actual[:, 0, -2],
            np.diag(components @ covariance @ components.T),
        ):
            assert variances == pytest.approx(
                top_eigenvalues, abs=5e-5 * np.trace(covariance) + 1e-12
            )


def test_principal_components_of_sample_and_edge_case_vectors(spark, samples, awkward):
    for data_dir in (str(samples / "sf0.01"), awkward):
        assert_principal_components(label_axes(spark, data_dir), data_dir)


def test_skewed_label_uses_tree_aggregation_and_narrow_sketch_is_widened(
    spark, tmp_path, monkeypatch, plans
):
    monkeypatch.setattr(directions, "_FAN_IN", 2)
    vectors = 1000 + np.random.default_rng(2).normal(size=(900, 40)) * 0.6 ** np.arange(
        40
    )
    data_dir = write_embeddings(
        tmp_path,
        [*vectors, *[[1, 2, 3, 4, 5, 6]] * 9, [7]],
        6,
        lambda vec_id: vec_id % 9 // 8 or None,
    )
    assert_principal_components(
        label_axes(spark, data_dir, str(tmp_path / "store"), sketch_width=5), data_dir
    )
    summary_rows = StoredTable(spark, f"{tmp_path}/store/summaries").read().collect()
    assert (
        max(len(Summary.from_bytes(row.summary).sketch) for row in summary_rows) == 20
    )
    assert max(plan.count("ArrowAggregatePython") for plan in plans) > 1


@pytest.mark.parametrize("width", [4, 12, 30])
def test_merged_summary_error_is_within_reported_bound(width):
    rng = np.random.default_rng(width)
    batches = [
        rng.normal(size=(size, 30)) * 0.9 ** np.arange(30) + rng.normal(size=30)
        for size in (1, 7, 300, 40, 90)
    ]
    summary = Summary.of(batches[0])
    for batch in batches[1:]:
        merged = Summary.merged(
            [summary, Summary.merged([Summary.of(batch)], width)], width
        )
        summary = Summary.from_bytes(merged.to_bytes())
    scatter_matrix = np.cov(np.vstack(batches).T) * (summary.count - 1)
    residual_eigenvalues = np.linalg.eigvalsh(
        scatter_matrix - summary.sketch.T @ summary.sketch
    )
    assert len(summary.sketch) <= width and summary.scatter == pytest.approx(
        np.trace(scatter_matrix)
    )
    assert (
        -1e-9 <= residual_eigenvalues[0]
        and residual_eigenvalues[-1] - 1e-9 <= summary.error <= summary.scatter / width
    )
    assert (summary.error == 0) == (width == 30)
