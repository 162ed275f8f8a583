import math

import numpy as np
import pytest

from fieldbook.llm.multi_index import MultiIndex, l2_normalize
from fieldbook.llm.queries import embedding_duplicates
from fieldbook.llm.vector_dedup import with_vector_groups
from tests.llm.support import (
    collect_and_check_conflicting_columns,
    numbered,
    compute_component_ids,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def brute_force(rows):
    ids = [row[0] for row in rows]
    vectors = l2_normalize(np.array([row[1] for row in rows]))
    is_linked = (vectors @ vectors.T >= 0.95) & ~np.eye(len(rows), dtype=bool)
    component_ids = compute_component_ids(ids, zip(*np.nonzero(is_linked)))
    return [
        (vec_id, int(n_links), component_id, vec_id == component_id)
        for vec_id, n_links, component_id in zip(
            ids, is_linked.sum(axis=1), component_ids
        )
    ]


def rotate_vectors(vectors, cosine, rng):
    directions = rng.standard_normal(vectors.shape)
    directions = l2_normalize(
        directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * directions


def test_traversal_visits_all_cells_by_ascending_distance():
    vectors = l2_normalize(np.random.default_rng(0).standard_normal((200, 7)))
    index = MultiIndex.fit(vectors, 5)
    centroids = np.array(
        [np.concatenate([a, b]) for a in index.codebooks[0] for b in index.codebooks[1]]
    )
    assert (
        index.nearest_cells(vectors, 99)
        == np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort()
    ).all()


def test_probes_small_fraction_of_cells_in_large_index():
    sample = l2_normalize(np.random.default_rng(0).standard_normal((5000, 64)))
    index = MultiIndex.fit(sample, 32)
    assert (
        index.cells_for_recall(sample, 0.95, 0.9)
        < index.cells_for_recall(sample, 0.95, 0.99)
        < 32**2 / 50
    )


def test_high_recall_just_above_threshold_and_no_links_just_below(spark, plans):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.standard_normal((3000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors[:2000], 0.9501, rng),
            rotate_vectors(base_vectors[2000:], 0.9499, rng),
        ]
    )
    rows = numbered((vectors * rng.uniform(0.1, 9, (6000, 1))).tolist())
    actual = (
        with_vector_groups(
            spark.createDataFrame(rows, VECTORS_SCHEMA), sample_vectors=2000
        )
        .select(RESULT_COLUMNS)
        .collect()
    )
    expected = {row for row in brute_force(rows) if row[1]}
    linked_rows = {tuple(row) for row in actual if row.n_links}
    assert len(actual) == 6000 and len(expected) == 4000
    assert linked_rows <= expected and len(linked_rows) >= 0.97 * len(expected)


@pytest.mark.parametrize("tile_vectors", [50, 1024])
def test_tiled_link_counts_are_exact_for_dense_cluster(spark, tile_vectors):
    rng = np.random.default_rng(2)
    cluster = rotate_vectors(
        np.repeat(l2_normalize(rng.standard_normal((1, 16))), 300, axis=0), 0.97, rng
    )
    rows = numbered(
        np.vstack([rng.standard_normal((500, 16)), cluster, cluster[:20]]).tolist()
    )
    result_df = with_vector_groups(
        spark.createDataFrame(rows, VECTORS_SCHEMA),
        target_recall=1,
        tile_vectors=tile_vectors,
    )
    assert_same_rows(result_df.select(RESULT_COLUMNS), brute_force(rows))


def test_sample_matches_brute_force(spark, sample_dir, sample_table):
    expected = brute_force(sample_table("embeddings", "vec_id", "embedding"))
    assert_same_rows(embedding_duplicates(spark, sample_dir), expected)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = (
        numbered(invalid_vectors * 2)
        + [(20, [3.0, 4.0])] * 2
        + [(21, [3e300, 4e300]), (None, [3e-300, 4e-300])]
    )
    rows += [
        (20, [-3.0, 4.0]),
        (30, [3.0, 4.0, 0.0]),
        (31, [6.0, 8.0, 0.1]),
        (40, [5.0]),
        (None, [4.0, -3.0]),
    ]
    expected = [(n, 0, n, True) for n in range(12)]
    expected += [(20, 3, 20, True)] * 2 + [(21, 3, 20, False), (None, 3, 20, False)]
    expected += [
        (20, 0, 20, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
        (40, 0, 40, True),
        (None, 0, None, True),
    ]
    actual = collect_and_check_conflicting_columns(
        with_vector_groups(
            add_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
        )
    )
    assert_same_rows(
        [[row[name] for name in RESULT_COLUMNS] for row in actual], expected
    )
