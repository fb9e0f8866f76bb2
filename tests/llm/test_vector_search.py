import numpy as np
import pytest

from domicile.llm.mtree import MTree, BestFirstSearch
from domicile.llm.queries import nearest_embeddings
from domicile.llm.vector_search import build_index, search
from tests.llm.corpora import assert_agrees_with_sql, save
from tests.support import to_multiset, make_df


def brute_force(ids, vectors, query_id, query, k):
    """Return the top-k (vec_id, score) pairs by inner product, excluding the query itself."""
    scored = sorted(zip((-vectors @ query).tolist(), ids.tolist()))
    return [(vec_id, -score) for score, vec_id in scored if vec_id != query_id][:k]


def make_vectors(kind, size):
    rng = np.random.default_rng(size)
    if kind == "clustered":
        centroids = rng.normal(size=(40, 16))
        centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
        return np.int64(
            centroids[rng.integers(40, size=size)] + rng.normal(0, 10, (size, 16))
        )
    limit = {"tied": 1, "zero": 0, "huge": 10**9}[kind]
    return rng.integers(-limit, limit + 1, (size, 3))


@pytest.mark.parametrize("kind", ["clustered", "tied", "zero", "huge"])
@pytest.mark.parametrize("size", [1, 4, 33, 2500])
def test_mtree_search_returns_exact_top_k(kind, size):
    ids = np.random.default_rng(0).permutation(size)
    vectors = make_vectors(kind, size)
    tree = MTree.from_bytes(MTree.build(ids, vectors).to_bytes())
    result = BestFirstSearch(tree, ids[:40], vectors[:40], 5)
    for query_id, query, top_indices, scores in zip(
        ids, vectors, result.best, result.scores
    ):
        actual = list(zip(tree.ids[top_indices[top_indices >= 0]], scores))
        assert actual == brute_force(ids, vectors, query_id, query, 5)


def test_stored_distances_prune_most_computations_on_clustered_vectors():
    ids = np.arange(8000)
    vectors = make_vectors("clustered", 8000)
    assert (
        BestFirstSearch(MTree.build(ids, vectors), ids[:50], vectors[:50], 5).computed
        < 0.4 * 50 * 8000
    )


def test_search_handles_duplicate_vectors_across_shards_and_blocks(spark):
    ids = np.arange(600)
    vectors = make_vectors("clustered", 600)
    vectors[::3] = vectors[0]
    df = make_df(
        spark, "vec_id long, vector array<long>", list(enumerate(vectors.tolist()))
    )
    result = search(
        build_index(df, shard_rows=100), df.filter("vec_id < 40"), 7, block_rows=15
    )
    expected = [
        (query_id, rank, *hit)
        for query_id in range(40)
        for rank, hit in enumerate(
            brute_force(ids, vectors, query_id, vectors[query_id], 7), 1
        )
    ]
    assert to_multiset(result) == to_multiset(expected)


def test_handles_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan"), 0.0],
        [float("-inf"), 0.0],
        [3e38, 0.0],
    ]
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, [0.0, 1.0, 9.0]),
    ]
    rows += [(3, []), (None, [1.0, 1.0]), *zip(range(50, 300, 50), invalid_vectors)]
    data_dir = save(
        make_df(spark, "vec_id long, embedding array<float>", rows),
        tmp_path,
        "embeddings",
    )
    expected = [(0, 1, 1, 32768), (0, 2, 1, 32768), (0, 3, 3, 0), (0, 4, 2, -256)]
    assert to_multiset(nearest_embeddings(spark, data_dir)) == to_multiset(expected)


def test_nearest_embeddings_matches_sql(spark, sample_dir):
    assert_agrees_with_sql(spark, nearest_embeddings, sample_dir, "embeddings")
