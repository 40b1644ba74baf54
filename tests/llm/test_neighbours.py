import math

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, make_df, rows, run_sql
from tunetally.llm import jobs, neighbours
from tunetally.llm.neighbours import quantize, top_inner_products

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    queries: list[tuple], vectors: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return results


def clusters(count: int) -> list[tuple]:
    rng = np.random.default_rng(0)
    points = 1000 * np.eye(8, dtype=int)[rng.integers(8, size=count)] + rng.integers(
        -20, 20, (count, 8)
    )
    return list(enumerate(points.tolist()))


@pytest.mark.parametrize("shape", ["clusters", "mixed lengths", "ties"])
def test_results_match_brute_force_in_small_blocks(spark, shape):
    rng = np.random.default_rng(1)
    mixed_norm_vectors = rng.integers(-9, 9, (900, 2)) * rng.integers(99, size=(900, 1))
    vectors = {
        "clusters": clusters(900),
        "mixed lengths": list(enumerate(mixed_norm_vectors.tolist())),
        "ties": [
            (n, [1, 1, 1] if n % 3 else rng.integers(-1, 2, 3).tolist())
            for n in range(-450, 450)
        ],
    }[shape]
    queries = [*vectors[::7], (5000, [0] * len(vectors[0][1]))]
    input_dfs = make_df(spark, queries, VECTORS_SCHEMA), make_df(
        spark, vectors, VECTORS_SCHEMA
    )
    result_df = top_inner_products(
        *input_dfs, k=5, pivots=40, queries_per_task=16, vectors_per_task=128
    )
    assert_rows_equal(result_df, brute_force_top_k(queries, vectors, 5))


def test_distant_cells_are_not_replicated_to_query_groups(spark, monkeypatch):
    replication_counts = {}
    original_dealt = neighbours._dealt

    def record_replication(df, routes, side, other_side):
        result_df = original_dealt(df, routes, side, other_side)
        replication_counts[side] = (
            result_df.count(),
            result_df.select("group").distinct().count(),
        )
        return result_df

    monkeypatch.setattr(neighbours, "_dealt", record_replication)
    vectors_df = make_df(spark, clusters(1600), VECTORS_SCHEMA)
    top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, pivots=48, queries_per_task=40
    )
    n_vector_rows, n_groups = replication_counts["vector"]
    assert n_groups >= 8 and n_vector_rows < 0.35 * n_groups * 1600


def test_job_matches_reference_sql(spark, sample_dir):
    sql = f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'; {jobs.NEAREST_EMBEDDINGS_SQL}"
    assert_rows_equal(
        jobs.nearest_embeddings(spark, sample_dir), rows(run_sql(sample_dir, sql))
    )


def test_quantize_returns_null_for_null_or_non_finite_components(spark):
    input_rows = [
        ([0.5, -0.0001],),
        ([],),
        (None,),
        ([1.0, None],),
        ([math.nan],),
        ([-math.inf],),
        ([1e30],),
    ]
    actual = rows(
        make_df(spark, input_rows, "embedding array<float>").select(
            quantize("embedding")
        )
    )
    assert actual == [
        ([512, -1],),
        ([],),
        (None,),
        (None,),
        (None,),
        (None,),
        ([2**63 - 1],),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    valid_rows = [(1, [2, 1]), (2, [3]), (3, []), (4, [1, 1, 9]), (5, [2**60 + 1, 0])]
    edge_case_rows = [(None, [9, 9]), (6, None), (7, [1, None]), (1, [2, 1]), (2, [4])]
    vectors_df = with_conflicting_columns(
        make_df(spark, valid_rows + edge_case_rows, VECTORS_SCHEMA),
        "cell",
        "score",
        "group",
    )
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df),
        brute_force_top_k(valid_rows, valid_rows, 10),
    )
    assert top_inner_products(vectors_df, vectors_df.limit(0)).collect() == []
    assert top_inner_products(vectors_df.limit(0), vectors_df).collect() == []
