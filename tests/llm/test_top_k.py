"""Compare tiled top-k search with a brute-force reference that scores every query-candidate pair."""

from random import Random

import pytest

from tests.llm.support import query_table
from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    collect_rows,
    get_sample_archive,
)
from wardlake.llm import queries, queries_sql
from wardlake.llm.top_k import exact_top_k, quantize

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(query_rows, candidate_rows, k):
    for query_id, query_vector in query_rows:
        scores = [
            (-sum(a * b for a, b in zip(query_vector, vector)), candidate_id)
            for candidate_id, vector in candidate_rows
            if candidate_id != query_id
        ]
        yield from (
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(
                sorted(scores)[:k], start=1
            )
        )


@pytest.mark.parametrize(("candidates", "side_rows"), [(400, 40), (7000, 16_384)])
def test_tie_breaking_is_consistent_across_tiles_shards_and_multilevel_merge(
    spark, candidates, side_rows
):
    rng = Random(0)
    candidate_rows = [
        (vec_id, rng.choices([-1, 0, 2], k=rng.randrange(4)))
        for vec_id in range(-50, candidates)
    ]
    query_rows = candidate_rows[:300]
    input_dfs = create_df(spark, VECTOR_SCHEMA, query_rows), create_df(
        spark, VECTOR_SCHEMA, candidate_rows
    )
    result_df = exact_top_k(*input_dfs, k=4, side_rows=side_rows, fan_in=3)
    assert_rows_equal(result_df, reference_top_k(query_rows, candidate_rows, 4))
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_scores_remain_exact_beyond_double_precision(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [-(2**30), 0])]
    assert_rows_equal(
        exact_top_k(*[create_df(spark, VECTOR_SCHEMA, rows)] * 2, k=9),
        reference_top_k(rows, rows, 9),
    )


def test_excludes_invalid_rows_and_deduplicates_ids(spark):
    invalid_embeddings = [None, [1.0, None], [float("nan")], [float("-inf"), 1.0]]
    rows = [
        (1, [0.5, -0.001]),
        (2, [1.0]),
        (2, [1.0]),
        (2, [2.0]),
        (3, []),
        (None, [9.0]),
        *enumerate(invalid_embeddings, 4),
    ]
    embeddings_df = create_df(
        spark, "vec_id long, embedding array<float>", rows
    ).selectExpr("*", "1 vector", "2 shard")
    vectors_df = quantize(embeddings_df)
    assert_rows_equal(vectors_df.filter("vec_id = 1"), [(1, (128, -1))])
    assert_rows_equal(
        exact_top_k(vectors_df, vectors_df, k=1),
        [(1, 1, 2, 32768), (2, 1, 1, 32768), (3, 1, 1, 0)],
    )
    for input_dfs in (
        (vectors_df, vectors_df.limit(0)),
        (vectors_df.limit(0), vectors_df),
    ):
        assert exact_top_k(*input_dfs, k=3).isEmpty()


def test_sample_archive_matches_sql(spark):
    archive = get_sample_archive("sf0.01")
    actual = queries.nearest_embeddings(spark, archive).toArrow()
    expected = query_table(queries_sql.NEAREST_EMBEDDINGS_SQL, archive, "embeddings")
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, collect_rows(expected))
