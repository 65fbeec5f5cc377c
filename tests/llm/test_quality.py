"""Tests for ordinal model parameter recovery and quality grading of held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_corpus_df, make_edge_case_rows, generate_text
from tests.support import assert_rows_equal, create_df, collect_rows, get_sample_archive
from wardlake.llm.arrays import counts_to_offsets
from wardlake.llm.ordinal import fit_ordinal
from wardlake.llm.quality import (
    GOOD,
    JUNK,
    TOXIC,
    grade_documents,
    grades_from_labels,
    filter_by_quality,
    train_quality_model,
)
from wardlake.llm.queries import read_table

RATING_SCHEMA = "doc_id long, grade int"


def test_fit_ordinal_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2, -1.5, 1, 0])
    thresholds = np.array([-1, 0.5, 1, 3])
    features = rng.random((20_000, 4)) < 0.5
    ratings = 10 * np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=20_000)
    )
    model = fit_ordinal(
        features.nonzero()[1],
        counts_to_offsets(features.sum(axis=1)),
        ratings,
        4,
        prior_width=10,
    )
    assert model.grades.tolist() == [0, 10, 20, 30, 40]
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_held_out_documents_are_graded_and_selected(spark):
    archive = get_sample_archive("sf0.1")
    is_held_out = F.col("doc_id") % 4 == 0
    docs_df = read_table(spark, archive, "documents")
    ratings_df = grades_from_labels(read_table(spark, archive, "labels"))
    graded_df = grade_documents(
        docs_df.filter(is_held_out),
        train_quality_model(docs_df, ratings_df.filter(~is_held_out)),
    ).join(ratings_df, "doc_id")
    grade_stats_df = graded_df.groupBy("grade").agg(
        F.avg(F.col("keep").cast("int")), F.avg("expected_grade")
    )
    keep_rates, mean_predicted_grades = (
        {row[0]: row[column] for row in collect_rows(grade_stats_df)}
        for column in (1, 2)
    )
    assert (
        keep_rates[JUNK] < 0.04 and keep_rates[TOXIC] < 0.35 and keep_rates[GOOD] > 0.99
    )
    assert mean_predicted_grades == pytest.approx({JUNK: 0, TOXIC: 1, GOOD: 2}, abs=0.3)


def test_handles_edge_case_documents_and_ratings(spark):
    rated_rows = [
        (doc_id, generate_text(doc_id, 40).replace(" ", " ### " if doc_id % 2 else " "))
        for doc_id in range(200)
    ]
    ratings = [
        *((doc_id, 1 if doc_id % 2 else 5) for doc_id in range(200)),
        (1, 5),
        (None, 5),
        (2, None),
        (777, 3),
    ]
    docs_df = create_corpus_df(
        spark, [*rated_rows, *make_edge_case_rows(), rated_rows[0]]
    )
    model = train_quality_model(
        docs_df, create_df(spark, RATING_SCHEMA, ratings), max_rated=150
    )
    assert model.grades.tolist() == [1, 5]

    graded_rows = collect_rows(grade_documents(docs_df, model, min_grade=4))
    assert len(graded_rows) == docs_df.count() and all(
        1 <= row[1] <= 5 and 0 <= row[2] <= 1 for row in graded_rows
    )
    selected_ids = [doc_id for doc_id, _, _, keep in graded_rows if keep]
    assert {*selected_ids} & {*range(200), 1000, 1001, 1002, 1003} == {
        *range(0, 200, 2)
    }
    assert_rows_equal(
        filter_by_quality(docs_df, model, min_grade=4),
        [row for row in collect_rows(docs_df) if row[0] in selected_ids],
    )
    assert (
        grade_documents(docs_df.limit(0), model).isEmpty()
        and filter_by_quality(docs_df.limit(0), model).isEmpty()
    )


@pytest.mark.parametrize(
    ("ratings", "verdict"),
    [
        ([], (None, 1.0, True)),
        ([(1, GOOD)], (2.0, 1.0, True)),
        ([(1, JUNK)], (0.0, 0.0, False)),
    ],
)
def test_model_with_at_most_one_grade_returns_constant_prediction(
    spark, ratings, verdict
):
    docs_df = create_corpus_df(spark, [(1, "some words")])
    assert_rows_equal(
        grade_documents(
            docs_df,
            train_quality_model(docs_df, create_df(spark, RATING_SCHEMA, ratings)),
        ),
        [(1, *verdict)],
    )
