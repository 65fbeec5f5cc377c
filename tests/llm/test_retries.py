"""Tests that operators return the same result when failed tasks are retried."""

from random import Random

import pytest
from pyspark import TaskContext

from tests.llm.support import create_corpus_df, generate_text, get_tokenizer_path
from tests.support import assert_rows_equal, create_df, collect_rows
from wardlake.llm import queries, tasks
from wardlake.llm.near_duplicates import compute_similarity_classes
from wardlake.llm.repeats import remove_duplicate_substrings
from wardlake.llm.token_files import read_token_files, write_token_files
from wardlake.llm.tokenizing import SharedTokenizer
from wardlake.llm.top_k import exact_top_k
from wardlake.sources.scratch import new_scratch_path


def create_near_duplicate_corpus(spark):
    return create_corpus_df(
        spark,
        [
            (doc_id, f"{generate_text(doc_id % 20, 120)} {generate_text(doc_id, 3)}")
            for doc_id in range(60)
        ],
    )


def classes(spark):
    return compute_similarity_classes(create_near_duplicate_corpus(spark))


def unrepeated_bytes(spark):
    return remove_duplicate_substrings(create_near_duplicate_corpus(spark)).select(
        "doc_id", "kept"
    )


def packed_pieces(spark):
    return queries.packing_layout(create_near_duplicate_corpus(spark))


def stored_ids(spark):
    output_dir = new_scratch_path(spark)
    tokenizer = SharedTokenizer.from_file(
        spark, get_tokenizer_path("byte_bpe_50k.json"), 2
    )
    write_token_files(create_near_duplicate_corpus(spark), output_dir, tokenizer)
    return read_token_files(spark, output_dir)


def neighbours(spark):
    rows = [(vec_id, Random(vec_id).choices(range(-3, 4), k=4)) for vec_id in range(60)]
    vectors_df = create_df(spark, "vec_id long, vector array<long>", rows)
    return exact_top_k(vectors_df, vectors_df, k=3, side_rows=16)


@pytest.mark.parametrize(
    "job", [classes, unrepeated_bytes, packed_pieces, stored_ids, neighbours]
)
def test_result_is_unchanged_when_every_kernel_fails_on_first_attempt(
    spark, monkeypatch, tmp_path, job
):
    baseline_rows = collect_rows(job(spark))
    original_batch_fn = tasks._batch

    def fail_on_first_attempt(columns, layout):
        task_context = TaskContext.get()
        if not task_context.attemptNumber():
            (tmp_path / str(task_context.taskAttemptId())).touch()
            raise InterruptedError("task lost")
        return original_batch_fn(columns, layout)

    monkeypatch.setattr(tasks, "_batch", fail_on_first_attempt)
    assert_rows_equal(job(spark), baseline_rows)
    assert baseline_rows and any(tmp_path.iterdir())
