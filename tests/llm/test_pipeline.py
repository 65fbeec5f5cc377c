"""Test that each pipeline stage's output propagates to the next. The email address is synthetic test data."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import create_corpus_df, generate_text
from tests.support import create_arrow_table, assert_rows_equal, collect_rows
from wardlake.sources.scratch import pin

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 60)) for doc_id in range(100)]
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 60).replace(" ", "$$$ "))
    for doc_id in range(100, 160)
]
BENCHMARK_ITEM = generate_text(999, 25)
INJECTED_DOCS = [
    (200, CLEAN_DOCS[0][1]),
    (201, f"{CLEAN_DOCS[1][1]} more"),
    (202, f"{generate_text(202, 30)} {BENCHMARK_ITEM}"),
    (203, f"{generate_text(203, 60)} ann@example.org"),
    (204, None),
    (205, ""),
    (206, generate_text(206, 1500)),
    (None, generate_text(207, 60)),
    CLEAN_DOCS[2],
]


def write_archive(archive_dir, documents):
    labels = [
        (doc_id, int(doc_id < 100), 0) for doc_id, _ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in documents]
    tables = {
        "documents": create_arrow_table(
            "doc_id long, text string, lang string, source string, n_chars long", rows
        ),
        "labels": create_arrow_table(
            "doc_id long, quality int, toxic int", [*labels, (200, None, None)]
        ),
        "benchmark": create_arrow_table(
            "item_id long, text string", [(0, BENCHMARK_ITEM), (1, None)]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, archive_dir / f"{name}.parquet")
    return str(archive_dir)


def test_each_stage_drops_or_modifies_only_expected_rows(spark, tmp_path):
    archive_dir = write_archive(tmp_path, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS)
    docs = create_corpus_df(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + INJECTED_DOCS
    ).selectExpr("*", "bigint(length(text)) AS n_chars")
    affected_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, pin(stage(spark, docs, archive_dir))
        assert docs.dtypes == input_docs.dtypes
        affected_ids.append(
            {row[0] for row in set(collect_rows(input_docs)) - set(collect_rows(docs))}
        )
    assert affected_ids == [{*range(100, 160), 204, 205}, {200, 201}, {202}, {203}]
    redacted_text = f"{generate_text(203, 60)} [EMAIL]"
    assert_rows_equal(
        docs.filter("doc_id = 203").select("text", "n_chars"),
        [(redacted_text, len(redacted_text))],
    )

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, archive_dir)
    assert_rows_equal(
        packed_df.filter("piece = 0").select("doc_id"),
        [(doc_id,) for doc_id in (*range(100), 203, 206, None)],
    )
    assert_rows_equal(corpus_pipeline.run(spark, archive_dir), collect_rows(packed_df))


@pytest.mark.parametrize("documents", [[], [(1, None)]])
def test_empty_or_fully_filtered_input_returns_no_rows(spark, tmp_path, documents):
    assert corpus_pipeline.run(spark, write_archive(tmp_path, documents)).isEmpty()
