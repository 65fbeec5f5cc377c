"""Compare suffix-array substring deduplication with a brute-force sliding-window reference."""

import hashlib
import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_corpus_df,
    read_archive_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, get_physical_plan, get_sample_archive
from wardlake.llm import queries
from wardlake.llm.repeats import remove_duplicate_substrings
from wardlake.llm.suffixes import sort_suffixes


def reference_repeat_removal(rows, width):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + width]
        for text in texts
        for start in range(len(text) - width + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                duplicate_mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(text), retained_bytes, tuple(
            start for start, _ in spans
        ), tuple(end for _, end in spans)


def assert_matches_reference(result_df, rows, width):
    assert_rows_equal(
        result_df.select("doc_id", "n_bytes", "kept", "removed.start", "removed.end"),
        reference_repeat_removal(rows, width),
    )


@settings(max_examples=100, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\xff", b"\0", b"abababab", b"a" * 20]), max_size=40
    ).map(b"".join)
)
def test_multikey_quicksort_orders_all_suffixes(text):
    suffix_array = sort_suffixes(
        np.frombuffer(text, np.uint8), np.arange(len(text)), 24
    )
    prefixes = [text[start : start + 24].ljust(24, b"\0") for start in suffix_array]
    assert prefixes == sorted(prefixes) and sorted(suffix_array) == list(
        range(len(text))
    )


def test_duplicates_must_reach_min_width_without_spanning_document_boundaries(spark):
    first, second, third = (
        generate_text(seed, 60).encode("ascii", "ignore").decode() for seed in range(3)
    )
    rows = [
        *[(1, f"<{first[:200]}>"), (2, f"[{first[:200]}]")],
        *[(3, f"<{second[:199]}>"), (4, f"[{second[:199]}]")],
        *[(5, third[:120]), (6, third[120:240]), (7, third[:240])],
        *[(8, "z" * 200), (9, "y" * 201)],
    ]
    deduplicated_df = remove_duplicate_substrings(
        create_corpus_df(spark, rows).coalesce(1)
    ).selectExpr("doc_id", "string(kept)")
    assert_rows_equal(deduplicated_df, [(1, "<>"), (2, "[]"), *rows[2:8], (9, "")])


@pytest.mark.parametrize("width", [8, 37, 200])
def test_overlapping_fragments_and_edge_cases_match_reference(wide_spark, width):
    rng = Random(width)
    source_text = generate_text(0, 12 * width)

    def sample_fragment():
        start = rng.randrange(len(source_text))
        return rng.choice(
            [source_text[start : start + rng.randrange(3 * width)]] * 9
            + ["ab" * width, "\0" * width]
        )

    rows = [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randrange(4))))
        for doc_id in range(80)
    ]
    rows += [
        *make_edge_case_rows(),
        (None, generate_text(1, 90)),
        *[(500, generate_text(2, 90))] * 2,
        (500, generate_text(3, 90)),
    ]
    assert_matches_reference(
        remove_duplicate_substrings(create_corpus_df(wide_spark, rows), width),
        rows,
        width,
    )


def test_skewed_substring_is_split_and_deduplicated_across_buckets(wide_spark):
    common_line, rng = generate_text(0, 25), Random(0)
    rows = [
        (
            doc_id,
            generate_text(rng.randrange(40), 3)
            + common_line
            + generate_text(rng.randrange(40), 3),
        )
        for doc_id in range(900)
    ]
    result_df = remove_duplicate_substrings(
        create_corpus_df(wide_spark, rows).repartition(20)
    )
    assert "sha2" in get_physical_plan(result_df)
    assert_matches_reference(result_df, rows, 200)


def test_bucket_size_is_respected_with_few_shuffle_partitions(spark):
    """Each text is exactly one window long and appears twice, so there is one suffix to sort per document."""
    docs_df = (
        spark.range(32_000)
        .selectExpr("id AS doc_id", "sha2(string(id DIV 2), 256) AS text")
        .repartition(3)
    )
    plan = get_physical_plan(
        remove_duplicate_substrings(docs_df, width=64, bucket_suffixes=320)
    )
    num_buckets = int(
        re.search(r"shufflepartitionidpassthrough\(.*?, (\d+)\)", plan)[1]
    )
    assert 80 <= num_buckets <= 120


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_corpus_df(spark, [])).isEmpty()


def test_sample_archive_matches_reference(spark):
    archive = get_sample_archive("sf0.001")
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(starts),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, retained_bytes, starts, _ in reference_repeat_removal(
            read_archive_documents(archive), 200
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, archive), expected)
