"""Test that sequence packing preserves all tokens, respects capacity and leaves little padding."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_corpus_df,
    read_archive_documents,
    make_edge_case_rows,
    reference_token_ids,
    generate_text,
    get_tokenizer_path,
)
from tests.support import assert_rows_equal, create_df, collect_rows, get_sample_archive
from wardlake.llm import queries
from wardlake.llm.packing import assemble_sequences, tokenize_and_split, pack
from wardlake.llm.packing_plan import plan_packing
from wardlake.llm.tokenizing import SharedTokenizer

TOKENIZER_NAME = "word_bpe_49k.json"


def count_sequences(placements, capacity):
    """Assert that (sequence, offset, length) placements fill sequences 0, 1, ... without gaps; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(histogram, capacity, groups=512, small_share=0.125):
    placements = [
        (first_sequence + sequence_index, offset + slot * length, length)
        for length, first_sequence, num_sequences, num_slots, offset in plan_packing(
            histogram, capacity, groups, small_share
        )
        for sequence_index in range(num_sequences)
        for slot in range(num_slots)
    ]
    assert Counter(length for _, _, length in placements) == Counter(histogram)
    return count_sequences(placements, capacity)


def reference_pieces(rows, capacity):
    for (doc_id, _), token_ids in zip(
        rows, reference_token_ids(TOKENIZER_NAME, [text for _, text in rows], 0)
    ):
        for start in range(0, len(token_ids), capacity):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, start // capacity, start, len(chunk), chunk.tobytes()


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 60)), st.integers(1, 30))
def test_plan_places_all_chunks_for_any_histogram(histogram, groups):
    count_planned_sequences(histogram, 50, groups)


def test_configuration_packing_outperforms_best_fit_decreasing():
    """Use the classic worst case for best-fit decreasing, which needs 11/9 of the optimal number of sequences."""
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        count_planned_sequences(histogram, 100, groups=5),
        count_planned_sequences(histogram, 100, small_share=1),
    ) == (900, 1100)


def test_plan_for_billions_of_chunks_is_compact_and_near_optimal():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 50_000).astype(int) % 2048 + 1
    histogram = {
        length: count * 10**5 for length, count in Counter(lengths.tolist()).items()
    }
    plan = plan_packing(histogram, 2048, 512, 0.125)
    assert len(plan) < 20_000
    assert (
        max(entry.first_sequence + entry.sequences for entry in plan)
        < 1.001 * lengths.sum() * 10**5 / 2048
    )


def test_sequences_preserve_tokens_of_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        *((doc_id, generate_text(doc_id, doc_id)) for doc_id in range(60)),
    ]
    tokenizer = SharedTokenizer.from_file(spark, get_tokenizer_path(TOKENIZER_NAME), 0)
    packed_df = pack(
        tokenize_and_split(create_corpus_df(spark, rows), tokenizer, 128), 128, groups=8
    )
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), reference_pieces(rows, 128)
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert count_sequences(
        collect_rows(packed_df.select("sequence_id", "offset", "length")), 128
    ) == len(sequences)
    assert all(
        sequences[sequence_id][4 * offset :].startswith(token_bytes)
        for *_, token_bytes, sequence_id, offset in collect_rows(packed_df)
    )
    assert pack(tokenize_and_split(create_corpus_df(spark, []), tokenizer)).isEmpty()


def test_pack_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    schema = (
        "length int, row string, salt string, rank string, offset string, `a.b` string"
    )
    packed_df = pack(
        create_df(spark, schema, [(3, "r", "s", None, "old", "x")] * 3), capacity=7
    )
    assert_rows_equal(
        packed_df,
        [
            (3, "r", "s", None, "x", *placement)
            for placement in ((0, 0), (0, 3), (1, 0))
        ],
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack(create_df(spark, "length int", [(0,), (None,), (8,), (7,)]), capacity=7)


def test_sample_archive_packs_within_one_percent_of_lower_bound(spark):
    archive_dir = get_sample_archive("sf0.01")
    packed_table = queries.packed_documents(spark, archive_dir).toArrow()
    expected = [
        (*chunk, zlib.crc32(token_bytes))
        for *chunk, token_bytes in reference_pieces(
            read_archive_documents(archive_dir), 2048
        )
    ]
    assert_rows_equal(packed_table.drop(["sequence_id", "offset"]), expected)
    lower_bound = math.ceil(sum(chunk[3] for chunk in expected) / 2048)
    assert (
        count_sequences(
            collect_rows(packed_table.select(["sequence_id", "offset", "length"])), 2048
        )
        <= 1.01 * lower_bound
    )
