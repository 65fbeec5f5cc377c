"""Tests for lossless token file round trips and corruption detection."""

import zlib
from itertools import accumulate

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
from tests.support import assert_rows_equal, collect_rows, get_sample_archive
from wardlake.llm import queries
from wardlake.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from wardlake.llm.token_files import read_token_files, write_token_files
from wardlake.llm.tokenizing import SharedTokenizer

TOKENIZER_NAME = "byte_bpe_50k.json"


def build_frequency_table(symbols):
    return FrequencyTable.from_counts(np.bincount(symbols, minlength=1))


@pytest.fixture(scope="module")
def tokenizer(spark):
    return SharedTokenizer.from_file(spark, get_tokenizer_path(TOKENIZER_NAME), 2)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 7, 70_000]), max_size=300),
    st.integers(1, 9),
    st.integers(1, 9),
    st.data(),
)
def test_decodes_any_slice_of_block(symbols, lanes, steps, data):
    table = build_frequency_table(np.array(symbols, int))
    block = encode_block(np.array(symbols), table, lanes, steps)
    start, end = sorted(data.draw(st.integers(0, len(symbols))) for _ in range(2))
    assert decode_block(block, table).tolist() == symbols
    assert decode_block(block, table, start, end).tolist() == symbols[start:end]


def test_encoded_block_size_is_close_to_entropy():
    symbols = np.random.default_rng(0).zipf(1.2, 1_000_000) % 50_000
    probabilities = np.bincount(symbols)[symbols] / len(symbols)
    block = encode_block(symbols, build_frequency_table(symbols))
    assert np.array_equal(decode_block(block, build_frequency_table(symbols)), symbols)
    assert 8 * len(block) < 1.03 * -np.log2(probabilities).sum()


def test_corruption_is_detected_and_intact_segments_remain_readable():
    """The corruption is synthetic and injected deliberately by the test."""
    symbols = np.random.default_rng(0).integers(500, size=4096)
    table = build_frequency_table(symbols)
    block = encode_block(symbols, table, 8, 64)
    bit_flipped_block = block[:-100] + bytes([block[-100] ^ 1]) + block[-99:]
    for input_block, decode_table in (
        (bit_flipped_block, table),
        (block[:-8], table),
        (block[:10], table),
        (block, build_frequency_table([1])),
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(input_block, decode_table)
    assert np.array_equal(
        decode_block(bit_flipped_block, table, 0, 3000), symbols[:3000]
    )
    with pytest.raises(ValueError, match="missing"):
        encode_block(np.array([0]), build_frequency_table([1]))


def test_edge_case_rows_round_trip_in_doc_id_order(wide_spark, tmp_path, tokenizer):
    rows = [
        *make_edge_case_rows(),
        *((-i * 7 % 101, generate_text(i, i)) for i in range(100)),
        (5, "same id"),
    ]
    write_token_files(
        create_corpus_df(wide_spark, rows), str(tmp_path), tokenizer, block_tokens=300
    )
    stored_rows = sorted(
        collect_rows(read_token_files(wide_spark, str(tmp_path))),
        key=lambda row: row[1],
    )

    expected_bytes = [
        np.array(ids, "<u4").tobytes()
        for ids in reference_token_ids(TOKENIZER_NAME, [text for _, text in rows], 2)
    ]
    assert sorted(((row[0], row[3]) for row in stored_rows), key=str) == sorted(
        zip([r[0] for r in rows], expected_bytes), key=str
    )
    assert [row[0] for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row[1] for row in stored_rows] == [
        0,
        *accumulate(row[2] for row in stored_rows[:-1]),
    ]
    filtered_df = read_token_files(wide_spark, str(tmp_path), id_range=(4, 40))
    assert_rows_equal(
        filtered_df, [row for row in stored_rows[1:] if 4 <= row[0] <= 40]
    )


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(
    spark, tmp_path, tokenizer
):
    write_token_files(create_corpus_df(spark, []), str(tmp_path), tokenizer)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(Exception, match="already exists"):
        write_token_files(create_corpus_df(spark, []), str(tmp_path), tokenizer)


def test_sample_archive_round_trips(spark):
    archive = get_sample_archive("sf0.001")
    doc_ids, texts = zip(*sorted(read_archive_documents(archive)))
    token_ids = reference_token_ids(TOKENIZER_NAME, texts, 2)
    checksums = [zlib.crc32(np.array(ids, "<u4")) for ids in token_ids]
    offsets = accumulate(map(len, token_ids), initial=0)
    assert_rows_equal(
        queries.stored_tokens(spark, archive),
        zip(doc_ids, offsets, map(len, token_ids), checksums),
    )
