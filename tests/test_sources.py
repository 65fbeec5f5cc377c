"""Test file formats and payload decoding. All messages, including the corrupted ones, are synthetic."""

from uuid import uuid4

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import assert_rows_equal, at, create_df
from wardlake.layers.bronze import ingest_feed
from wardlake.sources.broker import decode_records, from_kafka, with_decoded_fields
from wardlake.sources.deliveries import (
    parse_delivery_rows,
    detect_header_drift,
    read_deliveries,
)
from wardlake.sources.feeds import read_change_feed, read_csv_feed, write_csv_feed


@pytest.fixture(scope="module")
def outbox(tmp_path_factory):
    return tmp_path_factory.mktemp("outbox")


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.text('ab ,"\\#\t\r\né𝒸'), min_size=10))
@example(
    [
        "",
        " ",
        '""',
        '"',
        "\\",
        '\\"',
        "#",
        "a\r\nb",
        "\r",
        "null",
        "\ufeffa",
        "a\0b",
        "long " * 100_000,
    ]
)
def test_csv_round_trip_preserves_all_characters(spark, outbox, texts):
    rows = [(text, str(index), text) for index, text in enumerate(texts)]
    path = f"{outbox}/{uuid4().hex}"
    write_csv_feed(create_df(spark, "first string, id string, last string", rows), path)
    result_df = read_csv_feed(spark, path).drop("_source_file")
    assert_rows_equal(
        result_df, [tuple(value or None for value in row) for row in rows]
    )


@pytest.mark.parametrize("rows", [[], [("1", "one line")], [("1", "two\nlines")]])
def test_writes_multiline_csv_only_when_values_contain_line_breaks(
    spark, tmp_path, rows
):
    write_csv_feed(
        create_df(spark, "id string, note string", rows), f"{tmp_path}/labs.csv"
    )
    assert (tmp_path / "labs.multiline.csv").exists() == any(
        "\n" in note for _, note in rows
    )
    assert_rows_equal(
        read_csv_feed(spark, f"{tmp_path}/labs.csv").drop("_source_file"), rows
    )


def test_large_file_is_ingested_by_multiple_tasks(wide_spark, lake, tmp_path):
    wide_spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    rows = [(str(index), f'é "{index}", x') for index in range(20_000)]
    (tmp_path / "labs.csv").write_text(
        "id,note\n" + "".join(f'{id_},"é ""{id_}"", x"\n' for id_, _ in rows)
    )
    lake.spark = wide_spark
    bronze_table = ingest_feed(lake, str(tmp_path), "labs")
    assert len(bronze_table.files()) > 4
    assert_rows_equal(bronze_table.read().select("id", "note"), rows)


def test_undeclared_line_break_fails_read_instead_of_shifting_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,note,ward\n1,"two\nlines",N\n')
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_feed(spark, str(tmp_path)).collect()
    multiline_df = read_csv_feed(spark, str(tmp_path), line_breaks_in_values=True)
    assert_rows_equal(multiline_df.drop("_source_file"), [("1", "two\nlines", "N")])


def test_rejects_feed_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,ward\n1,N\n")
    (tmp_path / "b.csv").write_text("ward,id\nS,2\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv_feed(spark, str(tmp_path)).collect()


def test_malformed_cdc_record_fails_read(spark, tmp_path):
    (tmp_path / "changes.json").write_text(
        '{"op": "D", "encounter_id": "E1"}\n{"op": "D", "encou\n'
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_change_feed(spark, str(tmp_path)).collect()


def test_each_delivery_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'ward,"id",bed\r\n"N, east",1,7\r\n\r\n S \r\n')
    (tmp_path / "b.csv").write_bytes(b"id,Ward,id\n2,N,3,more\n")
    deliveries = read_deliveries(spark, str(tmp_path))
    columns = ["id", "ward"]
    assert_rows_equal(
        parse_delivery_rows(deliveries, columns),
        [
            ("1", "N, east", "bed=7", False, "a.csv"),
            (None, " S ", None, True, "a.csv"),
            ("2", None, "Ward=N", True, "b.csv"),
        ],
    )
    assert_rows_equal(
        detect_header_drift(deliveries, columns).drop("delivered_at"),
        [("a.csv", (), ("bed",), "ALERT"), ("b.csv", ("ward",), ("Ward",), "ALERT")],
    )


def test_payload_must_be_single_complete_json_object(spark):
    valid = {
        b"{}": None,
        b' {"a": "\\u00e9\\n"}\n': "é\n",
        b'{"a": 1, "a": 2}': "2",
        b'{"a": "x", "a": null}': None,
        b'{"b": {"a": 2.5}, "a": 1748700000.50000000001}': "1748700000.50000000001",
        b'{"a": "1.50"}': "1.50",
        b'{"a": {"b": [1, true]}}': '{"b":[1,true]}',
        b'{"A": "x", "b": {"a": "y"}}': None,
    }
    malformed = [
        b" ",
        b"null",
        b"7",
        b'[{"a": 1}]',
        b'{"a": "x"',
        b"{} {}",
        b"{},{}",
        b"{}]",
        b"{'a': 1}",
        b'{"a": "\xc3"}',
    ]
    records_df = create_df(
        spark,
        "record_value binary",
        [(payload,) for payload in (*valid, *malformed, b"", None)],
    )
    assert_rows_equal(
        with_decoded_fields(records_df, ["a"]),
        [
            *[(payload, "ok", value) for payload, value in valid.items()],
            *[(payload, "malformed", None) for payload in malformed],
            *[(payload, "empty", None) for payload in (b"", None)],
        ],
    )


def test_kafka_records_are_decoded_and_deduplicated(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    record = (None, b'{"message_id": "M1"}', "adt", 2, 40, at("2025-05-01"))
    decoded_df = decode_records(
        from_kafka(create_df(spark, schema, [record, record])), ["message_id"]
    )
    assert_rows_equal(decoded_df, [("adt", 2, 40, at("2025-05-01"), "ok", "M1")])
