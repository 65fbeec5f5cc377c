"""Read small CSV deliveries with schema drift between files.

Spark's CSV reader applies one header to all files. This module loads each file as a row of
``file_name``, ``delivered_at`` and ``content``, and parses its lines against its own header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LINE_END = r"\r?\n"
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_AFTER_COMMA = rf",({_QUOTED}(?=,|\z)|[^,]*+)"


def read_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each non-empty file in ``input_dir`` as a row of ``file_name``, ``delivered_at`` and ``content``."""
    return (
        spark.read.format("binaryFile")
        .load(input_dir)
        .select(
            F.col("_metadata.file_name").alias("file_name"),
            F.col("modificationTime").alias("delivered_at"),
            F.col("content").cast("string"),
        )
    )


def detect_header_drift(
    files_df: DataFrame, expected_columns: Sequence[str]
) -> DataFrame:
    """Report the missing and unexpected columns in each file's header."""
    actual_names = F.col("names")
    expected_names = F.lit(list(expected_columns))
    header_matches = (F.size("missing") == 0) & (F.size("unexpected") == 0)
    return (
        files_df.withColumn("names", F.array_remove(_parse_header(), ""))
        .select(
            "file_name",
            "delivered_at",
            F.sort_array(F.array_except(expected_names, actual_names)).alias("missing"),
            F.sort_array(F.array_except(actual_names, expected_names)).alias(
                "unexpected"
            ),
        )
        .withColumn("status", F.when(header_matches, "OK").otherwise("ALERT"))
    )


def has_columns(columns: Sequence[str]) -> Column:
    """Return a boolean column that is true if a file's header contains all of ``columns``."""
    return F.size(F.array_except(F.lit(list(columns)), _parse_header())) == 0


def parse_delivery_rows(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each non-empty data line into a row, mapping fields to ``columns`` by header name.

    Missing and empty fields are null. Values of unexpected columns are kept in ``extra_fields`` as
    ``name=value;...``, and ``ragged`` flags lines whose field count differs from the header's.
    """
    header, fields = F.col("header"), F.col("fields")
    lines_df = (
        files_df.select("file_name", "content", _parse_header().alias("header"))
        .select(
            "file_name",
            "header",
            F.posexplode(F.split("content", _LINE_END)).alias("line_no", "line"),
        )
        .filter((F.col("line_no") > 0) & (F.col("line") != ""))
        .withColumn("fields", _split_fields(F.col("line")))
    )

    def get_field(index: Column) -> Column:
        value = F.get(fields, index.cast("int"))
        return F.when(value != "", value)

    extra_fields = F.transform(
        header,
        lambda name, index: F.when(
            ~name.isin(*columns), F.concat(name, F.lit("="), get_field(index))
        ),
    )
    return lines_df.select(
        *[
            get_field(F.array_position(header, name) - 1).alias(name)
            for name in columns
        ],
        F.nullif(F.array_join(extra_fields, ";"), F.lit("")).alias("extra_fields"),
        (F.size(fields) != F.size(header)).alias("ragged"),
        F.col("file_name").alias("_source_file"),
    )


def _parse_header() -> Column:
    return _split_fields(F.split("content", _LINE_END, 2)[0])


def _split_fields(line: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.rlike(rf"^{_QUOTED}\z"), unquoted).otherwise(field)
