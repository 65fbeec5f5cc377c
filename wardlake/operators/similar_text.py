"""Edit-distance similarity self-join within blocks, without an all-pairs comparison.

Texts are first deduplicated within each block. Candidates then come from lossless filters:

* Segments (Li, Deng, Wang and Feng, "Pass-Join", 2011). Split the shorter text into k + 1 segments;
  k edits leave one segment intact, near its original position. This is cheap, but a common segment
  such as a first name becomes a hot key.
* Deletions (Bocek, Hunt and Stiller, "FastSS", 2007), used instead for such hot keys. Texts
  within k edits become equal when up to k characters are deleted from each. There are more keys
  per text, but very few false positives, regardless of block size.
* Rare chunks (Qin, Wang, Lu, Xiao and Lin, 2011), used where there would be too many deletion
  keys. Any k + 1 of a long text's short chunks are sufficient, so the rarest are chosen. If even
  these are hot, the join is salted to spread the comparisons over buckets (``tiles``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.operators.relational import first_per_key, union_by_name
from wardlake.operators.skew import join_lookup
from wardlake.sources.scratch import Materializer, pins_its_steps

_LARGE_BLOCK_THRESHOLD = 200

# The number of deletion keys grows polynomially with text length, and the number of chunks only linearly.
_MAX_LENGTH_FOR_DELETION_KEYS = 32
_CHUNK_CHARACTERS = 4

_RECORDS_PER_TILE = 256


@pins_its_steps
def similar_pairs(
    records: DataFrame,
    max_edits: int,
    crowded_above: int = _LARGE_BLOCK_THRESHOLD,
    *,
    pin: Materializer,
) -> DataFrame:
    """Return each same-block pair ``id_a`` < ``id_b`` within ``max_edits``, with its Levenshtein distance as ``edits``.

    ``records`` has the columns ``id``, ``block`` and ``text``. Blocks and texts must not be null.
    """
    num_salts = F.ceil(F.count("*") / _RECORDS_PER_TILE).cast("int")
    distinct_texts = records.groupBy("block", "text").agg(
        F.count("*").alias("copies"), num_salts.alias("tiles")
    )
    exact_matches = distinct_texts.filter(F.col("copies") > 1).select(
        "block", "text", F.col("text").alias("other")
    )
    fuzzy_matches = _find_similar_pairs(
        distinct_texts.select("block", "text"), max_edits, crowded_above, pin
    )
    matches = fuzzy_matches.unionByName(exact_matches.withColumn("edits", F.lit(0)))

    # Every pair below is a true match. Salting spreads the pairs of a heavily duplicated text across tasks.
    salted_records = records.join(distinct_texts, ["block", "text"]).select(
        "block",
        F.col("text").alias("other"),
        F.pmod(F.hash("id"), "tiles").alias("tile"),
        F.col("id").alias("other_id"),
    )
    return (
        matches.join(
            distinct_texts.select("block", F.col("text").alias("other"), "tiles"),
            ["block", "other"],
        )
        .join(records, ["block", "text"])
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .join(salted_records.hint("merge"), ["block", "other", "tile"])
        .filter((F.col("edits") > 0) | (F.col("id") < F.col("other_id")))
        .select(
            F.least("id", "other_id").alias("id_a"),
            F.greatest("id", "other_id").alias("id_b"),
            "edits",
        )
    )


def _find_similar_pairs(
    texts: DataFrame, max_edits: int, crowded_above: int, pin: Materializer
) -> DataFrame:
    """Return each pair of distinct texts within ``max_edits`` once, as (block, text, other, edits)."""
    segment_ids = range(max_edits + 1)
    index_positions = [(0, segment_id, 0) for segment_id in segment_ids]
    # Segment i can be shifted by at most i edits on its left, leaving k - i edits for its right.
    probe_positions = [
        (length_diff, segment_id, shift)
        for length_diff in segment_ids
        for segment_id in segment_ids
        for shift in range(-segment_id, segment_id + 1)
        if abs(length_diff - shift) <= max_edits - segment_id
    ]
    segments = _generate_segment_keys(texts, index_positions, len(segment_ids))
    probes = _generate_segment_keys(texts, probe_positions, len(segment_ids))
    hot_keys = pin(
        segments.groupBy("key").count().filter(F.col("count") > crowded_above)
    )
    if hot_keys.isEmpty():
        return _verified(segments, probes, max_edits).distinct()

    segments, probes = (
        join_lookup(keyed_df, hot_keys, ["key"], "left")
        for keyed_df in (segments, probes)
    )
    is_hot = F.col("count").isNotNull()
    hot_texts = pin(probes.filter(is_hot).select("block", "text").distinct())
    # The shorter text of a pair determines which filter finds it; the chunk filter needs k + 1 full chunks.
    length = F.length("text")
    length_cutoff = max(
        _MAX_LENGTH_FOR_DELETION_KEYS, _CHUNK_CHARACTERS * len(segment_ids)
    )
    deletion_keys = _generate_deletion_keys(
        hot_texts.filter(length <= length_cutoff + max_edits), max_edits
    )
    match_dfs = [
        _verified(segments.filter(~is_hot), probes.filter(~is_hot), max_edits),
        _verified(deletion_keys, deletion_keys, max_edits),
        _verified(
            *_generate_rare_chunk_keys(
                hot_texts.filter(length > length_cutoff), max_edits, pin
            ),
            max_edits,
        ),
    ]
    return union_by_name(match_dfs).distinct()


def _generate_segment_keys(
    texts: DataFrame, positions: list[tuple[int, int, int]], num_segments: int
) -> DataFrame:
    """Generate one join key per text and (length_diff, segment_id, shift) position.

    Segment bounds are computed for a text ``length_diff`` characters shorter, then offset by ``shift``.
    """
    length_diff, segment_id, shift = (F.col("place")[index] for index in range(3))
    length = F.length("text") - length_diff
    start, end = (
        F.floor(length * boundary / num_segments).cast("int")
        for boundary in (segment_id, segment_id + 1)
    )
    segment = F.substring("text", start + shift + 1, end - start)
    return (
        texts.withColumn(
            "place", F.explode(F.lit([list(position) for position in positions]))
        )
        .filter(length >= 0)
        .select(
            "block",
            "text",
            F.xxhash64("block", length, segment_id, segment).alias("key"),
        )
    )


def _generate_deletion_keys(texts: DataFrame, max_edits: int) -> DataFrame:
    """Generate one join key per variant obtained by deleting up to ``max_edits`` characters.

    Deletions go from right to left, and position 0 is a no-op. Only the last character in a run of
    identical characters is deleted, to avoid duplicate variants.
    """
    variant, delete_pos = F.col("rest"), F.col("cut")
    is_run_end = F.substring(variant, delete_pos, 1) != F.substring(
        variant, delete_pos + 1, 1
    )
    variants = texts.withColumns({"rest": F.col("text"), "cut": F.length("text") + 1})
    for _ in range(max_edits):
        variants = (
            variants.withColumn(
                "cut",
                F.explode(F.sequence(F.lit(0), F.greatest(delete_pos - 1, F.lit(0)))),
            )
            .filter((delete_pos == 0) | is_run_end)
            .withColumn(
                "rest",
                F.when(
                    delete_pos > 0, F.overlay(variant, F.lit(""), delete_pos, 1)
                ).otherwise(variant),
            )
        )
    return variants.select("block", "text", F.xxhash64("block", variant).alias("key"))


def _generate_rare_chunk_keys(
    texts: DataFrame, max_edits: int, pin: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return salted index keys for each text's rarest chunks, and probe keys for every shift within ``max_edits``."""

    def generate_chunk_keys(max_shift: int) -> DataFrame:
        start = F.col("chunk") * _CHUNK_CHARACTERS + F.col("shift")
        key = F.xxhash64(
            "block", "chunk", F.substring("text", start + 1, _CHUNK_CHARACTERS)
        )
        last_chunk = ((F.length("text") + max_shift) / _CHUNK_CHARACTERS).cast(
            "int"
        ) - 1
        return (
            texts.withColumn("chunk", F.explode(F.sequence(F.lit(0), last_chunk)))
            .withColumn(
                "shift", F.explode(F.sequence(F.lit(-max_shift), F.lit(max_shift)))
            )
            .filter(start >= 0)
            .select("block", "text", key.alias("key"))
        )

    chunks_with_counts = join_lookup(
        generate_chunk_keys(0),
        pin(generate_chunk_keys(0).groupBy("key").count()),
        ["key"],
    )
    rarest_chunks = pin(
        first_per_key(
            chunks_with_counts,
            ["block", "text"],
            [F.asc("count"), F.asc("key")],
            max_edits + 1,
        )
    )
    salt_counts = pin(
        rarest_chunks.groupBy("key").agg(
            F.ceil(F.count("*") / _RECORDS_PER_TILE).cast("int").alias("tiles")
        )
    )

    def salt_keys(keyed_df: DataFrame, salt: Column) -> DataFrame:
        salted_df = join_lookup(keyed_df, salt_counts, ["key"]).withColumn("tile", salt)
        return salted_df.select("block", "text", F.xxhash64("key", "tile").alias("key"))

    all_salts = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return salt_keys(rarest_chunks, F.pmod(F.hash("text"), "tiles")), salt_keys(
        generate_chunk_keys(max_edits), all_salts
    )


def _verified(shorter_df: DataFrame, longer_df: DataFrame, max_edits: int) -> DataFrame:
    def sort_key(text_col: str) -> Column:
        return F.struct(
            F.length(text_col).alias("length"), F.col(text_col).alias("text")
        )

    other_df = longer_df.select(
        "key", F.col("block").alias("other_block"), F.col("text").alias("other")
    )
    # Spark estimates an exploded table to be as small as its input; the merge hint prevents a broadcast join.
    return (
        shorter_df.join(other_df.hint("merge"), "key")
        .filter(sort_key("text") < sort_key("other"))
        .withColumn("edits", F.levenshtein("text", "other", max_edits))
        .filter((F.col("edits") > 0) & (F.col("block") == F.col("other_block")))
        .select("block", "text", "other", "edits")
    )
