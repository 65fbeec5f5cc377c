"""Test generic operators against brute-force references, using low thresholds to exercise hot-key handling."""

import math
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.brute_force import (
    find_connected_components,
    edit_distance,
    compute_exact_pagerank,
)
from tests.support import assert_rows_equal, at, create_df, collect_rows
from wardlake.operators.asof import asof_join
from wardlake.operators.components import connected_components
from wardlake.operators.frequent import find_frequent_values
from wardlake.operators.ordered import scan_in_order
from wardlake.operators.pagerank import pagerank
from wardlake.operators.quantiles import exact_quantiles
from wardlake.operators.similar_text import similar_pairs
from wardlake.operators.spells import merge_spells, preaggregate_spells
from wardlake.operators.throttle import throttle
from wardlake.sources.scratch import pin

EVENT_SCHEMA = "key string, time timestamp"
SKEWED_KEYS = ["hot", "hot", "hot", "a", "b", None]


def timestamp_at_minute(minute):
    return at("2025-03-09 00:00") + timedelta(minutes=minute)


@pytest.mark.parametrize("hot_rows", [1, 7, 1000])
def test_ordered_scan_carries_values_across_slices(spark, hot_rows):
    choice = Random(1).choice
    positions = [*range(40), -(10**9)]
    rows = [
        (choice(SKEWED_KEYS), choice(positions), id_, choice([id_, None, None]))
        for id_ in range(300)
    ]
    value = F.col("value")
    result_df = scan_in_order(
        create_df(spark, "key string, position int, id int, value int", rows),
        ["key"],
        ["position", "id"],
        hot_rows=hot_rows,
        previous={"before": value},
        following={"after": value},
        running={"total": value},
    )

    expected = []
    for row in rows:
        peers = sorted(
            other[1:] for other in rows if other[0] == row[0] and other[3] is not None
        )
        before = [peer[2] for peer in peers if peer[:2] < row[1:3]]
        after = [peer[2] for peer in peers if peer[:2] > row[1:3]]
        running = [peer[2] for peer in peers if peer[:2] <= row[1:3]]
        expected.append(
            (
                *row,
                [None, *before][-1],
                [*after, None][0],
                sum(running) if running else None,
            )
        )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("direction", ["previous", "following"])
def test_asof_join_matches_nearest_row_within_tolerance(spark, direction):
    rng, tolerance = Random(2), timedelta(minutes=3)
    left_rows = [
        (rng.choice(SKEWED_KEYS), timestamp_at_minute(rng.randrange(10, 90)))
        for _ in range(200)
    ]
    right_rows = [
        (rng.choice(SKEWED_KEYS), timestamp_at_minute(rng.randrange(100)), id_)
        for id_ in range(90)
    ]
    dfs = create_df(spark, EVENT_SCHEMA, left_rows), create_df(
        spark, f"{EVENT_SCHEMA}, id int", right_rows
    )
    joined_df = asof_join(*dfs, ["key"], "time", direction, tolerance, pin, hot_rows=5)

    def find_nearest_id(key, time):
        start, end, pick = (
            (time - tolerance, time, max)
            if direction == "previous"
            else (time, time + tolerance, min)
        )
        candidates = [
            row
            for row in right_rows
            if key is not None and row[0] == key and start <= row[1] <= end
        ]
        return pick(candidates)[2] if candidates else None

    assert_rows_equal(
        joined_df.select("key", "time", "match.id"),
        [(*row, find_nearest_id(*row)) for row in set(left_rows)],
    )


def test_quantiles_are_exact_for_any_distribution(spark):
    rng = Random(3)
    groups = {
        "spread": [
            rng.uniform(-1, 1) * 10 ** rng.randrange(-9, 300) for _ in range(500)
        ],
        "one bin": [1e6 + rng.random() for _ in range(300)],
        "ties": [rng.choice([-1.0, 0.0, 0.0, 2.5]) for _ in range(200)],
        "hundred": [float(value) for value in range(100)],
        None: [4.0],
    }
    quantiles = {"least": 0, "low": 0.07, "middle": 0.5, "high": 0.975, "most": 1}
    rows = [
        (key, value)
        for key, values in {**groups, "no values": []}.items()
        for value in (*values, None)
    ]
    expected = [
        (
            key,
            *[
                sorted(values)[max(0, math.ceil(Fraction(str(q)) * len(values)) - 1)]
                for q in quantiles.values()
            ],
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(
            create_df(spark, "key string, value double", rows),
            ["key"],
            "value",
            quantiles,
        ),
        expected,
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = Random(4)
    chain = [(node, node + 1) for node in range(300)]
    star = [(1000, node) for node in range(1001, 1100)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = [*chain, *star, *star, *random_edges, (5000, 5000)]
    expected = [
        (node, min(component), len(component))
        for component in find_connected_components(edges)
        if len(component) > 1
        for node in component
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a int, b int", edges)), expected
    )


@pytest.mark.parametrize(
    ("max_edits", "crowded_above"), [(1, 1000), (2, 1000), (2, 3), (2, 0)]
)
def test_similar_pairs_returns_each_pair_once(spark, max_edits, crowded_above):
    rng = Random(5)
    texts = ["".join(rng.choices("ab𝒸", k=rng.randint(1, 8))) for _ in range(160)]
    texts += [
        "x" * length + suffix
        for length in (*range(29, 37), *range(61, 67))
        for suffix in ("", "y")
    ]
    long_text = "".join(rng.choices("abc", k=42))
    for _ in range(60):
        position = rng.randrange(42)
        base_text = rng.choice([long_text, long_text, texts[-1]])
        texts.append(
            base_text[:position]
            + rng.choice(["", "z"])
            + base_text[position + rng.randrange(2) :]
        )
    records = [(id_, rng.choice("AAB"), text) for id_, text in enumerate(texts)]
    distances = [
        (a[0], b[0], edit_distance(a[2], b[2]))
        for a, b in combinations(records, 2)
        if a[1] == b[1]
    ]
    pairs_df = similar_pairs(
        create_df(spark, "id int, block string, text string", records),
        max_edits,
        crowded_above,
    )
    assert_rows_equal(pairs_df, [pair for pair in distances if pair[2] <= max_edits])


def test_similar_pairs_keeps_all_pairs_for_heavily_duplicated_text(spark):
    df = spark.range(601).select(
        "id", F.lit("A").alias("block"), F.expr("if(id = 0, 'do', 'doe') AS text")
    )
    assert_rows_equal(
        similar_pairs(df, 2).distinct().groupBy("edits").count(),
        [(0, math.comb(600, 2)), (1, 600)],
    )


def test_pagerank_meets_error_bound_with_dangling_nodes_and_cycles(spark):
    rng, nodes = Random(6), list(range(30))
    pairs = {(rng.randrange(20), rng.randrange(25)) for _ in range(50)} | {
        (0, 26),
        (26, 27),
        (27, 26),
    }
    edges = [(*pair, rng.choice([1, 2, 500])) for pair in sorted(pairs)]
    scores_df = pagerank(
        spark.range(30).toDF("node"),
        create_df(spark, "source bigint, target bigint, weight int", edges),
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        compute_exact_pagerank(nodes, edges), rel=1e-3
    )


def test_finds_frequent_values_that_dominate_no_partition(spark):
    values = [*range(3000), *[-1] * 40, *[-2] * 31, *[-3] * 20]
    df = create_df(spark, "value int", [(value,) for value in values]).repartition(9)
    expected = [
        (value, count, len(values))
        for value, count in Counter(values).items()
        if count * 100 >= len(values)
    ]
    assert len(expected) == 2
    assert_rows_equal(find_frequent_values(df, "value", 0.01), expected)


def test_spell_ends_only_when_inactivity_exceeds_gap(spark):
    gap = timedelta(minutes=10)
    counts = {"events": F.count("*")}
    times = [
        timestamp_at_minute(0),
        timestamp_at_minute(10),
        timestamp_at_minute(10),
        timestamp_at_minute(19),
        timestamp_at_minute(29) + timedelta(microseconds=1),
    ]
    partial_df = preaggregate_spells(
        create_df(spark, EVENT_SCHEMA, [("a", time) for time in times]),
        ["key"],
        "time",
        gap,
        counts,
    )
    spells_df = merge_spells(partial_df, ["key"], gap, counts)
    assert_rows_equal(
        spells_df, [("a", times[0], times[3], 4), ("a", times[4], times[4], 1)]
    )


@pytest.mark.parametrize("lookahead", [6, 1000])
def test_throttle_measures_cooldown_from_last_accepted_event(spark, lookahead):
    rng, cooldown = Random(7), timedelta(minutes=20)
    events = sorted(
        (rng.choice("aaab"), timestamp_at_minute(rng.randrange(200)))
        for _ in range(150)
    )
    expected, last_accepted = [], {}
    for key, time in events:
        if key not in last_accepted or time - last_accepted[key] >= cooldown:
            last_accepted[key] = time
        expected.append((key, time, last_accepted[key]))
    df = create_df(spark, EVENT_SCHEMA, events)
    assert_rows_equal(throttle(df, "key", "time", cooldown, pin, lookahead), expected)
