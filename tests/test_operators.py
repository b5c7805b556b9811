"""Compare operators with brute-force results on random rows with nulls, duplicates and key skew."""

import random
from datetime import date, timedelta

import pytest

from lendfunnel.operators import joins, spans
from lendfunnel.operators.chains import trace_to_roots
from lendfunnel.operators.grouping import repeat_rows
from tests.comparing import assert_same_rows, rows

# The date range spans the Unix epoch to cover both negative and positive time buckets.
FIRST = date(1969, 11, 20)
LAST = date(1970, 2, 10)
DAYS = [FIRST + timedelta(n) for n in range((LAST - FIRST).days + 1)]


def generate_keyed_dates(seed, size):
    rng = random.Random(seed)
    return [
        (rng.choice([1, 1, 2, 3, None]), rng.choice([*DAYS, None])) for _ in range(size)
    ]


def generate_keyed_intervals(seed, size):
    rng = random.Random(seed)
    lengths = [-2, 0, 0, 1, 3, 6, 40]
    return [
        (k, d, d and d + timedelta(rng.choice(lengths)))
        for k, d in generate_keyed_dates(seed, size)
    ]


def test_range_join(spark):
    points = generate_keyed_dates(1, 200)
    intervals = generate_keyed_intervals(2, 60)
    joined_df = joins.range_join(
        spark.createDataFrame(points, "k int, day date"),
        spark.createDataFrame(
            [(*interval, n) for n, interval in enumerate(intervals)],
            "k int, first_day date, last_day date, n int",
        ),
        ["k"],
        "day",
    )
    expected = [
        (key, day, n)
        for key, day in points
        for n, (interval_key, start, end) in enumerate(intervals)
        if key and day and start and key == interval_key and start <= day <= end
    ]
    assert_same_rows(rows(joined_df), expected)


@pytest.mark.parametrize("earliest", [None, DAYS[40]])
def test_asof_join(spark, earliest):
    points = [
        (k, day)
        for k, day in generate_keyed_dates(3, 200)
        if not day or day >= (earliest or FIRST)
    ]
    history = list({*generate_keyed_dates(4, 25), (1, None)})
    joined_df = joins.asof_join(
        spark.createDataFrame(points, "k int, day date"),
        spark.createDataFrame(history, "k int, since date"),
        ["k"],
        day="day",
        history_day="since",
        expiry="date_add(since, 9)",
        since=earliest and f"DATE '{earliest}'",
        how="left",
    )

    def find_latest_match(key, day):
        candidates = [
            since
            for history_key, since in history
            if key and day and since and history_key == key
        ]
        return max(
            (since for since in candidates if 0 <= (day - since).days <= 9),
            default=None,
        )

    assert_same_rows(
        rows(joined_df),
        [(key, day, find_latest_match(key, day)) for key, day in points],
    )


def test_skew_safe_left_join_matches_standard_left_join(spark):
    left_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (4, "b"), (None, "c")], "k int, name string"
    )
    right_df = spark.createDataFrame(generate_keyed_dates(5, 50), "k int, day date")
    expected = rows(left_df.join(right_df, "k", "left"))
    assert rows(joins.skew_safe_left_join(left_df, right_df, ["k"])) == expected


def test_spans_are_clipped_merged_and_counted(spark):
    intervals = [
        interval for interval in generate_keyed_intervals(6, 30) if interval[0]
    ]
    period = DAYS[5:-5]
    covered = {
        (k, d)
        for k, start, end in intervals
        for d in period
        if start and start <= d <= end
    }
    intervals_df = spark.createDataFrame(
        intervals, "k int, start_date date, end_date date"
    )
    merged_df = spans.merge_spans(
        spans.clip(intervals_df, period[0], period[-1]), ["k"]
    )

    merged_spans = rows(merged_df, "k", "first_day", "last_day")
    assert {
        (k, d) for k, start, end in merged_spans for d in DAYS if start <= d <= end
    } == covered
    assert len(merged_spans) == sum(
        (k, d - timedelta(1)) not in covered for k, d in covered
    )

    counts_df = spans.count_spans_per_day(
        merged_df, {"k": [1, 2, 3, 4]}, period[0], period[-1]
    )
    assert rows(counts_df) == [
        (k, d, int((k, d) in covered)) for k in (1, 2, 3, 4) for d in period
    ]


def test_repeat_rows_handles_counts_above_block_size(spark):
    counts = [(1, 1), (2, 65_536), (3, 140_001)]
    repeated_df = repeat_rows(spark.createDataFrame(counts, "k int, n long"), "n")
    assert rows(repeated_df.groupBy("k").count()) == counts


@pytest.mark.parametrize(
    "length, top", [(3, None), (4, -1), (5, -1), (9, None), (130, -1)]
)
def test_trace_to_roots_handles_cycles_and_skewed_parent(spark, length, top):
    parents = {0: top, **{n: n - 1 for n in range(1, length)}}
    parents |= {500: 500, 501: 502, 502: 503, 503: 501, 504: 501, 505: 504, 506: None}
    parents |= {n: 1 for n in range(600, 700)}

    def walk_to_root(node):
        path = [node]
        while parents[path[-1]] in parents:
            if parents[path[-1]] in path:
                return node, None, None, None
            path.append(parents[path[-1]])
        return node, path[-1], len(path) - 1, sum(n + 1 for n in path[:-1])

    nodes = [(node, parent, node + 1) for node, parent in parents.items()]
    traced_df = trace_to_roots(
        spark.createDataFrame(nodes, "id long, parent long, weight long")
    )
    assert_same_rows(rows(traced_df), map(walk_to_root, parents))
