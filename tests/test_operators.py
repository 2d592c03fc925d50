"""Tests for the generic operators against brute-force references, using seeded random data with one hot key."""

from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gaugebook.functions.times import DAY_SECONDS
from gaugebook.operators import intervals
from gaugebook.operators.coincidences import repeated_coincidences
from gaugebook.operators.components import connected_components
from gaugebook.operators.ids import assign_surrogate_ids
from gaugebook.operators.merge import keep_latest, merge_upsert
from gaugebook.operators.quantiles import exact_quantiles
from gaugebook.operators.running import (
    aggregate_as_of,
    max_before,
    min_following,
    with_running_aggregates,
    sum_before,
    with_range_blocks,
)
from gaugebook.operators.shares import allocate_by_weight
from gaugebook.operators.spelling import fuzzy_match_names
from gaugebook.sources.scratch import materialize
from tests.rows import collect_multiset, create_df, collect_tuples

KEYS = [1, 1, 1, 2, 3]
INTERVALS_SCHEMA = "key bigint, start bigint, end bigint"


def random_intervals(seed):
    """Generate intervals on a three-hour grid around the Unix epoch, so they often touch, nest, repeat and span midnight."""
    rng, step = Random(seed), 10_800
    starts = (rng.randrange(-150, 150) * step for _ in range(120))
    return [
        (rng.choice(KEYS), start, start + rng.choice([1, 1, 2, 3, 20]) * step)
        for start in starts
    ]


def test_keep_latest_treats_null_version_as_oldest(spark):
    df = create_df(
        spark, "key bigint, version bigint", [(1, -5), (1, None), (1, -9), (2, None)]
    )
    assert collect_multiset(keep_latest(df, ["key"], "version")) == Counter(
        [(1, -5), (2, None)]
    )


def test_upsert_replaces_whole_rows_and_keeps_unmatched_rows(spark):
    schema = "key bigint, value string, version bigint"
    target = create_df(spark, schema, [(1, "old", 99), (2, "kept", 1)])
    source = create_df(spark, schema, [(1, "first", 1), (1, None, 2), (3, "new", 1)])
    merged = merge_upsert(target, source, ["key"], "version")
    assert collect_multiset(merged) == Counter(
        [(1, None, 2), (2, "kept", 1), (3, "new", 1)]
    )
    merged_keep_newer = merge_upsert(
        target, source, ["key"], "version", keep_newer=True
    )
    assert collect_multiset(merged_keep_newer) == Counter(
        [(1, "old", 99), (2, "kept", 1), (3, "new", 1)]
    )


def test_surrogate_ids_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(500).select(F.floor(F.col("id") / 2).alias("value"))
    with_ids, last_id = assign_surrogate_ids(df, "row_id", after=2**40)
    assert last_id == 2**40 + 500
    assert sorted(collect_tuples(with_ids, "row_id")) == [
        (2**40 + offset,) for offset in range(1, 501)
    ]
    assert collect_multiset(with_ids) == collect_multiset(
        assign_surrogate_ids(df.repartition(7), "row_id", after=2**40)[0]
    )
    assert assign_surrogate_ids(df.limit(0), "row_id", after=5)[1] == 5


def test_surrogate_ids_are_stable_across_task_retries(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    df = spark.range(200, numPartitions=2)
    retried, _ = assign_surrogate_ids(inject_task_failure(df), "row_id")
    assert collect_multiset(
        materialize(inject_task_failure(retried))
    ) == collect_multiset(assign_surrogate_ids(df, "row_id")[0])


@pytest.mark.parametrize("gap", [0, 21_600])
def test_merged_intervals_match_reference_sweep(spark, gap):
    rows, expected = random_intervals(gap), []
    for key, start, end in sorted(rows):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            _, merged_start, merged_end, count = expected.pop()
            expected.append((key, merged_start, max(merged_end, end), count + 1))
        else:
            expected.append((key, start, end, 1))
    assert (
        sorted(
            collect_tuples(
                intervals.merge_intervals(
                    create_df(spark, INTERVALS_SCHEMA, rows), ["key"], F.lit(1), gap
                )
            )
        )
        == expected
    )


def test_trim_overlaps_assigns_each_hour_to_earliest_interval(spark):
    rows = [
        (*interval, f"label {index % 7}")
        for index, interval in enumerate(random_intervals(1))
    ]
    expected_labels = {}
    for key, start, end, label in sorted(
        rows, key=lambda row: (row[1], -row[2], row[3])
    ):
        for hour in range(start, end, 3600):
            expected_labels.setdefault((key, hour), label)
    trimmed = intervals.trim_overlaps(
        create_df(spark, f"{INTERVALS_SCHEMA}, label string", rows), ["key"], "label"
    )
    actual = [
        ((key, hour), label)
        for key, label, start, end in collect_tuples(trimmed)
        for hour in range(start, end, 3600)
    ]
    assert sorted(actual) == sorted(expected_labels.items())


def test_covered_seconds_match_count_of_covered_hours(spark):
    rows = random_intervals(7)

    def count_hours_per_day(interval_rows):
        hours = {
            (key, hour)
            for key, start, end in interval_rows
            for hour in range(start, end, 3600)
        }
        return Counter((key, hour // DAY_SECONDS) for key, hour in hours)

    all_hours = count_hours_per_day(rows)
    short_hours = count_hours_per_day(row for row in rows if row[2] - row[1] < 20_000)
    filters = {"of_all": F.lit(True), "of_short": intervals.interval_length() < 20_000}
    covered = intervals.covered_seconds_by_day(
        create_df(spark, INTERVALS_SCHEMA, rows), ["key"], filters
    )
    assert collect_multiset(covered) == Counter(
        (*key_day, 3600 * all_hours[key_day], 3600 * short_hours[key_day])
        for key_day in all_hours
    )


def test_interval_ending_at_midnight_excludes_next_day(spark):
    segments = intervals.split_intervals(
        create_df(spark, INTERVALS_SCHEMA, [(1, -10, DAY_SECONDS)]), "day", DAY_SECONDS
    )
    assert sorted(collect_tuples(segments, "day", "start", "end")) == [
        (-1, -10, 0),
        (0, 0, DAY_SECONDS),
    ]


def test_expand_range_handles_ranges_exceeding_max_array_length(spark):
    last = 2 * intervals.MAX_ARRAY_LENGTH
    expanded = intervals.expand_range(spark.range(1), "number", F.lit(-3), F.lit(last))
    assert sorted(number for (number,) in collect_tuples(expanded, "number")) == list(
        range(-3, last + 1)
    )


def test_points_join_to_all_containing_intervals(spark):
    rng = Random(2)
    interval_rows = [
        (*interval, interval_id)
        for interval_id, interval in enumerate(random_intervals(2))
    ]
    points = [
        (rng.choice(KEYS), rng.randrange(-150, 150) * 10_800 - rng.randrange(2))
        for _ in range(300)
    ]
    joined = intervals.join_points_to_intervals(
        create_df(spark, "key bigint, at bigint", points),
        create_df(spark, f"{INTERVALS_SCHEMA}, number bigint", interval_rows),
        ["key"],
        F.col("at"),
    )
    assert collect_multiset(joined, "at", "number") == Counter(
        (ts, interval_id)
        for key, ts in points
        for interval_key, start, end, interval_id in interval_rows
        if key == interval_key and start <= ts < end
    )


@pytest.mark.parametrize("natural_blocks", [True, False])
def test_running_aggregates_across_blocks_match_single_pass_per_key(
    spark, natural_blocks
):
    rng = Random(3)
    rows = [
        (rng.choice(KEYS), position, rng.choice([None, *range(-5, 50)]))
        for position in range(200)
    ]
    df = create_df(spark, "key bigint, place bigint, value bigint", rows)
    if natural_blocks:
        with_blocks = df.withColumn("block", F.floor(F.col("place") / 9))
    else:
        with_blocks = with_range_blocks(df, ["key"], ["place"], "block")
    aggregates = {
        "total": sum_before("value"),
        "highest": max_before("value"),
        "lowest": min_following("value"),
    }
    results = collect_tuples(
        with_running_aggregates(with_blocks, ["key"], "block", ["place"], aggregates),
        "key",
        "place",
        *aggregates,
    )
    assert len(results) == len(rows)
    for key, position, *actual in results:
        preceding = [
            value
            for row_key, _, value in rows[:position]
            if row_key == key and value is not None
        ]
        following = [
            value
            for row_key, _, value in rows[position + 1 :]
            if row_key == key and value is not None
        ]
        assert actual == [
            sum(preceding),
            max(preceding, default=None),
            min(following, default=None),
        ]


def test_aggregate_as_of_treats_equal_timestamp_as_following(spark):
    df = create_df(
        spark,
        "key bigint, at timestamp_ntz, value bigint",
        [(1, "2026-01-01", 1), (1, "2026-01-09", 10)],
    )
    as_of_points = [
        (1, "2026-01-01"),
        (1, "2026-01-05"),
        (1, "2026-01-05"),
        (1, "2026-01-09 00:00:01"),
        (2, "2026-01-05"),
    ]
    aggregates = {"before": sum_before("value"), "next": min_following("value")}
    actual = aggregate_as_of(
        create_df(spark, "key bigint, at timestamp_ntz", as_of_points),
        df,
        ["key"],
        "at",
        aggregates,
    )
    assert collect_tuples(actual.orderBy("key", "at"), *aggregates) == [
        (0, 1),
        (1, 10),
        (11, None),
        (0, None),
    ]


def test_exact_quantiles_match_full_sort(spark):
    rng = Random(4)
    rows = [
        (rng.choice(KEYS), rng.randint(-(2**22), 2**22), rng.randint(1, 9))
        for _ in range(300)
    ]
    rows += [(4, 7, 1), (5, 7, 1), (5, 7, 1), (5, 2**40, 2)]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    values_by_key = defaultdict(list)
    for key, value, weight in sorted(rows):
        values_by_key[key] += [value] * weight
    expected = [
        (key, *(values[-(-len(values) * p // 100) - 1] for p in percentiles.values()))
        for key, values in values_by_key.items()
    ]
    counts = create_df(spark, "key bigint, value bigint, weight bigint", rows)
    assert (
        sorted(
            collect_tuples(
                exact_quantiles(counts, ["key"], "value", "weight", percentiles)
            )
        )
        == expected
    )


def test_connected_components_merge_across_chunks(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    rng = Random(5)
    chain = rng.sample(range(-300, 0), 300)
    star = list(range(100))
    pair = [2**40, 2**41]
    edges = [*pairwise(chain), *((50, leaf) for leaf in star), tuple(pair), tuple(pair)]
    rng.shuffle(edges)
    members = defaultdict(list)
    for node, component in collect_tuples(
        connected_components(create_df(spark, "left bigint, right bigint", edges), 40)
    ):
        members[component].append(node)
    assert sorted(map(sorted, members.values())) == [sorted(chain), star, pair]


def test_clique_is_split_across_tasks_with_few_bridge_edges(spark):
    days = spark.range(2_000).selectExpr(
        "0 AS key", "id DIV 2 AS node", "id % 2 AS day"
    )
    windows = days.selectExpr("*", "day AS start", "day AS end")
    points = days.withColumnRenamed("day", "second")
    linked = materialize(repeated_coincidences(windows, points, "key", tile_nodes=400))
    assert collect_multiset(
        linked.groupBy("node").agg(F.count("*"), F.sum("links")).drop("node")
    ) == {(3, 999): 1_000}
    assert linked.agg(F.avg(F.size("bridges"))).first()[0] < 2


def test_allocations_sum_to_total_with_rounding_error_below_one_unit(spark):
    rng = Random(9)
    amounts = {1: 10**17 + 1, 2: 7, 3: 0}
    rows = [
        (rng.choice(KEYS), member, rng.choice([1, 3, 10**14])) for member in range(200)
    ]
    weighted = create_df(spark, "key bigint, member bigint, weight bigint", rows)
    with_amounts = weighted.join(
        create_df(spark, "key bigint, amount bigint", amounts.items()), "key"
    )
    shares = collect_tuples(
        allocate_by_weight(with_amounts, ["key"], "member", "weight", "amount"),
        "key",
        "weight",
        "share",
    )
    assert len(shares) == len(rows)
    for key, amount in amounts.items():
        group_shares = [
            (weight, share) for row_key, weight, share in shares if row_key == key
        ]
        total_weight = sum(weight for weight, _ in group_shares)
        assert sum(share for _, share in group_shares) == amount
        assert all(
            abs(share * total_weight - weight * amount) < total_weight
            for weight, share in group_shares
        )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def test_fuzzy_match_agrees_with_all_pairs_edit_distance(spark):
    rng = Random(6)

    def make_random_name():
        return "".join(rng.choices("AAB-É\U0001f6e2", k=rng.randrange(9)))

    query_names = sorted({make_random_name() for _ in range(200)})
    candidates = [(make_random_name(), candidate_id) for candidate_id in range(60)]
    best_matches = {
        name: min(
            (edit_distance(name, candidate), candidate_id)
            for candidate, candidate_id in candidates
        )
        for name in query_names
    }
    actual = fuzzy_match_names(
        create_df(spark, "name string", zip(query_names)),
        create_df(spark, "name string, id bigint", candidates),
        "name",
        "id",
        2,
    )
    assert collect_multiset(actual) == Counter(
        (name, candidate_id, distance)
        for name, (distance, candidate_id) in best_matches.items()
        if distance <= 2
    )
