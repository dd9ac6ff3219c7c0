"""Tests for window functions and joins on skewed keys, checked against reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dense_rank,
    greatest,
    lit,
    ntile,
    row_number,
    spark_partition_id,
    split,
    when,
)

from tallyhouse.operators import ordered, temporal
from tallyhouse.operators.ordered import Ordered
from tallyhouse.operators.ranking import rank_within, top_k
from tallyhouse.operators.search import count_leading
from tallyhouse.operators.skew import find_hot_keys, grid_join, lookup_join
from tallyhouse.operators.trailing import trailing_window_stats
from tests.support import assert_same_rows, get_physical_plan, collect_rows, settings

START = datetime(2024, 3, 1)
RANK_FUNCTIONS = (F.rank, dense_rank)


def create_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns)).repartition(4)


def random_skewed_keys(rng, n):
    """Return n random keys drawn from two hot keys (one of them null) and several low-frequency keys."""
    return [
        rng.choice([None, "hot", "hot", f"quiet{rng.randrange(30)}"]) for _ in range(n)
    ]


def make_timeline(spark, seed, n):
    rng = random.Random(seed)

    def random_time():
        return rng.choice(
            [
                None,
                START,
                *(START + timedelta(minutes=rng.randrange(40)) for _ in range(6)),
            ]
        )

    times = [random_time() for _ in range(n)]
    rows = list(zip(random_skewed_keys(rng, n), times, range(n)))
    return rows, spark.createDataFrame(
        rows, "key string, time timestamp_ntz, id bigint"
    )


def test_window_measures_match_python_reference(spark, at_both_sizes):
    rng = random.Random(1)
    keys = random_skewed_keys(rng, 600)
    times = [rng.choice([None, 0, 0, 0, rng.randrange(50)]) for _ in range(600)]
    # Values are sparse, so some slices are all null and must propagate the state carried in from adjacent slices.
    values = [rng.randrange(100) if rng.random() < 0.03 else None for _ in range(600)]
    value_col = col("value")
    df = create_df(spark, key=keys, time=times, id=range(600), value=values)
    result = Ordered.of(df, ["key"], ["time", "id"]).with_measures(
        number=ordered.row_number(),
        so_far=ordered.running_sum(value_col),
        in_all=ordered.total(value_col),
        last=ordered.forward_fill(value_col),
        next=ordered.backward_fill(value_col),
        before=ordered.lag_row("id"),
        after=ordered.lead_row("id"),
    )

    ids_by_key, expected = defaultdict(list), []
    for row_id in sorted(
        range(600), key=lambda n: (-1 if times[n] is None else times[n], n)
    ):
        ids_by_key[keys[row_id]].append(row_id)
    for ids in ids_by_key.values():
        group_values = [values[row_id] for row_id in ids]
        running_sums = list(accumulate(v or 0 for v in group_values))
        total = running_sums[-1] if any(v is not None for v in group_values) else None
        for i, row_id in enumerate(ids):
            last_value = next(
                (v for v in reversed(group_values[: i + 1]) if v is not None), None
            )
            next_value = next((v for v in group_values[i:] if v is not None), None)
            lag_id = [None, *ids][i]
            lead_id = [*ids, None][i + 1]
            expected.append(
                (
                    row_id,
                    i + 1,
                    running_sums[i],
                    total,
                    last_value,
                    next_value,
                    lag_id,
                    lead_id,
                )
            )
    actual_df = result.rows.select(
        "id", "number", "so_far", "in_all", "last", "next", "before.id", "after.id"
    )
    assert_same_rows(actual_df, expected)


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    is_hot = col("id") < 100_000
    key = when(is_hot, -1).otherwise(col("id") / 10).cast("int")
    df = spark.range(300_000).withColumns({"key": key, "time": lit(0)})
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        numbered_df = (
            Ordered.of(df, ["key"], ["time", "id"])
            .with_measures(number=ordered.row_number())
            .rows
        )
        partition_stats_df = numbered_df.groupBy(spark_partition_id()).agg(
            count("*").alias("n_rows"),
            count_if(is_hot & (col("number") != col("id") + 1)).alias("n_wrong"),
        )
        max_partition_rows, n_wrong = partition_stats_df.agg(
            F.max("n_rows"), F.sum("n_wrong")
        ).first()
    assert n_wrong == 0
    assert max_partition_rows < 30_000


def test_uses_plain_window_without_hot_keys(spark):
    df = spark.range(50_000).select("id", (col("id") % 100).alias("key"))
    numbered_df = (
        Ordered.of(df, ["key"], ["id"]).with_measures(number=ordered.row_number()).rows
    )
    plan = get_physical_plan(numbered_df)
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_ranks_match_builtin_window_functions(spark, at_both_sizes):
    rng = random.Random(2)
    keys = random_skewed_keys(rng, 403)
    scores = [rng.choice([None, 5, 5, 5, rng.randrange(20)]) for _ in range(403)]
    df = create_df(spark, key=keys, id=range(403), score=scores)
    rank_window = Window.partitionBy("key").orderBy("score")
    row_window = Window.partitionBy("key").orderBy("score", "id")
    expected_df = df.select(
        "*",
        row_number().over(row_window),
        *(rank().over(rank_window) for rank in RANK_FUNCTIONS),
        ntile(7).over(row_window),
    )
    assert_same_rows(rank_within(df, ["key"], col("score"), "id", tiles=7), expected_df)


def test_top_k_rejects_k_above_window_group_limit_threshold(spark):
    with pytest.raises(ValueError):
        top_k(spark.range(1), ["id"], ["id"], 5_000, "rank")


@pytest.mark.parametrize("length", [0, 1, 2, 7, 8, 20_000])
def test_binary_search_finds_every_insertion_point(spark, length):
    evens = split(lit(",".join(str(2 * n) for n in range(length)) or None), ",").cast(
        "array<int>"
    )
    df = spark.range(-1, 2 * length + 1).withColumn("evens", evens)
    result_df = count_leading(
        df, "n", "evens", lambda element: element <= col("id"), length
    )
    assert collect_rows(result_df.select("n")) == [
        (min(length, n // 2 + 1),) for n in range(-1, 2 * length + 1)
    ]


def test_find_hot_keys_detects_only_skewed_keys(spark):
    key = when(col("id") % 3 == 0, lit(None)).otherwise(col("id") % 1000)
    hot_keys = find_hot_keys(spark.range(600_000).select(key.alias("key")), ["key"])
    (n_splits,) = hot_keys.pieces.values()
    assert n_splits * hot_keys.piece_rows == pytest.approx(200_000, rel=0.2)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, as_if_large, how):
    rng = random.Random(3)
    facts_df = create_df(
        spark, key=random_skewed_keys(rng, 500), copy=[n % 3 for n in range(500)]
    )
    lookup_df = create_df(
        spark, key=["hot", "hot", None, "quiet1", "absent"], label=[1, 2, 3, 4, 5]
    )
    assert_same_rows(
        lookup_join(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, ["key"], how),
    )


def test_lookup_join_distributes_identical_rows_across_partitions(spark, as_if_large):
    facts_df = spark.range(90_000, numPartitions=40).select(
        greatest(col("id") - 30_000, lit(0)).alias("key")
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "32", "spark.sql.adaptive.enabled": "false"},
    ):
        joined_df = lookup_join(facts_df, spark.range(60_000).toDF("key"), ["key"])
        partition_sizes = [
            n
            for (n,) in joined_df.groupBy(spark_partition_id())
            .count()
            .select("count")
            .collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 12_000


def test_lookup_join_rejects_full_join_and_mismatched_key_types(spark, as_if_large):
    facts_df = spark.range(100).select(lit(1).alias("id"))
    with pytest.raises(ValueError):
        lookup_join(facts_df, facts_df, ["id"], "full")
    with pytest.raises(TypeError):
        lookup_join(facts_df, spark.range(3), ["id"])


def test_grid_join_emits_each_matching_pair_once(spark, as_if_large):
    left_keys = [1] * 60 + [2] * 60 + [3, 4]
    right_keys = [1] * 50 + [3] * 70 + [2, 5]
    joined_df = grid_join(
        create_df(spark, key=left_keys, a=range(122)),
        create_df(spark, key=right_keys, b=range(122)),
        ["key"],
    )
    expected = [
        (key, a, b)
        for a, key in enumerate(left_keys)
        for b, right_key in enumerate(right_keys)
        if key == right_key
    ]
    assert Counter(collect_rows(joined_df)) == Counter(expected)


@pytest.mark.parametrize("join", [temporal.asof_join, temporal.asof_lookup])
def test_asof_matches_latest_row_and_breaks_ties_by_highest_id(
    spark, at_both_sizes, join, tmp_path
):
    (left_rows, left_df), (right_rows, right_df) = make_timeline(
        spark, 4, 300
    ), make_timeline(spark, 5, 200)
    right_df.write.parquet(str(tmp_path / "right"))
    expected = []
    for key, time, row_id in left_rows:
        candidates = [
            (t, i)
            for k, t, i in right_rows
            if key and time and t and k == key and t <= time
        ]
        expected.append((row_id, max(candidates)[1] if candidates else None))
    joined_df = join(
        left_df,
        spark.read.parquet(str(tmp_path / "right")),
        ["key"],
        "time",
        "id",
        into="match",
    )
    assert_same_rows(joined_df.select("id", "match.id"), expected)


def test_trailing_window_includes_both_bounds_and_all_ties(spark, at_both_sizes):
    rows, events_df = make_timeline(spark, 6, 400)
    span = timedelta(minutes=5)
    valid_rows = [row for row in rows if row[0] and row[1]]
    expected = []
    for key, time, row_id in valid_rows:
        window_rows = [
            (t, i)
            for k, t, i in valid_rows
            if k == key and i % 2 == 0 and time - span <= t <= time
        ]
        running_sum = sum(
            i for k, t, i in valid_rows if k == key and (t, i) <= (time, row_id)
        )
        times = [t for t, _ in window_rows]
        first_time = min(times, default=None)
        last_time = max(times, default=None)
        expected.append(
            (
                row_id,
                len(window_rows),
                first_time,
                last_time,
                sum(i for _, i in window_rows),
                running_sum,
            )
        )
    result_df = trailing_window_stats(
        events_df, ["key"], "time", "id", span, counts=col("id") % 2 == 0, amount="id"
    )
    assert_same_rows(result_df.drop("key", "time"), expected)


@pytest.mark.parametrize("minutes", [0, 7])
def test_interval_join_matches_brute_force(spark, at_both_sizes, minutes):
    (left_rows, left_df), (right_rows, right_df) = make_timeline(
        spark, 7, 200
    ), make_timeline(spark, 8, 200)
    span = timedelta(minutes=minutes)
    expected = [
        (a, b)
        for key, t, a in left_rows
        for right_key, u, b in right_rows
        if key and t and u and key == right_key and t <= u <= t + span
    ]
    joined_df = temporal.interval_join(
        left_df.toDF("key", "t", "a"),
        right_df.toDF("key", "u", "b"),
        ["key"],
        "t",
        "u",
        span,
    )
    assert_same_rows(joined_df.select("a", "b"), expected)
