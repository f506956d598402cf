"""Skew-resistant ordering and join operators return the same results as their naive equivalents."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimrisk.operators import joins, ordering
from tests.support import make_dataframe, physical_plan, values

chance = random.Random(7)
# One hot key holds half of the rows, and some rows have a null key.
GROUPS = [chance.choice(["hot"] * 4 + [None, "a", "b", f"rare{i}"]) for i in range(600)]
AMOUNTS = [chance.randrange(50) for _ in GROUPS]
IDS = range(len(GROUPS))


@pytest.fixture
def skewed(crowded):
    return make_dataframe(crowded, id=IDS, team=GROUPS, amount=AMOUNTS)


def test_bloom_filter_keeps_all_matches_without_shuffling_input(crowded):
    df = crowded.range(-3_000, 3_000).selectExpr("id", "-id AS payload")
    keys_df = crowded.range(-3_000, 3_000, 10)
    filtered_df = joins.apply_bloom_filter(df, keys_df, "id")
    assert (
        "Exchange" not in physical_plan(filtered_df).partition("BroadcastExchange")[0]
    )
    payloads = values(filtered_df, "payload", "id")
    assert (
        all(payloads[row_id] == -row_id for row_id in range(-3_000, 3_000, 10))
        and len(payloads) < 900
    )
    _, rejected_df = joins.split_by_bloom_filter(df, keys_df, "id")
    assert sorted([*payloads, *values(rejected_df, "payload", "id")]) == list(
        range(-3_000, 3_000)
    )


def test_positions_continue_across_partitions(skewed):
    ranked_df = ordering.with_position(
        skewed, [F.desc("amount"), "id"], within=["team"]
    )
    expected = {
        i: sum(
            GROUPS[j] == GROUPS[i] and (-AMOUNTS[j], j) < (-AMOUNTS[i], i) for j in IDS
        )
        for i in IDS
    }
    assert values(ranked_df, "position", "id") == expected


def test_running_totals_continue_across_partitions(skewed):
    cumsum_df = ordering.with_exclusive_cumsum(
        skewed, "amount", ["id"], within=["team"]
    )
    expected = {
        i: sum(AMOUNTS[j] for j in range(i) if GROUPS[j] == GROUPS[i]) for i in IDS
    }
    assert values(cumsum_df, "total_before", "id") == expected


def test_shuffled_positions_depend_on_seed_but_not_on_partitioning(skewed):
    def get_shuffled_positions(df, seed):
        return values(
            ordering.with_shuffled_position(df, "id", seed, "test"), "position", "id"
        )

    baseline = get_shuffled_positions(skewed, 1)
    assert sorted(baseline.values()) == list(IDS)
    assert (
        baseline
        == get_shuffled_positions(
            skewed.repartition(3).sortWithinPartitions("amount"), 1
        )
        != get_shuffled_positions(skewed, 2)
    )


@pytest.mark.parametrize("share", [0, 0.37, 0.9, 1])
def test_percentile_is_exact(skewed, share):
    df = skewed.selectExpr("sqrt(id) * amount AS x")
    assert ordering.exact_percentile(df, "x", share) == pytest.approx(
        np.quantile(np.sqrt(IDS) * AMOUNTS, share)
    )


def test_percentile_next_to_value_spanning_partitions(crowded):
    mostly_zero_df = crowded.range(0, 1001, 1, 10).selectExpr(
        "if(id % 100 = 1, id, 0) AS x"
    )
    assert [
        ordering.exact_percentile(mostly_zero_df, "x", quantile)
        for quantile in (0.99, 0.9905, 0.992)
    ] == [0, 0.5, 101]


def test_scores_tied_with_the_cutoff_are_not_flagged(spark):
    flagged_df = ordering.flag_top_share(
        make_dataframe(spark, id=range(21), score=[1.0] * 15 + [2.0] * 5 + [3.0])
    )
    assert [
        (row.score, row.cutoff) for row in flagged_df.where("is_anomaly").collect()
    ] == [(3.0, 2.0)]


def test_group_limits_apply_before_the_shuffle(skewed):
    latest_df = ordering.latest(skewed, ["team"], "id")
    assert values(latest_df, "id", "team") == dict(zip(GROUPS, IDS))
    assert "1, Partial" in physical_plan(latest_df)


def test_salting_distributes_hot_key_across_tasks(skewed):
    salted_df = joins.KeySalter.measure(skewed, "team").scatter(skewed, "id")
    bucket_sizes = Counter(
        (row.team, row[joins.SALT_COLUMN]) for row in salted_df.collect()
    )
    assert max(bucket_sizes.values()) < GROUPS.count("hot") / 3
    assert {
        salt for team, salt in bucket_sizes if team and team.startswith("rare")
    } == {0}


def test_salting_distributes_exact_duplicates(crowded):
    duplicates_df = crowded.range(0, 400, 1, 40).selectExpr("'hot' AS team")
    joined_df = joins.lookup_join(
        duplicates_df,
        make_dataframe(crowded, team=["hot"], colour=["red"]),
        "team",
        row_key="team",
    )
    assert joined_df.selectExpr("spark_partition_id()", "colour").distinct().count() > 1
    assert (
        joins.KeySalter.measure(duplicates_df, "team")
        .scatter(duplicates_df, "spark_partition_id()")
        .distinct()
        .count()
        == 4
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_lookup_matches_unsalted_join(crowded, skewed, how):
    lookup_df = make_dataframe(
        crowded,
        team=["hot", "a", "unused", None],
        colour=["red", "green", "blue", "none"],
    )
    salted_df = joins.lookup_join(skewed, lookup_df, "team", how, row_key="id")
    assert joins.SALT_COLUMN in physical_plan(salted_df)
    assert Counter(salted_df.collect()) == Counter(
        skewed.join(lookup_df, "team", how).select(salted_df.columns).collect()
    )


def test_composite_hot_key_is_salted(crowded):
    df = crowded.range(60).selectExpr(
        "id", "struct('a' AS model, if(id < 50, 0L, id) AS place, 0.5D) AS key"
    )
    joined_df = joins.lookup_join(
        df,
        df.select("key").distinct().selectExpr("key", "key.place"),
        "key",
        row_key="id",
    )
    assert joins.SALT_COLUMN in physical_plan(joined_df)
    assert values(joined_df, "place", "id") == {
        row_id: row_id * (row_id >= 50) for row_id in range(60)
    }


def test_small_table_is_broadcast_without_counting_keys(spark):
    joined_df = joins.lookup_join(
        make_dataframe(spark, team=GROUPS),
        make_dataframe(spark, team=["hot"], colour=["red"]),
        "team",
        row_key="team",
    )
    assert "BroadcastHashJoin" in physical_plan(
        joined_df
    ) and joins.SALT_COLUMN not in physical_plan(joined_df)


@pytest.mark.parametrize("at_most", [10, 600], ids=["window", "salted"])
def test_group_aggregates(skewed, at_most):
    aggregated_df = joins.with_group_aggregates(
        skewed.dropna(), "team", "id", at_most, size="count(*)"
    )
    assert ("Window" in physical_plan(aggregated_df)) == (at_most == 10)
    assert values(aggregated_df, "size", "id") == {
        i: GROUPS.count(team) for i, team in enumerate(GROUPS) if team
    }


def test_tiling_large_groups_generates_all_member_pairs(skewed):
    pair_columns = (
        joins.generate_member_pairs(skewed, "team", "id", tile_size=40)
        .toArrow()
        .to_pydict()
        .values()
    )
    expected = [
        (GROUPS[i], i, j)
        for i, j in combinations(IDS, 2)
        if GROUPS[i] and GROUPS[i] == GROUPS[j]
    ]
    assert sorted(zip(*pair_columns)) == sorted(expected)
