"""Tests for the query plan properties and skew handling that the jobs need to scale."""

import re

import pytest
from pyspark.sql import functions as F

from candleworks.market import OHLCV
from candleworks.operators import ordered
from candleworks.operators.bars import BarGrid
from candleworks.operators.keyed import join_lookup
from candleworks.plans.quotes.bars import build_quote_bars
from candleworks.plans.trading.profit import with_slice_widths
from candleworks.queries import QUERIES
from candleworks.session import changed_settings
from tests.helpers import get_query_plan

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange hashpartitioning", plan))


@pytest.mark.parametrize(
    "name", ["bars_five_minute", "bars_overlapping", "bars_anchored_wide_step"]
)
def test_bars_use_partial_aggregation_with_one_shuffle_and_no_join(
    spark, data_dir, name
):
    plan = get_query_plan(QUERIES[name](spark, data_dir))
    assert count_shuffles(plan) == 1 and "partial_max" in plan and "Join" not in plan


@pytest.mark.parametrize("millions, tasks", [(100, 250), (200, 500)])
def test_large_feed_is_shuffled_once_into_bounded_partitions_before_sort(
    spark, millions, tasks
):
    time_exprs = (
        f"TIMESTAMP_NTZ '2026-06-01' + id * INTERVAL 1 SECOND AS {name}"
        for name in ["quote_time", "received_at"]
    )
    value_exprs = (f"id AS {name}" for name in ["quote_id", *OHLCV])
    quotes_df = spark.range(millions * 10**6).selectExpr(
        "string(id % 9) AS asset_code", *time_exprs, *value_exprs
    )
    plan = get_query_plan(build_quote_bars(quotes_df, BarGrid(width=5, step=2)))
    assert re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan) == [str(tasks)]
    assert "Sort" not in plan.partition("Exchange")[2]


def test_minute_dedup_uses_one_shuffle(spark, data_dir):
    assert count_shuffles(get_query_plan(QUERIES["minute_dedup"](spark, data_dir))) == 1


def test_asof_join_scans_each_input_once(spark, data_dir):
    priced_fills_df = QUERIES["fills_asof_price"](spark, data_dir)
    priced_fills_df.collect()
    final_plan = get_query_plan(priced_fills_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("FileScan") == 3 and "ReusedExchange" in final_plan


def test_charts_are_parsed_in_jvm_without_shuffle(spark, data_dir):
    plan = get_query_plan(QUERIES["price_rows_extract"](spark, data_dir))
    assert (
        count_shuffles(plan) == 0
        and "Python" not in plan
        and "EqualTo(endpoint,minute_chart)" in plan
    )
    # One parse for the status, one for the list, and a fallback used only for irregular response bodies.
    assert plan.count("from_json") == 3


def test_bar_listing_uses_predicate_pushdown_column_pruning_and_top_k(spark, data_dir):
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_query_plan(QUERIES["bar_listing"](spark, data_dir))
    assert (
        "TakeOrderedAndProject" in plan
        and "EqualTo(asset_type,STOCK)" in plan
        and "open_price" not in plan
    )


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(20_000).selectExpr(
        "'hot' AS key", "TIMESTAMP_NTZ '2026-06-01' + id * INTERVAL 1 MINUTE AS time"
    )
    result_dfs = [
        ordered.with_running_sums(
            df, ["key"], ["time"], ordered.by_period("time"), total=F.lit(1)
        ),
        ordered.asof_join(df, ["key"], "time", ordered.by_period, entry=df),
    ]
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        for result_df in result_dfs:
            partition_ids = (
                result_df.withColumn("task", F.spark_partition_id()).toPandas().task
            )
            assert partition_ids.value_counts(normalize=True).max() < 0.25


def test_position_with_many_small_lots_is_split_into_bounded_slices(spark):
    size_expr = (
        "CASE WHEN id = 2 THEN 1000000000 WHEN id % 3 = 2 THEN 1 ELSE 100000 END"
    )
    lots_df = spark.range(30_000).selectExpr(
        "if(id % 3 = 2, -1, id % 50) AS account_id", f"{size_expr} AS size", "id"
    )
    end_unit_expr = "sum(size) OVER (PARTITION BY account_id ORDER BY id) AS end_unit"
    lots_df = lots_df.selectExpr(
        "*", "'STOCK' AS asset_type", "'A' AS asset_code", end_unit_expr
    )
    sliced_df = with_slice_widths(
        lots_df.withColumn("first_unit", F.expr("end_unit - size"))
    )
    assert (
        sliced_df.groupBy("account_id", F.expr("first_unit div width"))
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 110
    )


def test_asof_lookup_distributes_identical_timestamps_across_partitions(spark):
    df = spark.range(20_000, numPartitions=8).selectExpr(
        "id", "'hot' AS key", "TIMESTAMP_NTZ '2026-06-01' AS time"
    )
    with changed_settings(spark, SKEW_JOIN_CONF):
        joined_df = ordered.asof_lookup(
            df, ["key"], "time", ordered.by_period, entry=df.drop("id").limit(1)
        )
        partition_ids = (
            joined_df.where("entry IS NOT NULL")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
            .task
        )
    assert (
        len(partition_ids) == 20_000
        and partition_ids.value_counts(normalize=True).max() < 0.3
    )


def test_lookup_too_large_to_broadcast_uses_skew_join(spark):
    df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS key"
    )
    with changed_settings(spark, SKEW_JOIN_CONF):
        joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 30_000
        assert "skew=true" in get_query_plan(joined_df)


def test_time_slices_shrink_as_shuffle_partitions_increase(spark):
    one_hour_df = spark.range(3600).selectExpr(
        "TIMESTAMP_NTZ '2026-06-01' + id * INTERVAL 1 SECOND AS time"
    )
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "11700"}):
        large_cluster_slice = ordered.by_period("time")
    assert one_hour_df.select(
        F.count_distinct(ordered.by_period("time")),
        F.count_distinct(large_cluster_slice),
    ).first() == (1, 120)


@pytest.mark.parametrize("step", [1, 10**12])
def test_estimated_slice_count_is_bounded_regardless_of_id_density(spark, step):
    ids_df = spark.range(5000).selectExpr(f"if(id = 0, {2**63 - 1}, id * {step}) AS id")
    assert (
        30
        < ids_df.select(ordered.estimate_slicing(ids_df, "id")("id")).distinct().count()
        < 45
    )
