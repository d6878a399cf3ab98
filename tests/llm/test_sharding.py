import math
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from candleworks.llm.queries import shard_assignment
from candleworks.llm.sharding import assign_shards, rendezvous_shard, write_shards
from candleworks.session import changed_settings
from tests.helpers import get_query_plan
from tests.llm.corpora import (
    corpus,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)


def reference_assign_shard(key, weights):
    seed = xxh64_intdigest(
        struct.pack("<Q", xxh64_intdigest(struct.pack("<q", key), 42)), 42
    )
    draws = [
        ((xxh64_intdigest(struct.pack("<i", shard), seed) >> 12) + 0.5) / 2**52
        for shard in range(len(weights))
    ]
    return max(
        range(len(weights)), key=lambda shard: weights[shard] / -math.log(draws[shard])
    )


def has_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    return {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }


def test_shard_sizes_follow_weights_and_resharding_moves_minimal_keys(spark):
    layouts = {"now": [1, 2, 5], "grown": [1, 2, 5, 2], "retired": [1, 0, 5]}
    shard_cols = {
        name: rendezvous_shard("id", weights) for name, weights in layouts.items()
    }
    assignments = spark.range(-10_000, 10_000).withColumns(shard_cols).toPandas()

    assert assignments.now.tolist() == [
        reference_assign_shard(key, layouts["now"]) for key in assignments.id
    ]
    proportions = assignments.grown.value_counts(normalize=True).sort_index().tolist()
    assert proportions == pytest.approx([0.1, 0.2, 0.5, 0.2], abs=0.01)
    assert ((assignments.grown != assignments.now) == (assignments.grown == 3)).all()
    assert ((assignments.retired != assignments.now) == (assignments.now == 1)).all()


@pytest.mark.parametrize("weights", [[], [0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard("id", weights)


def test_slots_are_independent_of_partitioning(spark, data_dir):
    assigned_df = shard_assignment(spark, data_dir)
    rows = sorted(assigned_df.collect())
    assert has_contiguous_slots(rows) and all(
        row.grown_shard in (row.shard, 24) for row in rows
    )
    assert "Python" not in get_query_plan(assigned_df)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert sorted(shard_assignment(spark, data_dir).collect()) == rows


def test_slot_assignment_for_skewed_key_is_distributed_across_tasks(spark):
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = assign_shards(
            spark.range(4000).withColumn("doc_id", F.lit(7)), [1, 1]
        )
        rows = sharded_df.withColumn("task", F.spark_partition_id()).collect()
    assert (
        has_contiguous_slots(rows)
        and max(Counter(row.task for row in rows).values()) < 1000
    )


def test_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (2, "twice"),
        (2, "twice"),
        (3, prose(100_000, 1)),
    ]
    documents_df = with_clashing_columns(corpus(spark, rows)).withColumns(
        {"shard": F.lit("old"), "slot": F.lit("old")}
    )
    sharded_rows = assign_shards(documents_df, [1] * 5).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == 4
    assert has_contiguous_slots(sharded_rows) and preserves_clashing_columns(
        sharded_rows
    )


def test_empty_table(spark):
    assert assign_shards(corpus(spark, []), [1]).collect() == []


def test_output_partitions_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(100), [1, 1], key="id"),
        f"{tmp_path}/shards",
        rows_per_file=10,
    )
    partition_df = spark.read.parquet(f"{tmp_path}/shards/shard=1/part=2")
    assert [row.slot for row in partition_df.collect()] == list(range(20, 30))
    assert spark.read.parquet(f"{tmp_path}/shards").count() == 100
