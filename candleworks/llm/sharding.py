"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each shard is scored from a hash of the record's key and the shard index, and the record goes to the highest-scoring
shard. Scores are independent across shards, so adding a shard only moves records into it, and setting a shard's weight
to 0 only moves records out of it. Each shard's expected fraction of the keys is proportional to its weight.

Null is a valid key. Rows with the same key, including duplicate rows, share a shard but get distinct slots. Ties go to
the lower shard index. Text does not affect the shard, whether it is null, empty or long. Empty input returns no rows.
Existing `shard` and `slot` columns are overwritten; all others pass through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions import ColumnOrName
from candleworks.llm.expressions import evaluate_once, deterministic_uniform
from candleworks.llm.identity import content_hash
from candleworks.operators.keyed import broadcast_if_small

SLICES_PER_PARTITION = 16


def rendezvous_shard(key: ColumnOrName, weights: Sequence[float]) -> Column:
    """Return the highest-scoring shard for `key`, as a zero-based index into `weights`."""
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError(
            "shard weights must not be negative, and at least one must be positive"
        )

    def score_shards(key_hash: Column) -> Column:
        shard_weights = F.lit([float(weight) for weight in weights])
        return F.transform(
            shard_weights,
            lambda weight, shard: weight
            / -F.ln(deterministic_uniform(key_hash, shard)),
        )

    return evaluate_once(
        evaluate_once(F.xxhash64(key), score_shards),
        lambda scores: F.array_position(scores, F.array_max(scores)) - 1,
    ).cast("int")


def assign_shards(
    records: DataFrame, weights: Sequence[float], key: str = "doc_id"
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based index within the shard in deterministic pseudorandom order.

    To avoid numbering a whole shard in one task, rows are ordered by a full-row hash and bucketed by its leading bits,
    which also distributes hot keys. One pass counts the rows per bucket and a second numbers them from its offset.
    """
    sharded = records.withColumn("shard", rendezvous_shard(key, weights)).drop("slot")
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = max(
        1, (SLICES_PER_PARTITION * num_partitions // len(weights)).bit_length()
    )
    row_hash = content_hash(sharded)
    shard = sharded["shard"]
    bucket = F.shiftright(row_hash, 64 - bucket_bits)

    counts = sharded.groupBy(
        shard.alias("counted_shard"), bucket.alias("piece")
    ).count()
    running_total = F.sum("count").over(
        Window.partitionBy("counted_shard").orderBy("piece")
    )
    offsets = broadcast_if_small(
        counts.select(
            "counted_shard", "piece", (running_total - F.col("count")).alias("offset")
        )
    )

    slot = (
        offsets["offset"]
        + F.row_number().over(Window.partitionBy(shard, bucket).orderBy(row_hash))
        - 1
    )
    with_offsets = sharded.join(
        offsets,
        (shard == offsets["counted_shard"]) & (bucket == offsets["piece"]),
        "left",
    )
    return with_offsets.select(sharded["*"], slot.alias("slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned as `shard=N/part=M`.

    Each part contains consecutive slots. An existing `part` column is overwritten.
    """
    partitioned = sharded.withColumn(
        "part", F.expr(f"slot div {rows_per_file}")
    ).repartition("shard", "part")
    partitioned.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)
