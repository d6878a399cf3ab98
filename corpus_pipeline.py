"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one. That output is written to the cluster's shared storage and
read back, so losing an executor never triggers recomputation of an earlier stage.

No stage modifies document text. Null and empty texts count as non-toxic and as duplicates of each other, so one of
them is kept. Long texts are evaluated without truncation. Duplicate rows are reduced to one, and ties between near
duplicates are broken by lowest ID, nulls last. A null source is treated as a separate source. Empty input produces
empty output. Extra columns pass through regardless of name, except that the last stage overwrites `shard` and `slot`.
"""

from pyspark.sql import DataFrame, SparkSession

from candleworks.llm import queries as standard
from candleworks.llm.decontamination import drop_contaminated
from candleworks.llm.mixing import MixConfig, assign_cyclic_weights, mix_sources
from candleworks.llm.sharding import assign_shards
from candleworks.llm.simhash import drop_near_duplicates
from candleworks.llm.tables import DOCUMENTS
from candleworks.llm.toxicity import drop_toxic
from candleworks.scratch import create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the labels in `sf_dir`."""
    return drop_toxic(
        docs, standard.train_toxicity_model(docs, sf_dir), standard.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster."""
    return drop_near_duplicates(docs, standard.SHINGLE_WORDS, standard.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`."""
    return drop_contaminated(docs, standard.build_benchmark_index(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Copies keep the original document ID."""
    config = MixConfig(standard.MIX_VOLUME, standard.MAX_COPIES)
    return mix_sources(
        docs, assign_cyclic_weights(docs, standard.SOURCE_WEIGHTS), config
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a `shard` and `slot` to every row."""
    return assign_shards(docs, standard.SHARD_WEIGHTS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`."""
    work_dir = create_scratch_folder(spark, "corpus")
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
