"""Standard corpus queries: each applies one operator, with its production settings, to a full table in `data_dir`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candleworks.llm.decontamination import (
    BenchmarkIndex,
    find_contamination,
    index_benchmark,
)
from candleworks.llm.expressions import null_as_empty, word_count
from candleworks.llm.main_text import LineBlocks
from candleworks.llm.mixing import MixConfig, allocate_copies, assign_cyclic_weights
from candleworks.llm.pii import fit_span_model
from candleworks.llm.pii_candidates import BASE_KINDS, find_candidates
from candleworks.llm.quality import fit_quality_model, text_statistics
from candleworks.llm.repeats import remove_repeats
from candleworks.llm.sharding import assign_shards, rendezvous_shard
from candleworks.llm.simhash import find_near_duplicate_groups
from candleworks.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from candleworks.llm.toxicity import ToxicityModel, fit_toxicity_model
from candleworks.operators.keyed import broadcast_if_small
from candleworks.scratch import materialize

WINDOW_WORDS = 10
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_REPEAT_BYTES = 100
SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MAX_COPIES = 2
SHARD_WEIGHTS = (1.0,) * 24


def build_benchmark_index(spark: SparkSession, data_dir: str) -> BenchmarkIndex:
    return index_benchmark(BENCHMARK.load(spark, data_dir), WINDOW_WORDS)


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on `documents` with the labels in `data_dir`, excluding the 20% holdout set."""
    labels = LABELS.load(documents.sparkSession, data_dir).filter(
        ~_is_toxicity_holdout()
    )
    return fit_toxicity_model(
        _with_label(documents.select("doc_id", "text"), labels, "toxic")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    matches = find_contamination(
        _scan_documents(spark, data_dir), build_benchmark_index(spark, data_dir)
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return matches.select(
        "doc_id",
        "n_words",
        _total_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans as `start:end`. Training excludes the holdout set."""
    documents = DOCUMENTS.load(spark, data_dir)
    scored = documents.select(
        "doc_id",
        train_toxicity_model(documents, data_dir).assess("text").alias("found"),
    )
    return scored.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "found.score",
        (F.col("found.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        _format_spans(F.col("found.spans"), "start", "end").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    sizes = materialize(
        _scan_documents(spark, data_dir).select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    config = MixConfig(MIX_VOLUME, MAX_COPIES, size_column="size")
    allocated = allocate_copies(
        sizes, assign_cyclic_weights(sizes, SOURCE_WEIGHTS), config
    )
    return allocated.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        DOCUMENTS.load(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "keeper.doc_id AS component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's removed and retained bytes after dropping later occurrences of 100-byte substrings."""
    return remove_repeats(DOCUMENTS.load(spark, data_dir), MIN_REPEAT_BYTES).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's base PII spans, plus all spans as `kind:start:end`."""
    candidates = materialize(
        DOCUMENTS.load(spark, data_dir).select(
            "doc_id", find_candidates("text").alias("candidates")
        )
    )
    accepted = candidates.select(
        "doc_id",
        fit_span_model(candidates, "candidates").accepted("candidates").alias("spans"),
    )
    accepted = accepted.withColumn("base", F.filter("spans", lambda span: span["base"]))
    return accepted.select(
        "doc_id",
        *(
            F.expr(
                f"bigint(size(filter(base, each -> each.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in BASE_KINDS
        ),
        F.sha2(_format_spans(F.col("base"), "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and its length in code points."""
    texts = PAGES.load(spark, data_dir).select(
        "page_id", "url", LineBlocks().extract("html").alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. Training excludes the 25% holdout set."""
    documents = DOCUMENTS.load(spark, data_dir)
    is_holdout = _fold(4) == 2
    features = materialize(
        documents.select("doc_id", text_statistics("text").alias("statistics"))
    )
    examples = _with_label(
        features, LABELS.load(spark, data_dir).filter(~is_holdout), "quality"
    )
    score = fit_quality_model(examples, "statistics").score("statistics")
    scored = features.select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 24 shards, and its shard with 25. Shards depend only on the key."""
    content = null_as_empty("text").cast("binary")
    records = _scan_documents(spark, data_dir).select(
        "doc_id",
        (F.length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    sharded = assign_shards(
        materialize(records).withColumn("law", F.lit("key")), SHARD_WEIGHTS
    )
    return sharded.withColumn(
        "grown_shard", rendezvous_shard("doc_id", (*SHARD_WEIGHTS, 1.0))
    )


def _scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents without repartitioning. JVM-only work is too cheap to justify shuffling a small table."""
    return DOCUMENTS.scan(spark, DOCUMENTS.path(data_dir))


def _fold(num_folds: int) -> Column:
    return F.crc32(null_as_empty(F.col("doc_id").cast("string"))) % num_folds


def _is_toxicity_holdout() -> Column:
    return _fold(5) == 0


def _with_label(df: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """Inner join the labels on `doc_id`, taking the maximum if a document has several."""
    return df.join(
        broadcast_if_small(labels.groupBy("doc_id").agg(F.max(label).alias(label))),
        "doc_id",
    )


def _total_length(spans: str) -> Column:
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    formatted = F.transform(
        spans,
        lambda span: F.concat_ws(":", *(span[name].cast("string") for name in fields)),
    )
    return F.array_join(formatted, ",")
