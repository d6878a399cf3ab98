"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

If a source's target is r times its size, each of its documents gets floor(r) guaranteed copies. The remainder is
sampled without replacement, with inclusion probabilities proportional to document importance. Documents are ranked by
the ratio of their random odds to their inclusion odds and selected in rank order. Like the targets, the sample size is
measured in words, so a source misses its target by at most half the size of the document at the cutoff.

To avoid sorting a source, successively finer rank histograms narrow down its cutoff until few enough documents remain
near the boundary to sort. The cutoffs are then applied to the documents in their existing partitions.

Null is treated as a regular source, and sources without a weight are excluded. A null or empty text has size 0 and gets
only the guaranteed copies. Texts are never truncated. Rows with the same `doc_id` and size, including null ids, have
the same rank and are selected together. An empty table yields no rows. Input columns named like an output column are
replaced by `allocate_copies` and preserved by `mix_sources`; all other columns pass through.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.llm.expressions import evaluate_once, deterministic_uniform, word_count
from candleworks.operators.keyed import broadcast_if_small
from candleworks.scratch import materialize

RANK_BINS = 256


@dataclass(frozen=True)
class MixConfig:
    """Output volume and sampling settings for a mix.

    The mix contains `volume` times the corpus word count, with at most `max_copies` copies of any document.
    `importance` maps a document's size to its sampling weight; the default slightly favours longer documents over
    stubs. `size_column` names a column of precomputed sizes, such as token counts, to use instead of word counts.
    """

    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0
    importance: Callable[[Column], Column] = F.log1p
    size_column: str | None = None

    def size(self, documents: DataFrame) -> Column:
        if self.size_column is None:
            return word_count(documents["text"])
        return F.greatest(documents[self.size_column], F.lit(0)).cast("long")


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `weights`, with sources in code-point order and null last."""
    sorted_df = (
        documents.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    )
    row_index = F.monotonically_increasing_id() % 2**33
    sources = materialize(
        sorted_df.select(
            "source", F.spark_partition_id().alias("part"), row_index.alias("row")
        )
    )
    counts = dict(sources.groupBy("part").count().collect())
    offsets = list(
        accumulate(
            (counts.get(partition, 0) for partition in range(max(counts, default=0))),
            initial=0,
        )
    )
    weight_index = (F.get(F.lit(offsets), "part") + F.col("row")) % len(weights)
    weight = F.get(F.lit([float(value) for value in weights]), weight_index.cast("int"))
    return sources.select("source", weight.alias("weight"))


def allocate_copies(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and its number of `copies` in the mix.

    `weights` must have `source` and `weight` columns.
    """
    plan = _build_sampling_plan(documents, weights, config)
    output_columns = ("size", "source_size", "target", "copies")
    passthrough_df = documents.drop(*output_columns)

    def build_allocation(size: Column) -> Column:
        values = (
            size,
            F.col("plan.source_size"),
            F.col("plan.target"),
            _copy_count(documents["doc_id"], size, config),
        )
        return F.struct(
            *(
                value.alias(name)
                for value, name in zip(values, output_columns, strict=True)
            )
        )

    return _with_plan(documents, plan).select(
        *(documents[f"`{name}`"] for name in passthrough_df.columns),
        F.inline(F.transform(F.array(config.size(documents)), build_allocation)),
    )


def mix_sources(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the mixed corpus, repeating each row unchanged according to its copy count from `allocate_copies`."""
    plan = _build_sampling_plan(documents, weights, config)
    copies = evaluate_once(
        config.size(documents),
        lambda size: _copy_count(documents["doc_id"], size, config),
    )
    return _with_plan(documents, plan).select(
        F.inline(F.array_repeat(F.struct(documents["*"]), copies))
    )


def _build_sampling_plan(
    documents: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return one row per source with its size, target, guaranteed copies, probability scale and rank cutoff."""
    sizes = materialize(
        documents.select("doc_id", "source", config.size(documents).alias("size"))
    )
    quotas = broadcast_if_small(_compute_quotas(sizes, weights, config))
    rank = _pareto_rank(F.col("doc_id"), F.col("size"), F.col("scale"), config)
    ranked = _with_plan(sizes, quotas).select(
        "source", "size", "remainder", rank.alias("rank")
    )
    return broadcast_if_small(
        _with_plan(_compute_rank_cutoffs(ranked), quotas).drop("source")
    )


def _with_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    return df.join(
        plan.alias("plan"), F.col("source").eqNullSafe(F.col("plan.planned_source"))
    )


def _compute_quotas(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Split each source's target into guaranteed copies (`certain`) and a `remainder` of words to sample.

    `scale` converts importance to an inclusion probability such that the expected sample size equals the remainder.
    """
    sizes_with_mass = sizes.withColumn(
        "mass", config.importance(F.col("size")) * F.col("size")
    )
    sources = materialize(
        sizes_with_mass.unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        .groupBy(F.col("source").alias("planned_source"))
        .agg(
            F.sum("size").alias("source_size"),
            # Sum as decimals: a floating-point sum depends on row order, which would make sampling nondeterministic.
            F.sum(F.col("mass").cast("decimal(28, 6)")).cast("double").alias("mass"),
            F.greatest(F.max("weight"), F.lit(0)).cast("double").alias("weight"),
        )
        .filter("source_size IS NOT NULL")
    )
    cap = (F.col("source_size") * config.max_copies).cast("double")
    target = F.when(
        F.col("weight") > 0,
        F.least(
            F.col("weight") * _solve_water_filling(sources, cap, config.volume), cap
        ),
    )
    return (
        sources.withColumn("target", target.otherwise(0.0))
        .withColumn(
            "certain",
            F.expr("CAST(coalesce(try_divide(target, source_size), 0) AS int)"),
        )
        .withColumn("remainder", F.expr("target - certain * source_size"))
        .withColumn("scale", F.expr("coalesce(try_divide(remainder, mass), 0)"))
    )


def _solve_water_filling(sources: DataFrame, cap: Column, volume: float) -> float:
    """Find the number of words per unit of weight at which the capped targets sum to the requested volume."""
    level = 0.0
    while True:
        is_capped = F.col("weight") * level > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if not uncapped_weight:
            return float("inf")
        next_level = (volume * total_words - capped_words) / uncapped_weight
        if next_level <= level:
            return level
        level = next_level


def _pareto_rank(
    doc_id: Column, size: Column, scale: Column, config: MixConfig
) -> Column:
    """Compute Q / (1 + Q), where Q = random odds / inclusion odds: 0 if inclusion is certain, 1 if impossible."""
    uniform = deterministic_uniform(F.lit(config.seed), doc_id, size)
    inclusion_prob = F.least(
        F.greatest(scale * config.importance(size), F.lit(0.0)), F.lit(1.0)
    )
    numerator = uniform * (1 - inclusion_prob)
    return numerator / (numerator + inclusion_prob * (1 - uniform))


def _compute_rank_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find each source's rank cutoff (`cut`), below which the total word count is closest to the remainder."""
    for num_bins in (RANK_BINS**level for level in range(1, 7)):
        binned = ranked.withColumn("bin", F.floor(F.col("rank") * num_bins))
        cutoff_bins = broadcast_if_small(
            _histogram(binned, "bin")
            .filter("before < remainder OR before = 0")
            .groupBy(F.col("source").alias("planned_source"))
            .agg(
                F.expr("max(bin) AS last_bin"),
                F.expr("max(before) AS taken"),
                F.expr("max_by(ranks, bin) AS ranks"),
            )
        )
        boundary_df = _with_plan(binned, cutoff_bins).filter("bin = last_bin")
        ranked = boundary_df.selectExpr(
            "source", "size", "remainder - taken AS remainder", "rank"
        )
        if not cutoff_bins.filter(F.col("ranks") > RANK_BINS).count():
            break
        ranked = materialize(ranked)
    first_excluded_rank = F.min(
        F.when(F.expr("before + words / 2 >= remainder"), F.col("rank"))
    )
    bin_upper_bound = (F.floor(F.max("rank") * num_bins) + 1) / num_bins
    cutoff = F.least(first_excluded_rank, bin_upper_bound, F.lit(1.0))
    return _histogram(ranked, "rank").groupBy("source").agg(cutoff.alias("cut"))


def _histogram(ranked: DataFrame, column: str) -> DataFrame:
    """Build a per-source histogram over the values of `column`.

    `words` is a bin's total size, `before` the cumulative size of the preceding bins, and `ranks` an upper bound on
    the number of distinct ranks in the bin.
    """
    rank_count = F.expr("if(min(rank) = max(rank), 1, count(*)) AS ranks")
    bins = ranked.groupBy("source", "remainder", column).agg(
        F.sum("size").alias("words"), rank_count
    )
    return bins.withColumn(
        "before",
        F.sum("words").over(Window.partitionBy("source").orderBy(column))
        - F.col("words"),
    )


def _copy_count(doc_id: Column, size: Column, config: MixConfig) -> Column:
    is_sampled = _pareto_rank(doc_id, size, F.col("plan.scale"), config) < F.col(
        "plan.cut"
    )
    return F.col("plan.certain") + is_sampled.cast("int")
