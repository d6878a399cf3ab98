"""Toxicity detection: a conditional random field (CRF) tags toxic words, and its marginals give a score and spans.

The CRF is trained on token labels, which come from annotated spans when available. With only document-level labels,
Spark first builds a lexicon of label-associated words from all documents, and a token is labelled toxic if it is in
the lexicon and its document is toxic. Word forms too rare to be significant alone, as in a language with few labels,
are pooled by prefix. Scoring is a single pass over the corpus with no shuffle.

Scores depend only on the text, so duplicate rows and identical texts score the same regardless of other columns. A
null or empty text has no spans and scores the same as a text with no toxic words. Long texts are never truncated.
Malformed bytes are treated as U+FFFD. Rows with a null label are excluded from training. With no toxic examples, such
as when the training table is empty, every text scores near 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candleworks.functions import ColumnOrName
from candleworks.llm.crf import FEATURE_BITS, ChainCrf
from candleworks.llm.expressions import (
    null_as_empty,
    deterministic_uniform,
    sanitize_utf8,
)
from candleworks.llm.fitting import fit_logistic, sigmoid
from candleworks.llm.packed import (
    CHUNK_BYTES,
    PackedTexts,
    SubstringHasher,
    changes,
    chunk_slices,
    mix_bits,
    text_chunks,
)
from candleworks.scratch import materialize

# Prefix lengths in bytes, shortest first, used to match different forms of the same word.
_PREFIX_LENGTHS = {"short_beginning": 4, "long_beginning": 6}


class Tokens:
    """Lowercased word tokens for a batch of texts, with their byte spans, source text indices and hashes."""

    def __init__(self, batch: pa.Array):
        self.texts = PackedTexts.of(pc.utf8_lower(batch))
        self.starts, self.ends = self.texts.runs(_word_byte_mask(self.texts.data))
        self.owners = self.texts.owners(self.starts)
        self.first = changes(self.owners)

    @cached_property
    def words(self) -> np.ndarray:
        hashes = np.empty(len(self.starts), np.uint64)
        for chunk, hasher, starts, ends in self._stretches():
            hashes[chunk] = hasher(starts, ends)
        return hashes

    @property
    def beginnings(self) -> np.ndarray:
        hashes = np.empty((len(_PREFIX_LENGTHS), len(self.starts)), np.uint64)
        for chunk, hasher, starts, ends in self._stretches():
            hashes[:, chunk] = _hash_prefixes(hasher, starts, ends)
        return hashes

    @cached_property
    def features(self) -> np.ndarray:
        """Hashed features per token: two prefixes, the suffix, the word itself, and the previous and next words."""
        ids = np.empty((6, len(self.starts)), np.int32)
        for chunk, hasher, starts, ends in self._stretches():
            prefixes = _hash_prefixes(hasher, starts, ends)
            templates = [
                *prefixes,
                hasher(np.maximum(ends - 4, starts), ends),
                *[hasher(starts, ends)] * 3,
            ]
            for i, hashes in enumerate(templates):
                ids[i, chunk] = mix_bits(hashes + np.uint64(i)) >> np.uint64(
                    64 - FEATURE_BITS
                )
        ids[4], ids[5] = np.roll(ids[4], 1) * ~self.first, np.roll(
            ids[5] * ~self.first, -1
        )
        return ids

    def _stretches(
        self,
    ) -> Iterator[tuple[slice, SubstringHasher, np.ndarray, np.ndarray]]:
        """Yield tokens in chunks, each with its own hasher, because a hasher uses 16 times the memory of its text."""
        for chunk in chunk_slices(
            np.diff(self.starts, append=len(self.texts.data)), CHUNK_BYTES
        ):
            starts = self.starts[chunk]
            ends = self.ends[chunk]
            yield chunk, SubstringHasher(
                self.texts.data[starts[0] : ends[-1]]
            ), starts - starts[0], ends - starts[0]

    def code_points(
        self, positions: np.ndarray, text_indices: np.ndarray
    ) -> np.ndarray:
        """Convert byte positions to code point offsets relative to the start of each text."""
        continuations = np.flatnonzero(self.texts.data & 0xC0 == 0x80)
        starts = self.texts.offsets[text_indices]
        return (
            positions
            - starts
            - np.searchsorted(continuations, positions)
            + np.searchsorted(continuations, starts)
        )


def _hash_prefixes(
    hasher: SubstringHasher, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    return [
        hasher(starts, np.minimum(starts + length, ends))
        for length in _PREFIX_LENGTHS.values()
    ]


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Flag word bytes: ASCII letters and digits, and non-ASCII other than Latin-1, general and CJK punctuation."""
    is_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
    for lead_byte, max_second_byte, width in (
        (0xC2, 0xBF, 2),
        (0xE2, 0x81, 3),
        (0xE3, 0x80, 3),
    ):
        positions = np.flatnonzero(data == lead_byte)
        is_word[
            positions[data[positions + 1] <= max_second_byte, None] + np.arange(width)
        ] = False
    return is_word


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic regression weights that map a text's pooled marginals to its score."""

    tagger: ChainCrf
    pooling: np.ndarray

    def assess(self, text: ColumnOrName) -> Column:
        """Return a struct of the `score`, from 0 to 1, and the toxic `spans` as end-exclusive code point offsets."""

        @F.arrow_udf("score double, spans array<struct<start: bigint, end: bigint>>")
        def assess_toxicity(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._assess(Tokens(chunk)) for chunk in text_chunks(texts)]
            )

        return assess_toxicity(sanitize_utf8(text))

    def _assess(self, tokens: Tokens) -> pa.Array:
        marginals = self.tagger.marginals(tokens.features, tokens.first)
        scores = sigmoid(_summarize_marginals(tokens, marginals) @ self.pooling).round(
            9
        )
        return pa.StructArray.from_arrays(
            [pa.array(scores), _spans(tokens, marginals >= 0.5)], ["score", "spans"]
        )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep only the rows whose `text` scores below the threshold, leaving their columns unchanged."""
    return documents.filter(model.assess("text")["score"] < threshold)


def fit_toxicity_model(
    examples: DataFrame,
    label_col: str = "toxic",
    spans: str | None = None,
    sample_bytes: int = 2**21,
    ridge: float = 0.05,
    steps: int = 40,
) -> ToxicityModel:
    """Train on rows with a `text`, a 0 or 1 label in `label_col` and, optionally, a column of annotated `spans`.

    Word statistics are computed over all examples. The tagger is fitted on a random sample of whole texts, limited to
    `sample_bytes` per label.
    """
    labelled = examples.filter(examples[label_col].isNotNull()).select(
        sanitize_utf8(null_as_empty("text")).alias("text"),
        (examples[label_col] == 1).alias("toxic"),
        *([examples[spans].alias("spans")] if spans else []),
    )
    labelled = labelled.withColumn("bytes", F.octet_length("text") + 16)
    class_stats = labelled.groupBy("toxic").agg(F.count("*"), F.sum("bytes")).collect()
    class_counts = np.zeros(2)
    class_bytes = np.ones(2)
    for toxic, count, total_bytes in class_stats:
        class_counts[int(toxic)], class_bytes[int(toxic)] = count, total_bytes

    sample = materialize(_sample(labelled, class_bytes, sample_bytes))
    table = sample.toArrow().sort_by([("toxic", "ascending"), ("draw", "ascending")])
    tokens = Tokens(table["text"].combine_chunks())
    toxic = table["toxic"].to_numpy().astype(int)
    if spans:
        token_labels = _annotated_token_mask(tokens, table["spans"].combine_chunks())
    else:
        sample_words = (
            sample.filter("toxic")
            .select(F.inline(_word_hashes("text")))
            .select("word")
            .distinct()
        )
        toxic_words = _find_toxic_words(
            labelled,
            (class_counts[1] + 1) / (class_counts.sum() + 2),
            len(np.unique(tokens.words)) + 1,
        )
        lexicon = (
            toxic_words.join(sample_words, "word", "left_semi")
            .toArrow()["word"]
            .to_numpy()
        )
        token_labels = np.isin(tokens.words.view(np.int64), lexicon) & (
            toxic[tokens.owners] == 1
        )

    tagger = ChainCrf.fit(tokens.features, tokens.first, token_labels, ridge, steps)
    pooled_features = _summarize_marginals(
        tokens, tagger.marginals(tokens.features, tokens.first)
    )
    if not toxic.any():
        return ToxicityModel(tagger, -10 * np.eye(pooled_features.shape[1])[0])
    # Stratified sampling changes the class balance; these weights restore the original proportions.
    sample_weights = (class_counts / class_counts.sum() * len(toxic))[
        toxic
    ] / np.bincount(toxic)[toxic]
    return ToxicityModel(
        tagger, fit_logistic(pooled_features, toxic, sample_weights, ridge=0.1)
    )


def _sample(
    labelled: DataFrame, class_bytes: np.ndarray, sample_bytes: int
) -> DataFrame:
    """Deterministically sample distinct texts, up to `sample_bytes` per label. Prefiltering keeps the sort small."""
    fraction = F.when(F.col("toxic"), 2 * sample_bytes / class_bytes[1]).otherwise(
        2 * sample_bytes / class_bytes[0]
    )
    candidates = labelled.withColumn("draw", deterministic_uniform("text"))
    candidates = candidates.filter(
        (F.col("draw") < fraction) & (F.col("bytes") <= sample_bytes / 2)
    ).distinct()
    cumulative_bytes = F.sum("bytes").over(Window.partitionBy("toxic").orderBy("draw"))
    return candidates.withColumn("so_far", cumulative_bytes).filter(
        F.col("so_far") <= sample_bytes
    )


def _word_hashes(text: ColumnOrName, distinct: bool = False) -> Column:
    """Hash each `word` and its prefixes, in text order. If `distinct`, keep only each word's first occurrence."""
    field_names = ["word", *_PREFIX_LENGTHS]

    def hash_tokens(tokens: Tokens) -> pa.Array:
        indices = slice(None)
        if distinct:
            indices = np.sort(
                np.unique(
                    tokens.words + tokens.owners.astype(np.uint64), return_index=True
                )[1]
            )
        hashes = [
            row[indices].view(np.int64) for row in (tokens.words, *tokens.beginnings)
        ]
        return _group_by_text(
            tokens,
            tokens.owners[indices],
            pa.StructArray.from_arrays(hashes, field_names),
        )

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name}: bigint' for name in field_names)}>>"
    )
    def word_hashes(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [hash_tokens(Tokens(chunk)) for chunk in text_chunks(texts)]
        )

    return word_hashes(text)


def _find_toxic_words(
    labelled: DataFrame, base_rate: float, vocab_size: int
) -> DataFrame:
    """Return the words whose rate of toxic examples is statistically significant and closer to 1 than to the base rate.

    Toxic occurrences are deduplicated by context (the adjacent words); otherwise every word of a heavily duplicated
    text would qualify. Words that don't qualify alone are pooled by long prefix, and the remainder by short prefix, so
    a word that already qualifies adds no counts to a harmless word with the same prefix. A prefix group needs more
    than one toxic example.
    """

    def is_toxic(n_toxic: Column, n_clean: Column) -> Column:
        n_clean = F.coalesce(n_clean, F.lit(1e-9))
        rate = n_toxic / (n_toxic + n_clean)
        log_ratio = n_toxic * F.ln(rate / base_rate) + n_clean * F.ln(
            n_clean / (n_toxic + n_clean) / (1 - base_rate)
        )
        return (
            n_toxic.isNotNull()
            & (rate > (1 + base_rate) / 2)
            & (log_ratio > np.log(vocab_size))
        )

    keys = ["word", *_PREFIX_LENGTHS]
    context_hash = "xxhash64(get(words, i - 1).word, get(words, i + 1).word)"
    toxic_counts = (
        labelled.filter("toxic")
        .select(
            F.xxhash64("text").alias("example"), _word_hashes("text").alias("words")
        )
        .selectExpr(
            "example",
            f"inline(transform(words, (hashes, i) -> struct(hashes, {context_hash} AS setting)))",
        )
        .select("example", "setting", "hashes.*")
        .groupBy(*keys, "setting")
        .agg(F.min("example").alias("example"))
        .groupBy(*keys)
        .agg(
            F.count_distinct("example").alias("hits"),
            F.min("example").alias("first"),
            F.max("example").alias("last"),
        )
    )
    clean_counts = (
        labelled.filter("NOT toxic")
        .select(F.inline(_word_hashes("text", distinct=True)))
        .groupBy(*keys)
        .count()
    )
    words = toxic_counts.join(clean_counts, keys, "full").withColumn(
        "telling", is_toxic(F.col("hits"), F.col("count"))
    )
    for prefix_col in reversed(_PREFIX_LENGTHS):
        window = Window.partitionBy(prefix_col, "telling")
        has_multiple_examples = F.min("first").over(window) < F.max("last").over(window)
        is_toxic_prefix = (
            is_toxic(F.sum("hits").over(window), F.sum("count").over(window))
            & has_multiple_examples
        )
        words = words.withColumn("telling", F.col("telling") | is_toxic_prefix)
    return words.filter("telling").select("word")


def _annotated_token_mask(tokens: Tokens, spans: pa.Array) -> np.ndarray:
    """Flag the tokens that start inside any of their text's annotated spans."""
    positions = (tokens.owners << 32) + tokens.code_points(tokens.starts, tokens.owners)
    text_offsets = pc.list_parent_indices(spans).to_numpy().astype(np.int64) << 32
    flat_spans = spans.flatten()
    starts, ends = (
        np.sort(text_offsets + flat_spans.field(bound).to_numpy())
        for bound in ("start", "end")
    )
    return starts.searchsorted(positions, "right") > ends.searchsorted(
        positions, "right"
    )


def _summarize_marginals(tokens: Tokens, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: an intercept, the maximum marginal, and the soft count and density of toxic words."""
    num_texts = len(tokens.texts)
    max_marginal = np.zeros(num_texts)
    np.maximum.at(max_marginal, tokens.owners, marginals)
    soft_count = np.bincount(tokens.owners, marginals**2, num_texts)
    density_pct = (
        100 * soft_count / (np.bincount(tokens.owners, minlength=num_texts) + 20)
    )
    return np.column_stack(
        [np.ones(num_texts), max_marginal, np.log1p(soft_count), np.log1p(density_pct)]
    )


def _spans(tokens: Tokens, mask: np.ndarray) -> pa.Array:
    """Merge consecutive flagged tokens into spans, grouped by text."""
    extends_run = mask & np.roll(mask, 1) & ~tokens.first
    run_starts = np.flatnonzero(mask & ~extends_run)
    run_ends = np.flatnonzero(mask & ~np.roll(extends_run, -1))
    text_indices = tokens.owners[run_starts]
    bounds = tokens.code_points(
        np.stack([tokens.starts[run_starts], tokens.ends[run_ends]]), text_indices
    )
    return _group_by_text(
        tokens, text_indices, pa.StructArray.from_arrays(list(bounds), ["start", "end"])
    )


def _group_by_text(
    tokens: Tokens, text_indices: np.ndarray, values: np.ndarray | pa.Array
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(tokens.texts) + 1)), values
    )
