"""Benchmark decontamination: find and remove test-set passages that have leaked into a corpus.

The benchmark's word n-grams are hashed and broadcast to every task. Documents are probed map-side, so only matches and
one small row per document are shuffled. Each hash match is verified by comparing the words themselves.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null or empty text has no
words, in both documents and benchmark items. Text is never truncated. Rows with the same `doc_id` and `text` count as
one document, even if the ID is null, and all get the same result. An empty corpus returns no rows, and an empty
benchmark matches nothing. Other columns are never read or modified, regardless of their names.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm.expressions import (
    ascii_lower,
    gaps_between,
    evaluate_once,
    merge_spans,
    null_as_empty,
    span,
)
from candleworks.llm.identity import (
    DOCUMENT_KEY,
    document_join_condition,
    text_hash,
    exclude_documents,
)
from candleworks.scratch import materialize

# Java regexes check listed characters with a single table lookup, but check ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


@dataclass(frozen=True)
class BenchmarkIndex:
    """A benchmark's distinct n-grams (`window_hash`, `phrase`, `item_ids`) and their distinct lengths in words."""

    windows: DataFrame
    lengths: list[int]


def index_benchmark(
    items: DataFrame, window_words: int = 10, broadcast_bytes: int = 2**28
) -> BenchmarkIndex:
    """Index every n-gram of `window_words` words in the items (`item_id`, `text`). A shorter item is a single n-gram.

    The index is broadcast if its estimated size is at most `broadcast_bytes`. A larger index uses a shuffle join.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    ngram = F.slice("words", F.col("start") + 1, window_words)
    ngrams = materialize(
        items.select("item_id", _words(ascii_lower("text")).alias("words"))
        .select("*", F.posexplode("words").alias("start", "word"))
        .filter(F.col("start") <= F.greatest(F.size("words") - window_words, F.lit(0)))
        .groupBy(ngram.alias("words"))
        .agg(F.collect_set("item_id").alias("item_ids"))
        .select(
            F.xxhash64(_word_hashes("words")).alias("window_hash"),
            F.array_join("words", " ").alias("phrase"),
            F.size("words").alias("length"),
            "item_ids",
        )
    )
    row_size = (
        64
        + F.octet_length("phrase")
        + 8 * F.size("item_ids")
        + F.octet_length(F.col("item_ids").cast("string"))
    )
    index_size, lengths = ngrams.agg(
        F.coalesce(F.sum(row_size), F.lit(0)), F.collect_set("length")
    ).first()
    ngrams = ngrams.drop("length")
    return BenchmarkIndex(
        F.broadcast(ngrams) if index_size <= broadcast_bytes else ngrams,
        lengths or [window_words],
    )


def find_contamination(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Return one row per document: its key, `n_words`, the word `spans` matching any n-gram, and the sorted `item_ids`.

    Items with a null ID still contribute spans but are omitted from `item_ids`.
    """
    probes = (
        documents.select("doc_id", text_hash(), _words(F.col("text")).alias("words"))
        .withColumn("hashes", _word_hashes("words"))
        .withColumn("length", F.explode(F.lit(index.lengths)))
        .select("*", F.posexplode_outer("hashes").alias("start", "hash"))
        .select(
            *DOCUMENT_KEY,
            "start",
            F.size("words").alias("n_words"),
            F.least(F.col("start") + F.col("length"), F.size("words")).alias("end"),
            F.expr("xxhash64(slice(hashes, start + 1, length)) AS window_hash"),
            # Codegen evaluates a column on first use, so this one is only computed after the filter below.
            F.expr("array_join(slice(words, start + 1, length), ' ') AS seen"),
        )
    )
    # Keep each document's first probe even without a match, to avoid a second scan for clean documents.
    hits = probes.join(index.windows, "window_hash", "left").filter(
        "phrase IS NOT NULL OR coalesce(start, 0) = 0"
    )
    is_exact_match = ascii_lower("seen") == F.col("phrase")
    # Collect into sets so duplicate rows of a document use no extra memory.
    spans = F.collect_set(F.when(is_exact_match, span(F.col("start"), F.col("end"))))
    item_ids = F.collect_set(F.when(is_exact_match, F.col("item_ids")))
    return hits.groupBy(*DOCUMENT_KEY).agg(
        F.max("n_words").cast("long").alias("n_words"),
        evaluate_once(
            spans, lambda hit_spans: merge_spans(hit_spans["start"], hit_spans["end"])
        ).alias("spans"),
        F.sort_array(F.array_distinct(F.flatten(item_ids))).alias("item_ids"),
    )


def drop_contaminated(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Drop all rows of documents that contain a benchmark n-gram."""
    return exclude_documents(
        documents, find_contamination(documents, index).filter("size(spans) > 0")
    )


def remove_contaminated_spans(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Remove contaminated words and their trailing separators from `text`, keeping all rows."""
    matches = find_contamination(documents, index).filter("size(spans) > 0")
    matches = materialize(
        matches.select(F.col("doc_id").alias("doc_id"), "text_hash", "spans")
    )
    text, spans = documents["text"], matches["spans"]
    cleaned_text = F.when(spans.isNull(), text).otherwise(
        _remove_word_spans(text, spans)
    )
    row = F.struct(documents["*"]).withField("text", cleaned_text)
    return (
        documents.join(matches, document_join_condition(documents, matches), "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(null_as_empty(text), F.lit(_WORD), 0)


def _word_hashes(words_col: str) -> Column:
    """Hash each lowercased word.

    `lower` also folds non-ASCII letters, but is much faster than folding only A to Z. Hits are verified exactly later.
    """
    return F.transform(words_col, lambda word: F.xxhash64(F.lower(word)))


def _remove_word_spans(text: Column, spans: Column) -> Column:
    def filter_words(words: Column) -> Column:
        gaps = gaps_between(spans, F.size(words))
        return F.flatten(
            F.transform(
                gaps,
                lambda gap: F.slice(words, gap["start"] + 1, gap["end"] - gap["start"]),
            )
        )

    leading_separators = F.regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    words = F.regexp_extract_all(text, F.lit(f"{_WORD}[{_SEPARATORS}]*"), 0)
    return F.concat(
        leading_separators, F.array_join(evaluate_once(words, filter_words), "")
    )
