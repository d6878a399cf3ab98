import random
from itertools import groupby

import numpy as np
import pytest

from candleworks.llm.repeats import remove_repeats
from candleworks.llm.suffix_sort import sort_suffixes
from candleworks.llm.tables import DOCUMENTS
from tests.llm.corpora import corpus, prose, with_clashing_columns


def reference_remove_repeats(rows, window_size):
    """Return the removed spans and remaining bytes per document ID, tracking all seen byte windows in a set."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = True
            seen.add(data[start : start + window_size])
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results[doc_id] = (
            list(map(tuple, spans.tolist())),
            np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes(),
        )
    return results


def removed(documents_df, *args):
    rows = remove_repeats(documents_df, *args).collect()
    return {
        row.doc_id: (list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    }


@pytest.mark.parametrize("depth", [1, 7, 8, 24, 100])
@pytest.mark.parametrize("alphabet", [1, 2, 256])
def test_sort_suffixes_matches_builtin_sort(depth, alphabet):
    rng = np.random.default_rng(depth)
    data = np.tile(rng.integers(256 - alphabet, 256, 300).astype(np.uint8), 12)
    data[rng.integers(len(data), size=40)] = 0
    starts = rng.permutation(len(data) - depth + 1)
    buckets = np.sort(rng.integers(3, size=len(starts)))
    keys = [
        (bucket, data[start : start + depth].tobytes())
        for bucket, start in zip(buckets, starts, strict=True)
    ]

    order, matches_previous = sort_suffixes(data, starts, buckets, depth)

    assert order.tolist() == sorted(range(len(keys)), key=keys.__getitem__)
    assert (~matches_previous).sum() == len(list(groupby(keys[i][1] for i in order)))


def test_sample_corpus_matches_brute_force(spark, data_dir):
    documents_df = DOCUMENTS.load(spark, data_dir)
    assert removed(documents_df) == reference_remove_repeats(
        documents_df.select("doc_id", "text").collect(), 100
    )


@pytest.mark.parametrize(
    "length, bucket_suffixes",
    [(100, 2**16), (100, 900), (100, 1), (13, 200), (1, 2**16)],
)
def test_splitting_skewed_buckets_does_not_change_results(
    spark, length, bucket_suffixes
):
    rng = random.Random(length)
    passage = prose(45, seed=0)
    excerpts = [
        passage[rng.randrange(90) : rng.randrange(150, 300)] for _ in range(300)
    ]
    rows = [
        (i, prose(8, i % 50) + excerpt + prose(9, i))
        for i, excerpt in enumerate(excerpts)
    ]
    rng.shuffle(rows)
    assert removed(
        corpus(spark, rows), length, bucket_suffixes
    ) == reference_remove_repeats(rows, length)


def test_boundaries_overlaps_and_long_texts(spark):
    full_window = "".join(chr(33 + i % 90) + chr(97 + i // 4) for i in range(50))
    long_text = prose(90_000, seed=1)
    rows = [
        (1, None),
        (2, ""),
        (3, full_window),
        (4, "é" + full_window[:99]),
        (5, full_window[99:] + " does not continue the text before it"),
        (6, f"[{full_window}]"),
        (7, "a" * 100),
        (8, "b" * 5000),
        (-9, long_text + long_text[200_000:300_000]),
    ]
    results = removed(corpus(spark, rows))
    assert results == reference_remove_repeats(rows, 100)
    assert [results[i][0] for i in (4, 5, 6, 7, 8)] == [
        [],
        [],
        [(1, 101)],
        [],
        [(1, 5000)],
    ]


def test_output_text_drops_partial_utf8_characters(spark):
    passage = prose(30, seed=2)
    result_df = remove_repeats(
        corpus(spark, [(1, f"one {passage}é"), (2, f"two:{passage}è end")])
    ).filter("doc_id = 2")
    assert result_df.select("kept", "text").first() == (b"two:\xa8 end", "two: end")


def test_null_ids_duplicate_rows_and_clashing_columns(spark):
    first_text = prose(30, seed=3)
    second_text = prose(30, seed=4)
    rows = [
        (None, first_text),
        (5, first_text),
        (5, first_text),
        (7, second_text + "!"),
        (7, second_text + "?"),
    ]
    results = remove_repeats(with_clashing_columns(corpus(spark, rows))).collect()
    assert sorted((row.doc_id or 0, len(row.text)) for row in results) == [
        (0, 0),
        (5, len(first_text)),
        (5, len(first_text)),
        (7, 1),
        (7, len(second_text) + 1),
    ]


def test_empty_table(spark):
    assert removed(corpus(spark, [])) == {}
