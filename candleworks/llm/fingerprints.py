"""Lempel-Ziv fingerprints for a similarity measure that approximates compression distance (Raff and Nicholas, 2017).

Each text is parsed into its LZ78 dictionary phrases, and its fingerprint is the MinHash signature of that set. The
fraction of matching positions in two signatures estimates the Jaccard similarity of the sets.

A fingerprint depends only on the text, so duplicate rows and identical texts get the same one regardless of other
columns, null or not. Null text is treated as empty. Two empty texts have similarity 1, and an empty and a non-empty
text have similarity 0. Text is never truncated, and malformed bytes become U+FFFD. An empty table returns no rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from candleworks.functions import ColumnOrName
from candleworks.llm.expressions import evaluate_once, sanitize_utf8

SHINGLE_BATCH_SIZE = 1024


def lempel_ziv_phrases(text: str) -> set[str]:
    """Split text from left to right into the shortest phrases not seen before."""
    phrases, phrase = set(), ""
    for character in text:
        phrase += character
        if phrase not in phrases:
            phrases.add(phrase)
            phrase = ""
    return phrases


def minhash_signature(text: ColumnOrName, places: int = 128, seed: int = 0) -> Column:
    """Compute a binary MinHash signature of the text's phrases, with 16 bits for each of `places` permutations."""
    coefficients = np.array(
        [xxh32_intdigest(str(i), seed) for i in range(2 * places)], np.uint32
    )
    factors = coefficients[:places] | 1
    offsets = coefficients[places:]

    def compute_signature(content: str | None) -> bytes:
        if not content:
            return bytes(2 * places)
        hashes = np.fromiter(
            map(xxh32_intdigest, lempel_ziv_phrases(content)), np.uint32
        )
        min_hashes = np.full(places, 2**32 - 1, np.uint32)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            min_hashes = np.minimum(
                min_hashes,
                (
                    hashes[start : start + SHINGLE_BATCH_SIZE, None] * factors + offsets
                ).min(axis=0),
            )
        return (min_hashes % 0xFFFF + 1).astype(">u2").tobytes()

    @F.arrow_udf("binary")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_signature(content.as_py()) for content in texts], pa.binary()
        )

    return fingerprint_texts(sanitize_utf8(text))


def minhash_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of matching positions, from 0 to 1, in two signatures of the same length."""

    def compute_match_ratio(pair: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(pair[0]), F.lit(2))
        matches = F.filter(
            positions,
            lambda pos: F.substring(pair[0], pos, 2) == F.substring(pair[1], pos, 2),
        )
        return 2 * F.size(matches) / F.length(pair[0])

    return evaluate_once(F.array(left, right), compute_match_ratio)
