import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from candleworks.llm.covering import build_block_codes, find_spanning_edges
from candleworks.llm.queries import simhash_groups
from candleworks.llm.simhash import drop_near_duplicates, simhash
from candleworks.llm.tables import DOCUMENTS
from tests.llm.corpora import (
    corpus,
    preserves_clashing_columns,
    prose,
    with_clashing_columns,
)


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingle_starts = range(max(len(words) - 3, min(len(words), 1)))
    hashes = np.array(
        [xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in shingle_starts],
        np.uint64,
    )
    return sum(
        2**bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_simhash_matches_reference_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "two WORDS",
        "ÀB c d\x0be f",
        "a tie of two shingles",
        prose(50_000, 1),
    ]
    rows = (
        corpus(spark, enumerate(texts))
        .withColumn("fingerprint", simhash("text"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fingerprint % 2**64 for row in rows] == [
        reference_simhash(text) for text in texts
    ]


def test_sample_corpus_matches_brute_force(spark, data_dir):
    fingerprints = {
        row.doc_id: reference_simhash(row.text)
        for row in DOCUMENTS.load(spark, data_dir).collect()
    }
    groups = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 4)
    )
    expected = [(i, f"{fingerprints[i]:016x}", groups[i]) for i in sorted(fingerprints)]
    assert sorted(simhash_groups(spark, data_dir).collect()) == expected


@pytest.mark.parametrize("distance", range(13))
def test_block_codes_cover_all_bit_patterns_and_satisfy_pigeonhole_bound(distance):
    codes = build_block_codes(distance)
    assert [bit for code in codes for bit in code.bits] == list(range(64))
    assert sum(code.threshold + 1 for code in codes) > distance
    assert all(
        (flips[0] % 2**64).bit_count() <= code.threshold
        for code in codes
        for flips in code.flips()
    )


@pytest.mark.parametrize(
    "distance, tile_side", [(4, 2**14), (4, 40), (1, 2**14), (3, 40)]
)
def test_spanning_edges_yield_same_components_as_all_pairs(spark, distance, tile_side):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.choice([distance, distance + 1]))
        values.append(rng.choice(values) ^ sum(2**bit for bit in flipped_bits))
    values += [values[0] ^ rng.getrandbits(20) for _ in range(300)]
    fingerprints = {value - 2**63: value for value in values}

    fingerprints_df = spark.createDataFrame(
        [(node,) for node in fingerprints], "fingerprint bigint"
    )
    edges = find_spanning_edges(fingerprints_df, distance, tile_side).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = prose(4000, 1)
    duplicate_text = prose(50, 2)
    unique_text = prose(50, 3)
    rows = [
        (9, long_text),
        (4, long_text + " more"),
        (None, long_text),
        (5, duplicate_text),
        (5, duplicate_text),
        (None, unique_text),
    ]
    rows += [(7, None), (8, ""), (6, " ")]
    deduped_rows = drop_near_duplicates(
        with_clashing_columns(corpus(spark, rows))
    ).collect()
    assert sorted((row.doc_id or 0, row.text) for row in deduped_rows) == [
        (0, unique_text),
        rows[1],
        (5, duplicate_text),
        (6, " "),
    ]
    assert preserves_clashing_columns(deduped_rows)


def test_empty_table(spark):
    assert drop_near_duplicates(corpus(spark, [])).collect() == []
