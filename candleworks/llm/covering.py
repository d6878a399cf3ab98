"""Hamming-distance similarity join on 64-bit fingerprints using anchor points (Afrati et al., 2014).

The anchors are the codewords of a covering code, so every fingerprint has a home anchor within the covering radius.
Each fingerprint is replicated to all anchors within that radius plus the threshold, which include the home anchors of
all its neighbors.

A single code over all 64 bits would need thousands of replicas at a threshold of 4. The bits are therefore split into
blocks, each with its own code and threshold, such that two matching fingerprints are within the threshold in at least
one block. A distance of 4 uses two 24-bit blocks at threshold 1 and one 16-bit block at threshold 0, giving 2.2 million
anchors and 39 replicas. There are no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candleworks.llm.packed import chunk_slices, expand_counts, mix_bits, rebatch_by_key
from candleworks.operators.components import union_components
from candleworks.operators.keyed import broadcast_if_small

COMPARISON_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class BlockCode:
    """A linear covering code over one block of fingerprint bits, with a covering radius equal to the block's threshold.

    At threshold 1 it is a lengthened Hamming code, where one bit flip can cancel any syndrome. At threshold 0 it has no
    parity checks.
    """

    bits: tuple[int, ...]
    threshold: int

    @property
    def checks(self) -> int:
        return (len(self.bits) + 1).bit_length() - 1 if self.threshold else 0

    def syndrome_of(self, bit: int) -> int:
        return bit % (2**self.checks - 1) + 1

    def flips(self) -> list[list[int]]:
        """Return, for each syndrome, the XOR masks that give the anchors within the radius plus the threshold.

        The first mask gives the home anchor.
        """
        masks_by_syndrome: list[list[int]] = [[] for _ in range(2**self.checks)]
        for distance in range(2 * self.threshold + 1):
            for flipped_bits in combinations(self.bits, distance):
                masks_by_syndrome[
                    reduce(xor, map(self.syndrome_of, flipped_bits), 0)
                ].append(_mask(flipped_bits))
        return masks_by_syndrome

    def flips_for(self, word: Column) -> Column:
        syndrome = F.lit(0)
        for check in range(self.checks):
            parity_mask = _mask(
                tuple(bit for bit in self.bits if self.syndrome_of(bit) >> check & 1)
            )
            syndrome += F.bit_count(word.bitwiseAND(parity_mask)) % 2 * 2**check
        return F.from_json(F.lit(str(self.flips())), "array<array<bigint>>")[syndrome]


def _mask(bits: tuple[int, ...]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(2**63) if bit == 63 else 2**bit for bit in bits)


def build_block_codes(max_distance: int) -> list[BlockCode]:
    """Build block codes such that any pair within `max_distance` bits is within the threshold of at least one block."""
    if not 0 <= max_distance <= 12:
        raise ValueError("the greatest distance must be between 0 and 12 bits")
    num_fuzzy, num_exact = divmod(max_distance + 1, 2)
    # Parity checks and replication cost a fuzzy block about 8 bits of selectivity, so an exact block is narrower.
    exact_bits = (72 // (num_fuzzy + 1) - 8) * num_exact
    codes = [BlockCode(tuple(range(exact_bits)), 0)] * num_exact
    if num_fuzzy:
        codes += [
            BlockCode(tuple(bits.tolist()), 1)
            for bits in np.array_split(np.arange(exact_bits, 64), num_fuzzy)
        ]
    return codes


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 2**14
) -> DataFrame:
    """Return edges (`a`, `b`) spanning the connected components of distinct `fingerprint` values within the distance.

    Each task reduces its matches to a spanning forest, so a dense cluster yields a linear number of edges. An anchor
    with more than about `tile_size` fingerprints is split into tiles that are distributed across tasks.
    """
    codes = build_block_codes(max_distance)
    blocks = F.array(
        *(F.col("fingerprint").bitwiseAND(_mask(code.bits)) for code in codes)
    )
    words = fingerprints.select(
        "fingerprint", F.posexplode(blocks).alias("block", "word")
    )
    skewed_anchors = broadcast_if_small(_find_skewed_anchors(words, codes, tile_size))
    replicas = (
        _replicate_to_anchors(words, codes)
        .join(skewed_anchors, "anchor", "left")
        .fillna(1, ["rows", "columns"])
    )

    # A fingerprint probes one column of an anchor's tiles. At its home anchor, it is also on the build side (`host`)
    # of one row of tiles.
    row = "pmod(hash(fingerprint), rows)"
    column = "pmod(hash(fingerprint, 1), columns)"
    cells = (
        replicas.withColumn(
            "step", F.expr("explode(sequence(0, rows - 1 + if(home, columns - 1, 0)))")
        )
        .withColumn("tile_row", F.expr(f"if(step < rows, step, {row})"))
        .withColumn(
            "tile_column",
            F.expr(f"({column} + greatest(step - rows + 1, 0)) % columns"),
        )
        .withColumn("host", F.expr(f"home AND tile_row = {row}"))
        .selectExpr(
            "xxhash64(anchor, tile_row, tile_column) AS cell", "fingerprint", "host"
        )
    )
    sorted_df = cells.repartition("cell").sortWithinPartitions("cell")
    return sorted_df.mapInArrow(
        partial(_compare_in_cells, max_distance=max_distance), "a bigint, b bigint"
    ).distinct()


def _replicate_to_anchors(words: DataFrame, codes: list[BlockCode]) -> DataFrame:
    """Replicate each block's `word` to its anchors and flag the `home` anchor."""
    flips = F.coalesce(
        *(
            F.when(F.col("block") == i, code.flips_for(F.col("word")))
            for i, code in enumerate(codes)
        )
    )
    replicas = words.select("*", F.posexplode(flips).alias("nearness", "flip"))
    return replicas.withColumns(
        {
            "anchor": F.expr("xxhash64(block, word ^ flip)"),
            "home": F.col("nearness") == 0,
        }
    )


def _find_skewed_anchors(
    words: DataFrame, codes: list[BlockCode], tile_size: int
) -> DataFrame:
    """Return the anchors that need multiple tiles, with their number of build-side `rows` and probe-side `columns`.

    Words are ignored if they are so rare that all such words at one anchor could not fill a tile.
    """
    words_per_anchor = max(sum(map(len, code.flips())) for code in codes)
    hot_keys = (
        words.groupBy("block", "word")
        .count()
        .filter(F.col("count") > tile_size // words_per_anchor)
    )
    build_count = F.sum(F.when(F.col("home"), F.col("count")).otherwise(0))
    probe_count = F.sum("count")
    rows, columns = (
        (count / tile_size).cast("int") + 1 for count in (build_count, probe_count)
    )
    anchors = (
        _replicate_to_anchors(hot_keys, codes)
        .groupBy("anchor")
        .agg(rows.alias("rows"), columns.alias("columns"))
    )
    return anchors.filter("columns > 1")


def _compare_in_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell"):
        cells, fingerprints = (
            batch[name].to_numpy().view(np.uint64) for name in ("cell", "fingerprint")
        )
        build_rows = np.flatnonzero(batch["host"].to_numpy(zero_copy_only=False))
        nodes, row_to_node = np.unique(fingerprints.view(np.int64), return_inverse=True)
        parents = np.arange(len(nodes))
        # Matching fingerprints are identical in at least one of these interleaved bands, which prunes most of a cell.
        for band in range(max_distance + 1):
            band_mask = np.uint64(
                _mask(tuple(range(band, 64, max_distance + 1))) % 2**64
            )
            for probe_idx, build_idx in _iter_candidate_pairs(
                cells + mix_bits(fingerprints & band_mask), build_rows
            ):
                is_match = (
                    np.bitwise_count(fingerprints[probe_idx] ^ fingerprints[build_idx])
                    <= max_distance
                )
                union_components(
                    parents,
                    row_to_node[probe_idx[is_match]],
                    row_to_node[build_idx[is_match]],
                )
        non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
        yield pa.record_batch({"a": nodes[parents[non_roots]], "b": nodes[non_roots]})


def _iter_candidate_pairs(
    keys: np.ndarray, build_rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of indices that pair each row with every build-side row sharing its key."""
    build_rows = build_rows[np.argsort(keys[build_rows])]
    starts, ends = (
        np.searchsorted(keys[build_rows], keys, side) for side in ("left", "right")
    )
    for chunk in chunk_slices(ends - starts, COMPARISON_BATCH_SIZE):
        probe_idx, offsets = expand_counts(ends[chunk] - starts[chunk])
        yield chunk.start + probe_idx, build_rows[starts[chunk][probe_idx] + offsets]
