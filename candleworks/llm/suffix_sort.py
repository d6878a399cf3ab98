"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across all buckets in a task.

Multikey quicksort orders suffixes by their leading bytes. Groups still tied at the shallow depth have long common
prefixes, which quicksort would scan repeatedly. They are sorted with blind tries, where inserting a suffix takes one
full comparison. A group too large for a trie is first partitioned further by quicksort.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from candleworks.llm.packed import changes, expand_counts

SHALLOW_WORDS = 2
MAX_TRIE_SIZE = 16


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, buckets: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at `starts` by their first `depth` bytes. The input must already be ordered by `buckets`.

    Returns the suffix array, as indices into `starts`, and a mask of the entries whose prefix equals that of the
    previous entry. The sort is stable.
    """
    keys = _sort_keys(data, starts, depth)
    order = np.arange(len(starts))
    group_starts = np.flatnonzero(changes(buckets))
    group_starts, sizes = _multikey_quicksort(
        keys, order, group_starts, np.diff(group_starts, append=len(starts))
    )
    group_ids, offsets = expand_counts(sizes)
    members = order[group_starts[group_ids] + offsets]
    order[group_starts[group_ids] + _BlindTries(keys, members, sizes).ranks()] = members
    prefixes = keys[order, :-1]
    return (
        order,
        np.r_[False, (prefixes[1:] == prefixes[:-1]).all(axis=1)][: len(order)],
    )


def _sort_keys(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Encode each suffix as order-preserving 64-bit words, followed by its index as a unique tiebreaker."""
    key_bytes = np.zeros((len(starts), (depth + 15) // 8 * 8), np.uint8)
    key_bytes[:, :depth] = sliding_window_view(data, depth)[starts]
    keys = key_bytes.view(">u8").astype(np.uint64)
    keys[:, -1] = np.arange(len(starts))
    return keys


def _multikey_quicksort(
    keys: np.ndarray, order: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Three-way partition ranges of `order` in place, word by word. Return the ranges left for the tries to sort."""
    rng = np.random.default_rng(0)
    depths = np.zeros(len(starts), int)
    trie_starts = [starts[:0]]
    trie_sizes = [sizes[:0]]
    while (sizes > 1).any():
        use_trie = (sizes > 1) & (sizes <= MAX_TRIE_SIZE) & (depths >= SHALLOW_WORDS)
        trie_starts.append(starts[use_trie])
        trie_sizes.append(sizes[use_trie])
        starts, sizes, depths = (
            values[(sizes > 1) & ~use_trie] for values in (starts, sizes, depths)
        )

        group_ids, offsets = expand_counts(sizes)
        positions = starts[group_ids] + offsets
        members = order[positions]
        words = keys[members, depths[group_ids]]
        pivots = keys[order[starts + rng.integers(2**31) % sizes], depths][group_ids]
        partition_ids = 3 * group_ids + (words >= pivots) + (words > pivots)
        order[positions] = members[np.argsort(partition_ids, kind="stable")]
        sizes = np.bincount(partition_ids, minlength=3 * len(starts))
        unsorted = np.flatnonzero(sizes > 1)
        starts = positions[(np.cumsum(sizes) - sizes)[unsorted]]
        sizes, depths = sizes[unsorted], depths[unsorted // 3] + (unsorted % 3 == 1)
    return np.concatenate(trie_starts), np.concatenate(trie_sizes)


class _BlindTries:
    """A binary Patricia trie for each group of consecutive members. A node stores only the bit at which it branches.

    With n members, member i is leaf i, and inserting it creates internal node n + i. Node v has child links 2v and
    2v + 1. A group's first member needs no internal node, so that node's unused link points to the root.
    """

    def __init__(self, keys: np.ndarray, members: np.ndarray, sizes: np.ndarray):
        num_members = len(members)
        group_starts = np.cumsum(sizes) - sizes
        self._keys, self._members = keys, members
        self._leaf_bit = 64 * keys.shape[1]
        self._bit = np.full(2 * num_members, self._leaf_bit)
        self._leaves = np.ones(2 * num_members, int)
        self._links = np.zeros(4 * num_members, int)
        self._links[2 * (num_members + group_starts)] = group_starts
        self._root_link = np.repeat(2 * (num_members + group_starts), sizes)
        for offset in range(1, sizes.max(initial=0)):
            self._insert(group_starts[sizes > offset] + offset)

    def ranks(self) -> np.ndarray:
        """Return each member's rank within its group: the number of leaves to the left of its path."""
        leaves = np.arange(len(self._members))
        ranks = np.zeros(len(leaves), int)
        for active, links in self._paths(leaves, np.full(len(leaves), self._leaf_bit)):
            ranks[active] += (links & 1) * self._leaves[self._links[links & ~1]]
        return ranks

    def _insert(self, leaves: np.ndarray) -> None:
        """Insert at most one leaf per trie: run a blind search, compare once, and branch at the first differing bit."""
        target_links = self._root_link[leaves]
        for active, links in self._paths(leaves, np.full(len(leaves), self._leaf_bit)):
            target_links[active] = links
        bits = self._first_difference(leaves, self._links[target_links])

        target_links = self._root_link[leaves]
        for active, links in self._paths(leaves, bits):
            target_links[active] = links
            self._leaves[links // 2] += 1
        nodes = len(self._members) + leaves
        subtrees = self._links[target_links]
        sides = self._side(leaves, bits)
        self._bit[nodes], self._leaves[nodes] = bits, self._leaves[subtrees] + 1
        self._links[2 * nodes + sides], self._links[2 * nodes + 1 - sides] = (
            leaves,
            subtrees,
        )
        self._links[target_links] = nodes

    def _paths(
        self, leaves: np.ndarray, stop_bits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, the indices of the leaves that have not reached their stop bit and the links they take."""
        active = np.arange(len(leaves))
        links = self._root_link[leaves]
        while len(active):
            nodes = self._links[links]
            can_descend = self._bit[nodes] < stop_bits[active]
            active = active[can_descend]
            nodes = nodes[can_descend]
            links = 2 * nodes + self._side(leaves[active], self._bit[nodes])
            yield active, links

    def _side(self, leaves: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._keys[self._members[leaves], bits >> 6].view(np.int64)
            >> (63 - (bits & 63))
            & 1
        )

    def _first_difference(
        self, leaves: np.ndarray, other_leaves: np.ndarray
    ) -> np.ndarray:
        differences = (
            self._keys[self._members[leaves]] ^ self._keys[self._members[other_leaves]]
        )
        word_indices = (differences != 0).argmax(axis=1)
        bit_mask = differences[np.arange(len(word_indices)), word_indices]
        for shift in (1, 2, 4, 8, 16, 32):
            bit_mask |= bit_mask >> np.uint64(shift)
        return 64 * (word_indices + 1) - np.bitwise_count(bit_mask)
