"""Cuckoo filters over 16-byte keys: compact sets that allow deletion and never miss a member."""

from __future__ import annotations

import numpy as np

SLOTS = 4  # fingerprints in a bucket
ROUNDS = 300  # moves before a table counts as full


class CuckooFilter:
    """Holds a 16-bit fingerprint for each key, in one of two buckets that the key determines.

    Keys are added and removed in bulk. A full table gets a larger one beside it, so no key is ever
    refused. A key that was never added is taken for a member about once in 8,000 times.
    """

    def __init__(self, tables: list[bytes] = ()):
        self.tables = [np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy() for table in tables]

    def to_bytes(self) -> list[bytes]:
        return [table.tobytes() for table in self.tables]

    def add(self, keys: list[bytes]) -> None:
        """Adds different keys, none of which is in already."""
        prints, places = _halves(list(dict.fromkeys(keys)))
        if self.tables:
            prints, places = _settled(self.tables[-1], prints, places)
        while len(prints):
            held = self.tables[-1].size if self.tables else 0
            wanted = max(len(prints) * 1.25, 2 * held, 64) / SLOTS
            self.tables.append(np.zeros((1 << int(np.ceil(np.log2(wanted))), SLOTS), np.uint16))
            prints, places = _settled(self.tables[-1], prints, places)

    def remove(self, keys: list[bytes]) -> None:
        """Removes keys that were added before."""
        prints, places = _halves(keys)
        for table in reversed(self.tables):
            for other in (False, True):
                prints, places = _taken_out(table, prints, places, other)

    def contains(self, keys: list[bytes]) -> np.ndarray:
        """For each key, whether it may be a member; always true for those that are."""
        prints, places = _halves(keys)
        found = np.zeros(len(keys), bool)
        for table in self.tables:
            first = places & np.uint64(len(table) - 1)
            for bucket in (first, _other(table, first, prints)):
                found |= (table[bucket] == prints[:, None]).any(axis=1)
        return found


def _halves(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each key's fingerprint (never 0, which marks a free slot) and the number that places it."""
    halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    return (halves[:, 0] % np.uint64(65535) + np.uint64(1)).astype(np.uint16), halves[:, 1].copy()


def _other(table: np.ndarray, bucket: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """The second bucket of a fingerprint, which leads back to the first in the same way."""
    return bucket ^ (prints.astype(np.uint64) * np.uint64(0x5BD1E995) & np.uint64(len(table) - 1))


def _ranks(values: np.ndarray) -> np.ndarray:
    """How many equal values stand before each one."""
    order = np.argsort(values, kind="stable")
    arranged = values[order]
    starts = np.flatnonzero(np.r_[True, arranged[1:] != arranged[:-1]]) if len(values) else np.empty(0, int)
    ranks = np.empty(len(values), int)
    ranks[order] = np.arange(len(values)) - np.repeat(starts, np.diff(np.r_[starts, len(values)]))
    return ranks


def _settled(table: np.ndarray, prints: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Puts fingerprints into ``table``, moving others to their second bucket where the first is full.

    Returns nothing left to place, or everything, with the table as it was, if there isn't room for all.
    """
    before = table.copy()
    waiting, buckets = prints, places & np.uint64(len(table) - 1)
    numbers = np.random.default_rng(len(prints))
    for _ in range(ROUNDS):
        if not len(waiting):
            return waiting, waiting.astype(np.uint64)
        taken = table[buckets] != 0
        free, ranks = SLOTS - taken.sum(axis=1), _ranks(buckets)
        fits = ranks < free
        slots = np.argsort(taken, axis=1, kind="stable")
        table[buckets[fits], slots[fits, ranks[fits]]] = waiting[fits]
        # In each full bucket one fingerprint takes another's slot; that one and the rest move on.
        pushes = ranks == free
        slot = numbers.integers(0, SLOTS, pushes.sum())
        pushed = table[buckets[pushes], slot]
        table[buckets[pushes], slot] = waiting[pushes]
        waiting = waiting.copy()
        waiting[pushes] = pushed
        waiting, buckets = waiting[~fits], buckets[~fits]
        buckets = _other(table, buckets, waiting)
    table[:] = before
    return prints, places


def _taken_out(
    table: np.ndarray, prints: np.ndarray, places: np.ndarray, other: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Clears one slot for each fingerprint found in its first or ``other`` bucket; returns those not found."""
    while len(prints):
        buckets = places & np.uint64(len(table) - 1)
        buckets = _other(table, buckets, prints) if other else buckets
        matches = table[buckets] == prints[:, None]
        found = np.flatnonzero(matches.any(axis=1))
        if not len(found):
            break
        cells = buckets[found].astype(int) * SLOTS + matches[found].argmax(axis=1)
        _, first = np.unique(cells, return_index=True)  # equal fingerprints take turns
        table.reshape(-1)[cells[first]] = 0
        kept = np.ones(len(prints), bool)
        kept[found[first]] = False
        prints, places = prints[kept], places[kept]
    return prints, places
