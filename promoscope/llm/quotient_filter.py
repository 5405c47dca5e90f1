"""Counting quotient filters: compact, exact counters of 64-bit keys.

A key is permuted by a bijection and split into a quotient, its upper bits, and a remainder,
all its other bits. Remainders are kept sorted in one run for each quotient, so a run's place
says what the quotient is, and permuting back gives the key itself: nothing is lost. Each
remainder has a counter of one byte; larger counts go on in a list of their own. Filters
divide by their upper quotient bits into shards, and the filters of a shard merge in order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from promoscope.llm.words import mix, unmix

FULL = 255


def quotient_bits(shard_bits: int) -> int:
    """Whole bytes of quotient with at least sixteen runs in a shard."""
    return 8 * -(-(shard_bits + 4) // 8)


class QuotientFilter(NamedTuple):
    """Permuted keys in order, and how often each was counted."""

    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> QuotientFilter:
        """Counts the keys, repeats included."""
        return cls(*np.unique(mix(keys.astype(np.uint64)), return_counts=True))

    @classmethod
    def merged(cls, filters: list[QuotientFilter]) -> QuotientFilter:
        """One filter with the sums of all counters."""
        places, counts = (np.concatenate(column) for column in zip(*filters, strict=True))
        order = np.argsort(places, kind="stable")  # the sort finds the filters' own order and merges it
        places = places[order]
        first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))[:len(places)]
        return cls(places[first], np.add.reduceat(counts[order], first) if len(first) else counts)

    def at_least(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The original keys counted so often, and their counts."""
        often = self.counts >= count
        return unmix(self.places[often]), self.counts[often]

    def shards(self, shard_bits: int) -> list[tuple[int, bytes]]:
        """(shard, packed filter) for each shard that has keys."""
        quotient = quotient_bits(shard_bits)
        edges = np.arange((1 << shard_bits) + 1) * ((1 << quotient) >> shard_bits)
        runs = self.places >> np.uint64(64 - quotient)
        ends = np.searchsorted(runs, edges)
        packed = []
        for shard in np.flatnonzero(np.diff(ends)):
            part = slice(ends[shard], ends[shard + 1])
            lengths = np.bincount((runs[part] - np.uint64(edges[shard])).astype(np.int64), minlength=edges[1])
            remainders = self.places[part].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :8 - quotient // 8]
            counts = self.counts[part]
            packed.append((int(shard), lengths.astype("<u4").tobytes() + remainders.tobytes()
                           + np.minimum(counts, FULL).astype(np.uint8).tobytes() + counts[counts >= FULL].astype("<i8").tobytes()))
        return packed

    @classmethod
    def unpacked(cls, shard: int, packed: bytes, shard_bits: int) -> QuotientFilter:
        """The filter of one shard from its packed form."""
        quotient = quotient_bits(shard_bits)
        n_runs, width = (1 << quotient) >> shard_bits, 8 - quotient // 8
        lengths = np.frombuffer(packed, "<u4", n_runs)
        n, at = int(lengths.sum()), 4 * n_runs
        places = np.zeros((n, 8), np.uint8)
        places[:, :width] = np.frombuffer(packed, np.uint8, n * width, at).reshape(n, width)
        runs = np.repeat(np.arange(n_runs, dtype=np.uint64) + np.uint64(shard * n_runs), lengths)
        counts = np.frombuffer(packed, np.uint8, n, at + n * width).astype(np.int64)
        counts[counts == FULL] = np.frombuffer(packed, "<i8", offset=at + n * (width + 1))
        return cls(places.view("<u8").ravel() | (runs << np.uint64(64 - quotient)), counts)
