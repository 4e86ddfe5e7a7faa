"""Overlaps of many sets with many others, by products of their membership flags."""

from __future__ import annotations

import numpy as np

#: Different members that are compared at once.
MEMBERS_AT_ONCE = 4096


def shared_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many members each set of one side shares with each of the other. Sets are arrays of different integers."""
    sides = []
    known = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for sets in (left, right):
        members = np.concatenate(sets)
        place = np.minimum(np.searchsorted(known, members), max(0, len(known) - 1))
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        common = known[place] == members if len(known) else np.zeros(len(members), bool)
        sides.append((owner[common], place[common]))
    shared = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(known), MEMBERS_AT_ONCE):
        flags = []
        for sets, (owner, place) in zip((left, right), sides, strict=True):
            inside = (place >= start) & (place < start + MEMBERS_AT_ONCE)
            flags.append(np.zeros((len(sets), MEMBERS_AT_ONCE), np.float32))
            flags[-1][owner[inside], place[inside] - start] = 1
        shared += flags[0] @ flags[1].T
    return shared
