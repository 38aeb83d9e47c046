"""Find maximal repetitions (runs) in integer sequences using Lyndon arrays.

Under either the ascending or the descending alphabet order, every run has a root that is the longest Lyndon word
starting at its position (Bannai et al., 2017). It is therefore enough to extend each such word left and right.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pandas as pd

from chronopanel.llm import arrays


def lyndon_array(symbols: np.ndarray) -> list[int]:
    """Return the length of the longest Lyndon word at each position, using phase one of Baier's suffix sort (2016).

    Positions are grouped by the Lyndon word they start with, initially a single symbol. Groups are processed in
    descending order. Each position in a processed group appends its word to that of its parent, the nearest preceding
    unprocessed position. The parent then moves to a new group just above its old one; parents that gained more copies
    rank higher.
    """
    alphabet, ranks = np.unique(symbols, return_inverse=True)
    group_ids = ranks.tolist()
    members = [[] for _ in alphabet]
    subgroups = {}
    for pos, group in enumerate(group_ids):
        members[group].append(pos)
    lengths = [1] * len(symbols)
    prev = list(range(-1, len(symbols)))
    stack = list(range(len(alphabet)))
    while stack:
        if higher_groups := subgroups.pop(stack[-1], None):
            stack.extend(reversed(higher_groups))
            continue
        group, new_lengths = stack.pop(), {}
        for pos in members[group]:
            if group_ids[pos] == group:
                parent = prev[pos + lengths[pos]] = prev[pos]
                if parent >= 0:
                    new_lengths[parent] = lengths[parent] = (
                        lengths[parent] + lengths[pos]
                    )
        new_groups = {}
        for parent in sorted(new_lengths, key=new_lengths.get, reverse=True):
            old_group = group_ids[parent]
            new_group = group_ids[parent] = new_groups.setdefault(
                (old_group, lengths[parent]), len(members)
            )
            if new_group == len(members):
                members.append([])
                subgroups.setdefault(old_group, []).append(new_group)
            members[new_group].append(parent)
    return lengths


class LceIndex:
    """Index for exact longest common extension (LCE) queries of up to `max_length` symbols, using prefix doubling."""

    def __init__(self, symbols: np.ndarray, max_length: int) -> None:
        self._names = [pd.factorize(symbols)[0].astype(np.int32)]
        for level in range(int(max_length).bit_length() - 1):
            prev_ids = self._names[-1].astype(np.int64)
            self._names.append(
                pd.factorize(prev_ids[: -(1 << level)] << 32 | prev_ids[1 << level :])[
                    0
                ].astype(np.int32)
            )

    def lengths(
        self,
        first: np.ndarray,
        second: np.ndarray,
        limits: np.ndarray,
        *,
        backward: bool = False,
    ) -> np.ndarray:
        """Return the LCE of each pair of positions, capped at `limits`. If `backward`, match the preceding symbols."""
        lce = np.zeros(len(first), np.int64)
        for level, ids in reversed(list(enumerate(self._names))):
            active = np.flatnonzero(lce + (1 << level) <= limits)
            shift = -lce[active] - (1 << level) if backward else lce[active]
            lce[active[ids[first[active] + shift] == ids[second[active] + shift]]] += (
                1 << level
            )
        return lce


def find_maximal_runs(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start, length and smallest period of each run of two or more periods within a row of a ragged array.

    The result has one row per run, sorted by start and period. Starts are indices into the flat `symbols` array.
    """
    row_indices = arrays.offsets_to_row_indices(offsets)
    positions = np.arange(len(symbols))
    row_starts = offsets[row_indices]
    row_ends = offsets[row_indices + 1]
    lce_index = LceIndex(symbols, np.diff(offsets).max(initial=0))
    runs = []
    for sort_keys in (symbols, -symbols):
        periods = np.array(
            [
                n
                for start, end in pairwise(offsets)
                for n in lyndon_array(sort_keys[start:end])
            ],
            np.int64,
        )
        right = lce_index.lengths(
            positions, positions + periods, row_ends - positions - periods
        )
        left = lce_index.lengths(
            positions, positions + periods, positions - row_starts, backward=True
        )
        # Keep only the first Lyndon root of each run.
        is_first_root = (left + right >= periods) & (left < periods)
        runs.append(
            np.column_stack([positions - left, periods, left + periods + right])[
                is_first_root
            ]
        )
    return np.unique(np.concatenate(runs), axis=0)[:, [0, 2, 1]]
