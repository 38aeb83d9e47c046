"""Acyclic finite-state transducers that read an n-gram word by word and output its count.

Operations are vectorised over all n-grams or states at a given depth, avoiding per-arc Python loops.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chronopanel.llm import arrays

# Padding label after the last word of an n-gram. It makes an n-gram sort before its extensions.
END = -1

# The sorted arcs at one depth of a trie, as (parent arc indices, labels, weights).
_Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_symbol_table(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words sorted bytewise, and the label of each of `words`: its index in that table."""
    encoded = words.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    return encoded.dictionary.take(order), order.argsort()[encoded.indices.to_numpy()]


class NgramCounts(NamedTuple):
    """Distinct n-grams in lexicographic order with their positive `counts`. Each row of `labels` indexes `symbols`."""

    symbols: pa.Array
    labels: np.ndarray
    counts: np.ndarray

    def take(self, rows: slice | np.ndarray) -> NgramCounts:
        """Return the n-grams selected by `rows`."""
        return NgramCounts(self.symbols, self.labels[rows], self.counts[rows])

    def words(self) -> pa.ListArray:
        """Decode each n-gram into a list of words."""
        is_word = self.labels != END
        return arrays.to_list_array(
            self.symbols.take(self.labels[is_word]),
            arrays.lengths_to_offsets(is_word.sum(axis=1)),
        )


class CountAutomaton(NamedTuple):
    """A deterministic transducer that stores each n-gram's count as the weight of the arc for its last word.

    `arcs` has one (label, weight, target) row per arc, sorted by source state and label; state i has `degrees[i]`
    outgoing arcs. All paths start at the last state and end at state 0.
    """

    symbols: pa.Array
    degrees: np.ndarray
    arcs: np.ndarray

    @classmethod
    def from_sorted(cls, ngrams: NgramCounts) -> CountAutomaton:
        """Build incrementally (Daciuk et al., 2000): an n-gram adds arcs only after it diverges from the previous one."""
        lengths = (ngrams.labels != END).sum(axis=1)
        has_diverged = np.zeros(len(lengths), bool)
        parent_arcs = np.zeros(len(lengths), np.int64)
        levels = []
        for depth, labels in enumerate(ngrams.labels.T, start=1):
            has_diverged |= arrays.differs_from_previous(labels)
            adds_arc = has_diverged & (labels != END)
            levels.append(
                (
                    parent_arcs[adds_arc],
                    labels[adds_arc],
                    (ngrams.counts * (lengths == depth))[adds_arc],
                )
            )
            parent_arcs = np.cumsum(adds_arc) - 1
        return cls._minimised(ngrams.symbols, levels)

    @classmethod
    def union(cls, automata: Sequence[CountAutomaton]) -> CountAutomaton:
        """Merge `automata` by subset construction, summing their counts for each n-gram."""
        symbols, label_map = build_symbol_table(
            pa.concat_arrays([automaton.symbols for automaton in automata])
        )
        symbol_offsets = arrays.lengths_to_offsets(
            [len(automaton.symbols) for automaton in automata]
        )
        state_offsets = arrays.lengths_to_offsets(
            [len(automaton.degrees) for automaton in automata]
        )
        shifted_arcs = [
            fst.arcs + (symbol, 0, state)
            for fst, symbol, state in zip(automata, symbol_offsets, state_offsets)
        ]
        arcs = np.concatenate(shifted_arcs)
        degrees = np.concatenate([automaton.degrees for automaton in automata])
        arc_offsets = arrays.lengths_to_offsets(degrees)

        states = state_offsets[1:] - 1
        parent_arcs = np.zeros(len(automata), np.int64)
        levels = []
        while degrees[states].any():
            labels, weights, targets = arcs[
                arrays.concat_ranges(arc_offsets[states], degrees[states])
            ].T
            arc_keys = (
                np.repeat(parent_arcs, degrees[states]) * len(symbols)
                + label_map[labels]
            )
            unique_keys, parent_arcs = np.unique(arc_keys, return_inverse=True)
            weight_sums = np.zeros(len(unique_keys), np.int64)
            states = targets
            np.add.at(weight_sums, parent_arcs, weights)
            levels.append((*np.divmod(unique_keys, len(symbols)), weight_sums))
        return cls._minimised(symbols, levels)

    @classmethod
    def _minimised(cls, symbols: pa.Array, levels: Sequence[_Level]) -> CountAutomaton:
        """Minimise a trie bottom-up: states at the same depth with identical arcs share one register entry."""
        arcs = [np.zeros((0, 3), np.int64)]
        degrees = [np.zeros(1, np.int64)]
        incoming_arcs = states = np.zeros(0, np.int64)
        for parent_arcs, labels, weights in reversed(levels):
            level_arcs = np.column_stack(
                [labels, weights, np.zeros(len(labels), np.int64)]
            )
            level_arcs[incoming_arcs, 2] = states
            starts = np.flatnonzero(arrays.differs_from_previous(parent_arcs))
            bytes_per_arc = 3 * level_arcs.itemsize
            byte_offsets = np.append(starts, len(level_arcs)) * bytes_per_arc
            register = arrays.to_binary_array(
                level_arcs.ravel().view(np.uint8), byte_offsets
            ).dictionary_encode()
            incoming_arcs = parent_arcs[starts]
            states = sum(map(len, degrees)) + register.indices.to_numpy()
            data, offsets = arrays.to_utf8_bytes(register.dictionary)
            arcs.append(data.view(np.int64).reshape(-1, 3))
            degrees.append(np.diff(offsets) // bytes_per_arc)
        arcs = np.concatenate(arcs)
        used_labels, arcs[:, 0] = np.unique(arcs[:, 0], return_inverse=True)
        return cls(symbols.take(used_labels), np.concatenate(degrees), arcs)

    def grams(self) -> NgramCounts:
        """Enumerate all n-grams with a positive count."""
        paths = np.zeros((1, 0), np.int32)
        counts = np.zeros(1, np.int64)
        states = np.array([len(self.degrees) - 1])
        arc_offsets = arrays.lengths_to_offsets(self.degrees)
        while self.degrees[states].any():
            # A path with a count is also carried forward, padded with END, in an extra slot before its first arc.
            n_branches = self.degrees[states] + (counts > 0)
            path_indices = np.repeat(np.arange(len(states)), n_branches)
            arc_indices = arrays.concat_ranges(
                arc_offsets[states] - (counts > 0), n_branches
            )
            follows_arc, (labels, weights, targets) = (
                arc_indices >= arc_offsets[states][path_indices],
                self.arcs[arc_indices].T,
            )
            paths = np.column_stack(
                [
                    paths[path_indices],
                    np.where(follows_arc, labels, END).astype(np.int32),
                ]
            )
            counts = np.where(follows_arc, weights, counts[path_indices])
            states = targets * follows_arc
        return NgramCounts(self.symbols, paths, counts).take(counts > 0)

    def compose(self, phrases: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
        """Return each phrase's count, or 0 if absent, by composing its linear acceptor with this transducer."""
        lengths = pc.list_value_length(phrases).to_numpy()
        labels = (
            pc.index_in(pc.list_flatten(phrases), self.symbols)
            .fill_null(len(self.symbols))
            .to_numpy()
        )
        offsets = arrays.lengths_to_offsets(lengths)
        n_labels = len(self.symbols) + 1
        arc_keys = (
            np.repeat(np.arange(len(self.degrees)), self.degrees) * n_labels
            + self.arcs[:, 0]
        )

        counts = np.zeros(len(lengths), np.int64)
        states = np.full(len(lengths), len(self.degrees) - 1)
        for depth in range(lengths.max(initial=0) if len(arc_keys) else 0):
            active_rows = np.flatnonzero(lengths > depth)
            lookup_keys = (
                states[active_rows] * n_labels + labels[offsets[active_rows] + depth]
            )
            arc_indices = np.minimum(
                np.searchsorted(arc_keys, lookup_keys), len(arc_keys) - 1
            )
            _, counts[active_rows], states[active_rows] = self.arcs[arc_indices].T * (
                arc_keys[arc_indices] == lookup_keys
            )
        return counts

    def to_bytes(self) -> bytes:
        """Serialise this automaton to a compressed Arrow IPC stream."""
        labels, weights, targets = self.arcs.T
        columns = (
            self.symbols,
            *(column.astype(np.int32) for column in (self.degrees, labels, targets)),
            weights,
        )
        batch = pa.record_batch(
            [arrays.to_list_array(column, [0, len(column)]) for column in columns],
            list("sdltw"),
        )
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        """Deserialise an automaton written by `to_bytes`."""
        batch = pa.ipc.open_stream(
            data, options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_next_batch()
        symbols, degrees, labels, targets, weights = (
            column.values for column in batch.columns
        )
        return cls(
            symbols, degrees.to_numpy(), np.column_stack([labels, weights, targets])
        )
