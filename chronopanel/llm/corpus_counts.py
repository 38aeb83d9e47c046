"""Look up the corpus-wide counts of each document's n-grams.

The counts are as large as the corpus, so they cannot be broadcast, and a join with one row per n-gram would shuffle
many times the size of the text. Instead, documents are grouped into blocks. Each block counts its distinct n-grams and
sends the counts to shards partitioned by key range. Each shard sums the counts and returns the totals to the blocks. An
n-gram therefore costs a few bytes per block that contains it, regardless of its frequency, and no group holds more than
a block's worth of entries.

No block or shard writes more than `FAN_OUT` rows. With more shards than that, entries are routed through several
shuffles, one per digit of their destination, so rows stay large and the row count scales linearly with the corpus.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from chronopanel.llm.arrays import differs_from_previous, lengths_to_offsets
from chronopanel.session import parallelism

FAN_OUT = 256

_BLOCKS_PER_TASK = 8
_MESSAGE_SCHEMA = (
    "receiver bigint, sender bigint, widths binary, n_entries bigint, entries binary"
)


def choose_block_count(spark: SparkSession, corpus_size: int, block_size: int) -> int:
    """Return the number of blocks for a corpus of `corpus_size`, given in the same unit as `block_size`.

    A key that occurs in every block sends its shard one entry per block. To limit this skew in very large corpora,
    blocks grow beyond `block_size` with the square root of the corpus size: 100 TB of text gets 80 MB blocks.
    """
    return max(
        parallelism(spark),
        min(corpus_size // block_size, math.isqrt(corpus_size // 64)),
    )


def strides(n_partitions: int, fan_out: int) -> list[int]:
    """Return the group size at each level of a tree over `n_partitions`, down to 1, branching by at most `fan_out`."""
    n_steps = next(
        steps for steps in itertools.count(1) if fan_out**steps >= n_partitions
    )
    base = next(base for base in itertools.count(1) if base**n_steps >= n_partitions)
    return [base**power for power in range(n_steps, -1, -1)]


def _encode_messages(
    entries: Sequence[np.ndarray], sender: int, receivers: np.ndarray
) -> pa.Table:
    """Encode the columns of `entries`, a non-negative integer matrix, as one message per run of equal `receivers`.

    Each row is split into byte planes, using only as many planes as its values need. The first row is XOR
    delta-encoded so that it compresses well in the shuffle.
    """
    starts = np.flatnonzero(differs_from_previous(receivers))
    bounds = np.append(starts, len(receivers))
    deltas = entries[0] ^ np.roll(entries[0], 1)
    deltas[starts] = entries[0][starts]
    rows = [np.ascontiguousarray(row, "<i8") for row in (deltas, *entries[1:])]
    widths = bytes((int(row.max(initial=1)).bit_length() + 7) // 8 for row in rows)
    planes = np.stack(
        [
            row.view(np.uint8)[byte::8]
            for row, width in zip(rows, widths)
            for byte in range(width)
        ]
    )
    payloads = [
        planes[:, start:end].tobytes() for start, end in itertools.pairwise(bounds)
    ]
    return pa.table(
        {
            "receiver": receivers[starts],
            "sender": np.full(len(payloads), sender),
            "widths": pa.repeat(widths, len(payloads)),
            "n_entries": np.diff(bounds),
            "entries": pa.array(payloads, pa.binary()),
        }
    )


def _decode_messages(messages: pa.Table) -> np.ndarray:
    """Decode `messages` into one matrix with a column per entry, ordered by sender. Empty input gives shape (2, 0)."""
    if not messages.num_rows:
        return np.zeros((2, 0), np.int64)
    messages = messages.sort_by("sender")
    offsets = lengths_to_offsets(messages["n_entries"].to_numpy())
    has_plane = np.array(list(map(list, messages["widths"].to_pylist())))[
        :, :, None
    ] > np.arange(8)
    is_used = has_plane.any(axis=0)
    planes = np.zeros((is_used.sum(), offsets[-1]), np.uint8)
    for mask, (start, end), payload in zip(
        has_plane[:, is_used], itertools.pairwise(offsets), messages["entries"]
    ):
        planes[mask, start:end] = np.frombuffer(payload.as_buffer(), np.uint8).reshape(
            -1, end - start
        )
    entries = np.zeros((len(is_used), offsets[-1]), "<i8")
    for (row, byte), plane in zip(np.argwhere(is_used), planes):
        entries[row].view(np.uint8)[byte::8] = plane
    entries[0, offsets[1:-1]] ^= np.bitwise_xor.reduceat(entries[0], offsets[:-1])[:-1]
    np.bitwise_xor.accumulate(entries[0], out=entries[0])
    return entries


@dataclass(frozen=True)
class _Router:
    """Routes entries to their destination, which is their value in the first row divided by `width`.

    After each step, an entry's receiver id combines the leading digits of its destination with those of its source.
    Entries arrive ordered by source, and entries from the same source keep the order in which they were sent.
    """

    strides: Sequence[int]
    width: int

    def send(
        self, entries: Sequence[np.ndarray], sender: int, step: int = 0
    ) -> pa.Table:
        """Build the messages for the next hop. `entries` must be sorted by destination."""
        outer, inner = self.strides[step : step + 2]
        return _encode_messages(
            entries,
            sender,
            entries[0] // (self.width * inner) * inner
            + sender % outer // (outer // inner),
        )

    def relay(self, step: int, messages: pa.Table) -> pa.Table:
        """Forward the entries in one receiver's `messages` to their next hop."""
        entries, (outer, inner) = (
            _decode_messages(messages),
            self.strides[step : step + 2],
        )
        digits = (entries[0] // (self.width * inner) % (outer // inner)).astype(
            np.uint16
        )
        return self.send(
            entries.take(digits.argsort(stable=True), axis=1),
            messages["receiver"][0].as_py(),
            step,
        )


def _build_requests(
    route: _Router,
    count: Callable[..., np.ndarray],
    rows: pa.Table,
    *totals: np.ndarray,
) -> pa.Table:
    """Apply `count` to one block and build its requests to the shards, with the block id inserted after the keys."""
    block_id, (keys, *counts) = rows["block"][0].as_py(), count(rows, *totals)
    return route.send([keys, np.full(len(keys), block_id), *counts], block_id)


def _build_responses(route: _Router, requests: pa.Table) -> pa.Table:
    """Sum the counts per key in one shard's `requests` and build the responses to the requesting blocks."""
    keys, block_ids, *counts = _decode_messages(requests)
    key_indices, unique_keys = pd.factorize(keys)
    totals = np.zeros((len(counts), len(unique_keys)), np.int64)
    for total, count in zip(totals, counts):
        np.add.at(total, key_indices, count)
    return route.send(
        [block_ids, *totals.take(key_indices, axis=1)], requests["receiver"][0].as_py()
    )


def _group_by_receiver(messages: DataFrame, n_tasks: int) -> GroupedData:
    return messages.repartition(n_tasks, "receiver").groupBy("receiver")


def _process_messages(
    messages: DataFrame, n_tasks: int, handler: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    return _group_by_receiver(messages, n_tasks).applyInArrow(
        lambda group: handler(group), _MESSAGE_SCHEMA
    )


def _map_blocks(
    blocks: DataFrame,
    responses: Sequence[DataFrame],
    n_tasks: int,
    map_fn: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `map_fn` to each block and the totals it received from each previous exchange."""
    n_exchanges = len(responses)
    if not n_exchanges:
        return blocks.groupBy("block").applyInArrow(lambda rows: map_fn(rows), schema)

    def map_with_totals(rows: pa.Table, messages: pa.Table) -> pa.Table:
        return map_fn(
            rows,
            *(
                _decode_messages(messages.filter(pc.field("exchange") == i))[1:]
                for i in range(n_exchanges)
            ),
        )

    tagged_responses = (
        messages.withColumn("exchange", F.lit(index))
        for index, messages in enumerate(responses)
    )
    grouped_responses = _group_by_receiver(
        reduce(DataFrame.union, tagged_responses), n_tasks
    )
    return (
        blocks.groupBy("block")
        .cogroup(grouped_responses)
        .applyInArrow(map_with_totals, schema)
    )


def map_with_corpus_counts(
    docs: DataFrame,
    n_blocks: int,
    key_bits: int,
    count_fns: Sequence[Callable[..., np.ndarray]],
    map_fn: Callable[..., pa.Table],
    schema: str,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Apply `map_fn` to each block of `docs` and the corpus-wide totals of its keys, returning rows of `schema`.

    Each function in `count_fns` defines one exchange and must not depend on document order. It returns a matrix whose
    first row holds the block's distinct keys, ascending and uniformly distributed over [0, 2**key_bits), and whose
    other rows hold counts. The exchange's totals are those count rows summed over all blocks, or a matrix of shape
    (1, 0) for a block without keys. Every function receives the block, followed by the totals of each earlier exchange.
    """
    steps = strides(n_blocks, fan_out)
    n_tasks = max(parallelism(docs.sparkSession), n_blocks // _BLOCKS_PER_TASK)
    to_shards = _Router(steps, -(-(1 << key_bits) // n_blocks))
    to_blocks = _Router(steps, 1)
    request_relays, response_relays = (
        [partial(route.relay, step) for step in range(1, len(steps) - 1)]
        for route in (to_shards, to_blocks)
    )
    # Every pass over the blocks reuses this shuffle.
    blocks = docs.withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks))
    ).repartition(n_tasks, "block")
    responses = []
    for count_fn in count_fns:
        messages = _map_blocks(
            blocks,
            responses,
            n_tasks,
            partial(_build_requests, to_shards, count_fn),
            _MESSAGE_SCHEMA,
        )
        for handler in (
            *request_relays,
            partial(_build_responses, to_blocks),
            *response_relays,
        ):
            messages = _process_messages(messages, n_tasks, handler)
        responses.append(messages)
    return _map_blocks(blocks, responses, n_tasks, map_fn, schema)
