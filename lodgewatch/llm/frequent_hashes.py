"""Finding which values of a huge stream may be frequent, in bounded memory.

Values are 64-bit hashes, dealt into parts. Each part's counts are merged in a
Misra-Gries summary whose capacity exceeds the part's occurrences divided by the
least count wanted, so no frequent value is lost. What survives is kept as a bit
filter that every task can hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Occurrences that one summary covers.
PART_VALUES = 8_000_000
# Counters that are gathered before they are merged into the summary.
MERGE_AT = 2_000_000
# Most bytes of the filter, in all and for one part. Where it is too small for what
# survives, more values pass than need to, never fewer.
FILTER_BYTES = 32_000_000
PART_FILTER_BYTES = 1 << 22

_COUNTS = pa.schema(
    [("part", pa.int32()), ("total", pa.int64()), *[(c, pa.binary()) for c in ("names", "small", "large")]]
)
_BITS = pa.schema([("part", pa.int32()), ("bits", pa.binary())])


def _placed(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part that a value is dealt to and its 32-bit name there."""
    return (hashes & np.uint64(0xFFFFFFFF)) % np.uint64(parts), hashes >> np.uint64(32)


class FrequentHashes:
    """Tells which hashes may be frequent; all that are do pass."""

    def __init__(self, bits: Broadcast, parts: int, part_bits: int) -> None:
        self._bits, self._parts, self._part_bits = bits, parts, np.uint64(part_bits)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        part, name = _placed(hashes, self._parts)
        bit = part * self._part_bits + name % self._part_bits
        return (self._bits.value[bit >> np.uint64(3)] << (bit & np.uint64(7)).astype(np.uint8)) & 128 > 0


def _merged(names: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(names, kind="stable")
    names = names[order]
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])[: len(names)])
    return names[first], np.add.reduceat(counts[order], first) if len(first) else counts


def survivors(counts: Iterator[tuple[np.ndarray, np.ndarray]], total: int, least_count: int) -> np.ndarray:
    """Names that may occur ``least_count`` times or more among ``total`` occurrences.

    A Misra-Gries summary. When more counters are in use than it has room for, all are
    lowered by the largest that has no room. With room for total / least_count counters,
    all merges together take less than least_count from any, so a frequent name keeps its
    own. There is twice that room, so that few rare names pass.
    """
    room = 2 * total // least_count
    names, held, lowered = np.empty(0, np.uint32), np.empty(0, np.int64), 0
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def merge() -> None:
        nonlocal names, held, lowered
        names, held = _merged(*map(np.concatenate, zip((names, held), *waiting)))
        waiting.clear()
        if len(held) > room:
            by = np.partition(held, len(held) - room - 1)[len(held) - room - 1]
            names, held, lowered = names[held > by], held[held > by] - by, lowered + by

    for more in counts:
        waiting.append(more)
        if sum(len(n) for n, _ in waiting) > MERGE_AT:
            merge()
    if waiting:
        merge()
    return names[held + lowered >= least_count]


def _partial_counts(hashes: np.ndarray, parts: int) -> pa.RecordBatch | None:
    """Two rows per part: its number of occurrences, then its names with their counts.

    Counts take one byte each; those of 255 and more stand in ``large`` at full length.
    """
    part, name = _placed(hashes, parts)
    keys, counts = np.unique((part << np.uint64(32)) | name, return_counts=True)
    part, names, small = keys >> np.uint64(32), keys.astype(np.uint32), np.minimum(counts, 255).astype(np.uint8)
    edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])[: len(part)]).tolist()
    rows = []
    for a, b in zip(edges, [*edges[1:], len(keys)]):
        large = counts[a:b][small[a:b] == 255].astype(np.int64)
        rows.append((int(part[a]), int(counts[a:b].sum()), None, None, None))
        rows.append((int(part[a]), 0, names[a:b].tobytes(), small[a:b].tobytes(), large.tobytes()))
    if rows:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _COUNTS.types)], schema=_COUNTS)
    return None


def _read_counts(names: bytes, small: bytes, large: bytes) -> tuple[np.ndarray, np.ndarray]:
    counts = np.frombuffer(small, np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(large, np.int64)
    return np.frombuffer(names, np.uint32), counts


def frequent_hashes(
    table: DataFrame,
    hashed: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]],
    expected: int,
    least_count: int,
) -> FrequentHashes:
    """Which of the hashes that ``hashed`` makes of ``table`` occur ``least_count`` times or more.

    ``expected`` is about how many there are, repeats included.
    """
    parts = 1 + expected // PART_VALUES
    part_bytes = max(1, min(PART_FILTER_BYTES, FILTER_BYTES // parts))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in hashed(batches):
            rows = _partial_counts(hashes, parts)
            if rows:
                yield rows

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(c[i].as_py() for c in batch.columns) for batch in batches for i in range(batch.num_rows))
        for part, members in groupby(rows, itemgetter(0)):
            total, first = 0, None
            for first in members:
                if first[2] is not None:
                    break
                total += first[1]
            names = survivors((_read_counts(*row[2:]) for row in chain([first], members)), total, least_count)
            bits = np.zeros(8 * part_bytes, bool)
            bits[names % np.uint32(len(bits))] = True
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(bits).tobytes()])], schema=_BITS)

    counts = table.mapInArrow(count, "part int, total long, names binary, small binary, large binary")
    # A part's numbers of occurrences come first: they decide how much room its summary has.
    ordered = counts.repartition("part").sortWithinPartitions("part", F.col("names").isNotNull())
    found = np.zeros((parts, part_bytes), np.uint8)
    for row in ordered.mapInArrow(merge, "part int, bits binary").collect():
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return FrequentHashes(table.sparkSession.sparkContext.broadcast(found.reshape(-1)), parts, 8 * part_bytes)
