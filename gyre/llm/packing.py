"""Pack documents into sequences of fixed length.

The number of pieces of each length is all that packing needs, and this
histogram has no more entries than a sequence has tokens. Over it, a
configuration linear program says how often to use each way to fill a
sequence. Multiplicative weights price all lengths: a price falls whenever its
length is covered, so those covered less than others get dearer, and a knapsack
by dynamic programming finds the best fillings at these prices. The fractional
solution is rounded down; what it leaves over goes to the tightest gap that
holds it (best fit, longest first). Pieces then find their places by their rank
among the pieces of their length.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gyre.llm.common import documents, steps, stored
from gyre.llm.token_ids import STEP_BYTES, encoder, tokenizer_text

CAPACITY = 4096
#: Rounds of the linear program, and lengths that each of them covers a little more.
ROUNDS, WANTED = 400, 256
#: How much the logarithm of a price falls at most when a filling is used.
RATE = 0.1
#: Share of the best filling's price that another may lack and still be used.
SLACK = 0.002

Filling = tuple[tuple[int, int], ...]


def best_fillings(lengths: np.ndarray, prices: np.ndarray, wanted: np.ndarray, capacity: int) -> list[dict[int, int]]:
    """Fillings of nearly the highest total price, at most one for each wanted length, which it holds.

    Lengths ascend; ``wanted`` and the keys of a filling are places in them.
    """
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fit = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        worth = prices[:fit[room]] + best[room - lengths[:fit[room]]]
        at = worth.argmax()
        best[room] = best[room - 1]
        if worth[at] > best[room]:
            best[room], last[room] = worth[at], at
    used = np.maximum.accumulate(np.where(last >= 0, np.arange(capacity + 1), 0))
    worth = prices[wanted] + best[capacity - lengths[wanted]]
    found = []
    for at in wanted[worth >= (1 - SLACK) * worth.max()].tolist():
        filling: dict[int, int] = defaultdict(int)
        filling[at] = 1
        room = used[capacity - lengths[at]]
        while room:
            filling[int(last[room])] += 1
            room = used[room - lengths[last[room]]]
        found.append(filling)
    return found


def linear_program(counts: np.ndarray, capacity: int, rounds: int = ROUNDS) -> dict[Filling, float]:
    """How often to use each filling so that all pieces are covered, nearly; ``counts`` is by length.

    Prices start at the length itself, the value at which only full sequences
    are worth their place. The first half of the rounds only finds the prices;
    the fillings of the second half, each used a little, are the solution.
    """
    used: dict[Filling, float] = defaultdict(float)
    lengths = np.flatnonzero(counts)
    if not len(lengths):
        return used
    n = counts[lengths].astype(float)
    level = np.zeros(len(lengths))
    for k in range(rounds):
        late = k >= rounds // 2
        prices = lengths * np.exp(level - np.average(level, weights=lengths * n))
        wanted = np.argsort(-level, kind="stable")[:WANTED]
        for filling in best_fillings(lengths, prices, wanted, capacity):
            at, each = np.array(list(filling)), np.array(list(filling.values()))
            times = (n[at] / each).min()
            level[at] -= (RATE / 2 if late else RATE) * times * each / n[at]
            if late:
                used[tuple(sorted(zip(lengths[at].tolist(), each.tolist())))] += times
    covered = sum(times * size * each for filling, times in used.items() for size, each in filling)
    return {filling: times * (lengths * n).sum() / covered for filling, times in used.items()}


def best_fit(counts: np.ndarray, bins: dict[Filling, int], capacity: int) -> dict[Filling, int]:
    """Add the pieces in ``counts`` to the bins or to new ones, longest first, each to the tightest gap."""
    gaps: list[dict[Filling, int]] = [defaultdict(int) for _ in range(capacity + 1)]
    for filling, n in bins.items():
        gaps[capacity - sum(a * b for a, b in filling)][filling] += n
    free = np.array([bool(x) for x in gaps])
    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            fits = np.flatnonzero(free[size:])
            gap = size + int(fits[0]) if len(fits) else capacity
            filling, n = gaps[gap].popitem() if len(fits) else ((), left)
            each = min(gap // size, left)
            full = min(n, left // each)
            if n > full and len(fits):
                gaps[gap][filling] = n - full
            free[gap] = bool(gaps[gap])
            gaps[gap - each * size][(*filling, (size, each))] += full
            free[gap - each * size] = True
            left -= full * each
    packed: dict[Filling, int] = defaultdict(int)
    for group in gaps:
        for filling, n in group.items():
            packed[filling] += n
    return packed


def plan(counts: np.ndarray, capacity: int = CAPACITY) -> list[tuple[Filling, int]]:
    """Fillings and how many sequences use each; together they hold exactly the counted pieces.

    Where most lengths are rare, rounding can cost more than the linear program
    gains; best fit alone is then taken if it needs fewer sequences.
    """
    left, bins = counts.astype(np.int64), {}
    if left[capacity]:
        bins[((capacity, 1),)] = int(left[capacity])
        left[capacity] = 0
    alone = best_fit(left, bins, capacity)
    part = 0.0
    for filling, times in sorted(linear_program(left, capacity).items(), key=lambda x: -x[1]):
        # What rounding down cuts off counts for the next filling.
        whole, part = divmod(part + times, 1)
        whole = min(int(whole), *(int(left[size]) // n for size, n in filling))
        if whole:
            bins[filling] = whole
            for size, n in filling:
                left[size] -= n * whole
    return list(min(best_fit(left, bins, capacity), alone, key=lambda x: sum(x.values())).items())


def _places(fillings: list[tuple[Filling, int]]) -> np.ndarray:
    """Runs of ranks (length, first rank, pieces per sequence, first sequence, offset), sorted by the first two."""
    rows, ranks, sequence = [], defaultdict(int), 0
    for filling, times in fillings:
        offset = 0
        for size, n in filling:
            rows.append((size, ranks[size], n, sequence, offset))
            ranks[size] += n * times
            offset += n * size
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces, which have a ``length`` of 1 to ``capacity``.

    Pieces of a sequence lie one after another from offset 0. Columns named
    ``part``, ``rank``, ``sequence_id`` or ``offset`` must not be there yet.
    An empty table gives an empty result.
    """
    pieces = stored(pieces.withColumn("part", F.spark_partition_id()), "pieces")
    by_part = pieces.groupBy("part", "length").count()
    counts = np.zeros(capacity + 1, np.int64)
    for size, n in by_part.groupBy("length").agg(F.sum("count")).toLocalIterator():
        counts[size] = n
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan(counts, capacity)))
    before = by_part.select("part", "length", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("part", "length").orderBy(F.lit(0))) - 1
    ranked = pieces.withColumn("rank", rank).join(before, ["part", "length"])
    ranked = ranked.select(*(c for c in pieces.columns if c != "part"), (F.col("rank") + F.col("before")).alias("rank"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, first, each, sequence, offset = places.value.T
        keys = (size << 48) + first
        for batch in batches:
            length, at = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "rank"))
            run = np.searchsorted(keys, (length << 48) + at, "right") - 1
            at = at - first[run]
            new = [pa.array(sequence[run] + at // each[run]), pa.array(offset[run] + at % each[run] * length)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *new], [*batch.schema.names[:-1], "sequence_id", "offset"])

    schema = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of each text with ``end_id`` at the end, cut every ``capacity`` ids.

    Returns id, ``piece``, ``start``, ``length``, ``ids_crc32`` (of little-endian
    unsigned 32-bit ids). A null text counts as empty and gives the end id alone.
    Repeated rows and rows without an id are documents of their own.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches, "text", STEP_BYTES):
            rows = []
            for key, ids in zip(batch.column("id").to_pylist(), encoder(tokenizer)(batch.column("text"))):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], [id_col, "piece", "start", "length", "ids_crc32"])

    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return own.mapInArrow(cut, f"`{id_col}` long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Whole documents, each with an end id of 1, in sequences of at most 4096 ids."""
    return pack(token_pieces(docs, tokenizer_text("word_bpe_49k.json", tokenizer_dir), end_id=1))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, packed."""
    return pack_documents(documents(spark, root))
