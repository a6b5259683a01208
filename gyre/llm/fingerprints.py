"""Which hashes occur more than once, or any other number of times, in a table, as a bitmap of bounded size.

Partitions send their sorted hashes, Golomb-coded, to the owners of the hash
ranges; each owner answers with a bitmap of its range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gyre.llm import golomb
from gyre.llm.common import steps
from gyre.llm.words import mixed

#: Hashes an owner is meant to hold, and hashes that a task sends at once.
OWNED, SENT = 1 << 20, 1 << 20
#: Most bits of the bitmap; where copies are asked for and there are more hashes than
#: this, it gets a bit for each, up to the second bound. With still more, more of those
#: that occur once are taken for repeated; users of the bitmap look at these again.
MAX_SLOTS_LOG2, LARGE_SLOTS_LOG2 = 28, 30
LOOKED_UP = 5


@dataclass
class Repeated:
    """Tells whether 64-bit hashes may occur as often as asked; never wrong about one that does.

    A hash is looked up by LOOKED_UP bits, all in its owner's range.
    """

    owners_log2: int
    slots_log2: int
    width: int
    bits: np.ndarray

    def of(self, values: np.ndarray) -> np.ndarray:
        prints, found = values >> np.uint64(64 - self.width), np.zeros(len(values), bool)
        left = np.arange(len(values))
        for k in range(LOOKED_UP):
            slot = self.slots(prints[left], k)
            left = left[(self.bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1).astype(bool)]
        found[left] = True
        return found

    def slots(self, prints: np.ndarray, k: int) -> np.ndarray:
        """The k-th slot of fingerprints, which are the first ``width`` bits of hashes."""
        inner = self.slots_log2 - self.owners_log2
        owner = prints >> np.uint64(self.width - self.owners_log2)
        return (owner << np.uint64(inner) | mixed(prints + np.uint64(k << 56)) & np.uint64((1 << inner) - 1)).astype(np.int64)


def _send(hashes: Callable[[pa.RecordBatch], np.ndarray], owners_log2: int, width: int, times: int, texts: str | None):
    def messages(found: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = np.sort(found >> np.uint64(64 - width))
        found = found[np.r_[np.ones(times, bool), found[times:] != found[:-times]][:len(found)]]  # ``times`` copies tell as much as a thousand more
        borders = np.searchsorted(found, np.arange((1 << owners_log2) + 1, dtype=np.uint64) << np.uint64(width - owners_log2))
        parts = [(k, found[a:b]) for k, (a, b) in enumerate(zip(borders[:-1], borders[1:])) if b > a]
        codes = [golomb.encode(x - (np.uint64(k) << np.uint64(width - owners_log2))) for k, x in parts]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in parts], pa.int64()), pa.array(codes, pa.binary())], ["owner", "code"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in steps(batches, texts) if texts else batches:
            held.append(hashes(batch))
            n += len(held[-1])
            if n >= SENT:
                yield from messages(np.concatenate(held))
                held, n = [], 0
        if n:
            yield from messages(np.concatenate(held))
    return send


def _answer(empty: Repeated, times: int):
    def answer(key: tuple, messages: pd.DataFrame) -> pd.DataFrame:
        found = np.sort(np.concatenate([golomb.decode(x) for x in messages["code"]]))
        again = found[times - 1:][found[times - 1:] == found[:len(found) - times + 1]] + (np.uint64(key[0]) << np.uint64(empty.width - empty.owners_log2))
        bits = np.zeros(1 << (empty.slots_log2 - empty.owners_log2), np.uint8)
        for k in range(LOOKED_UP):
            bits[empty.slots(again, k) & (len(bits) - 1)] = 1
        return pd.DataFrame({"owner": [key[0]], "bits": [np.packbits(bits).tobytes()]})
    return answer


def repeated(rows: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], total: int, times: int = 2, texts: str | None = None) -> Repeated:
    """The hashes that ``hashes`` finds at least ``times`` times in the table's batches; ``total`` is about how many there are.

    Where ``texts`` names a column of texts, ``hashes`` gets few megabytes of them at once.
    """
    most = max(MAX_SLOTS_LOG2, min(LARGE_SLOTS_LOG2, total.bit_length())) if times == 2 else MAX_SLOTS_LOG2
    slots_log2 = min(most, max(16, total.bit_length() + 6))
    owners_log2 = min(slots_log2 - 6, max(3, (total // OWNED).bit_length()))
    found = Repeated(owners_log2, slots_log2, slots_log2 + 12, np.zeros(0, np.uint8))
    answers = (rows.mapInArrow(_send(hashes, owners_log2, found.width, times, texts), "owner long, code binary")
               .groupBy("owner").applyInPandas(_answer(found, times), "owner long, bits binary"))
    bits = np.zeros(1 << (slots_log2 - 3), np.uint8)
    part = len(bits) >> owners_log2
    for row in answers.toLocalIterator():
        bits[row.owner * part:(row.owner + 1) * part] = np.frombuffer(row.bits, np.uint8)
    return replace(found, bits=bits)
