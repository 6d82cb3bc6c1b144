"""Bloom filters of bounded size over 64-bit hashes, built by Spark and probed on the executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits per row, and the largest filter (64 MB). Beyond that size more rows pass it by chance; none is missed.
BITS_PER_ROW, MOST_BITS = 16, 1 << 29
#: Slots that are counted together, and the rows whose slots a task packs at once.
WORD, GATHERED = 1 << 15, 1 << 20


def slots_by_word(slots: np.ndarray, most: int) -> pa.RecordBatch:
    """The given slots packed by word, each as often as it stands there but at most ``most`` times."""
    slots = np.sort(slots)
    if len(slots) > most:
        slots = np.concatenate([slots[:most], slots[most:][slots[most:] != slots[:-most]]])
    words, starts = np.unique(slots // WORD, return_index=True)
    places = np.split((slots % WORD).astype(np.uint16), starts[1:])
    return pa.RecordBatch.from_pydict({"word": words, "bits": [p.tobytes() for p in places]})


class BitFilter:
    """Which hashes stand at least ``least`` times in a column.

    Each hash sets two slots. A slot counts how many rows set it, and the filter
    keeps a bit for every slot set ``least`` times. So it holds every hash that
    stands so often, and a few others by chance. No row is shuffled to build it:
    each task packs the slots that its rows set, two bytes each.
    """

    def __init__(self, rows: DataFrame, column: str, least: int = 1):
        count = max(1, rows.count())
        self.bits = min(MOST_BITS, max(WORD, 1 << (count * BITS_PER_ROW - 1).bit_length()))
        slots = rows.where(F.col(column).isNotNull()).select(*self._slots(column))

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            waiting, size = [], 0
            for batch in batches:
                waiting += [column.to_numpy() for column in batch.columns]
                size += batch.num_rows
                if size >= GATHERED:
                    yield slots_by_word(np.concatenate(waiting), least)
                    waiting, size = [], 0
            if size:
                yield slots_by_word(np.concatenate(waiting), least)

        def merge(key: tuple[pa.Scalar, ...], found: pa.Table) -> pa.Table:
            times = np.zeros(WORD, np.int64)
            for bits in found["bits"]:
                times += np.bincount(np.frombuffer(bits.as_buffer(), np.uint16), minlength=WORD)
            return pa.table({"word": [key[0].as_py()], "bits": [np.packbits(times >= least, bitorder="little").tobytes()]})

        words = slots.mapInArrow(gather, "word bigint, bits binary").groupBy("word").applyInArrow(merge, "word bigint, bits binary").collect()
        held = np.zeros((self.bits // WORD, WORD // 8), np.uint8)
        for row in words:
            held[row["word"]] = np.frombuffer(row["bits"], np.uint8)
        self.held = rows.sparkSession.sparkContext.broadcast(held.ravel())

    def _slots(self, column: str) -> list[Column]:
        slot = lambda seed: F.pmod(F.xxhash64(F.lit(seed), F.col(column)), F.lit(self.bits))
        return [slot(seed).alias(f"slot{seed}") for seed in (1, 2)]

    def may_hold(self, column: str) -> Column:
        """Whether the filter may hold a row's hash; null is never held."""
        held = self.held

        @F.pandas_udf("boolean")
        def probe(one, two):
            import pandas as pd

            bits = held.value
            hit = np.ones(len(one), np.uint8)
            for slots in (one.to_numpy(), two.to_numpy()):
                hit &= bits[slots >> 3] >> (slots & 7).astype(np.uint8)
            return pd.Series((hit & 1).astype(bool))

        return F.col(column).isNotNull() & probe(*self._slots(column))


def without(df: DataFrame, key: str, dropped: DataFrame) -> DataFrame:
    """``df`` less the rows whose ``key`` stands in ``dropped``.

    Only rows that the filter may hold are shuffled for the exact answer; the others pass straight through.
    """
    hashed = dropped.select(F.xxhash64(key).alias("hash"))
    marked = df.withColumn("_hash", F.xxhash64(key))
    marked = marked.withColumn("_held", BitFilter(hashed, "hash").may_hold("_hash")).drop("_hash")
    held = marked.where("_held").join(dropped.select(key).distinct(), key, "left_anti")
    return marked.where("not _held").unionByName(held).drop("_held")
