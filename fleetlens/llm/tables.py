"""Small shared steps of the corpus operators: written tables and bounded slices of text."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import run_dir

SLICE_BYTES = 4 << 20
#: The parameter of glibc's mallopt that sets from which size on memory is taken from, and given back to, the system directly.
MMAP_THRESHOLD = -3


def written(df: DataFrame, name: str, *folders: str) -> DataFrame:
    """``df`` written to the shared folder, by ``folders`` columns if given, and read back.

    What reads it later neither repeats the work above it nor depends on the
    executors that did it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@functools.cache
def free_arrays_at_once() -> None:
    """Let this process give the memory of large arrays back when they go.

    Python workers outlive their tasks, and else keep the most they ever used.
    """
    set_option = getattr(ctypes.CDLL(None), "mallopt", None)
    if set_option:
        set_option(MMAP_THRESHOLD, 1 << 20)


def text_slices(
    batches: Iterator[pa.RecordBatch], text: int = 1, limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut batches into runs of rows with at most ``limit`` bytes of text each.

    Yields the rows and their texts, null as empty. A longer text comes alone, whole.
    """
    free_arrays_at_once()
    for batch in batches:
        texts = pc.fill_null(batch.column(text).cast(pa.large_string()), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, stop - at), texts.slice(at, stop - at)
            at = stop
        pa.default_memory_pool().release_unused()


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Where each list of an array starts in its flattened values, and the end."""
    offsets = lists.offsets.to_numpy()
    return (offsets - offsets[0]).astype(np.int64)


def running(counts: np.ndarray) -> np.ndarray:
    """0, then the running sums of ``counts``."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def joined_text(texts: pa.Array, between: str) -> str:
    """All texts of an array as one."""
    everything = pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), texts)
    return pc.binary_join(everything, pa.scalar(between, texts.type))[0].as_py()


def replacing(df: DataFrame, found: dict[str, Column]) -> list[Column]:
    """The columns of ``df`` followed by those of ``found``, which take the place of any with the same name."""
    names = {name.lower() for name in found}
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in names] + [c.alias(name) for name, c in found.items()]
