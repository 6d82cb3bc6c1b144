"""CSV records of large files, read by many tasks although quoted fields may hold line breaks.

Whether a line break ends a record depends on all quotes before it. Tasks
first count the quotes and line ends of their byte range, for both cases: that the range
begins outside a quoted field, or inside one. The ranges' few totals then tell which case
holds and how many records stand before, so that each task can cut its own
range into numbered records. Only a record that lies across ranges is put together after that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _line_ends(lines: pa.Array, skip_blank: bool) -> tuple[np.ndarray, np.ndarray]:
    """For each line the parity of all quotes up to its end, and whether it counts as a record of its own accord."""
    quotes = np.cumsum(pc.count_substring(lines, '"').to_numpy(zero_copy_only=False)) % 2
    blank = pc.is_in(lines, value_set=pa.array(["", "\r"])).to_numpy(zero_copy_only=False) if skip_blank else np.zeros(len(lines), bool)
    return quotes, ~blank


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Runs of lines of the same file and byte range; a range may come in several runs."""
    for batch in batches:
        keys = np.array([batch.column(1).dictionary_encode().indices.to_numpy(), batch.column(2).to_numpy()])
        cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
        for begin, end in zip(cuts, cuts[1:]):
            if begin < end:
                yield (batch.column(1)[begin].as_py(), batch.column(2)[begin].as_py()), batch.slice(begin, end - begin)


def csv_records(spark: SparkSession, path: str, skip_blank: bool = True) -> DataFrame:
    """``position, record``: the records of a CSV file or a folder of them, numbered from 1 in the order of paths and lines.

    Each file begins with a header, which is left out. Records are whole, with
    the line breaks of quoted fields. Blank lines are records only without ``skip_blank``.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}
        for key, rows in _ranges(batches):
            total = totals.setdefault(key, np.zeros(3, np.int64))
            quotes, counts = _line_ends(rows.column(0), skip_blank)
            quotes = (quotes + total[0]) % 2
            total += [0, (counts & (quotes == 0)).sum(), (counts & (quotes == 1)).sum()]
            total[0] = quotes[-1]
        for (file, begin), (odd, outside, inside) in totals.items():
            yield pa.RecordBatch.from_pylist([{"file": file, "range": begin, "odd": int(odd), "outside": int(outside), "inside": int(inside)}])

    # One row for each byte range.
    found = lines.mapInArrow(count, "file string, range bigint, odd bigint, outside bigint, inside bigint").collect()
    states, file, within, index, start = [], None, 0, 0, 0
    for r in sorted(found):
        if r["file"] != file:
            start += max(0, index - 1)
            file, within, index = r["file"], 0, 0
        states.append((file, r["range"], within, index, start))
        index += r["inside"] if within else r["outside"]
        within = (within + r["odd"]) % 2
    state = spark.createDataFrame(states, "file string, range bigint, within int, first bigint, start bigint")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rest, index, quoted, broken = None, [], 0, 0, False

        def row(lines: list[str], index: int, start: int, broken: bool) -> dict:
            return {"position": start + index, "index": index, "range": key[1], "broken": broken, "record": "\n".join(lines)}

        for here, rows in _ranges(batches):
            if here != key:
                if rest:
                    yield pa.RecordBatch.from_pylist([row(rest, index, start, True)], schema)
                key, rest, index, quoted = here, [], rows.column(4)[0].as_py(), rows.column(3)[0].as_py()
                start, broken = rows.column(5)[0].as_py(), bool(quoted)
            quotes, counts = _line_ends(rows.column(0), skip_blank)
            done = []
            for line, odd, counted in zip(rows.column(0).to_pylist(), (quotes + quoted) % 2, counts):
                if odd:
                    rest.append(line)
                elif rest or counted:
                    done.append(row([*rest, line], index, start, broken))
                    rest, index, broken = [], index + 1, False
            quoted = int(quotes[-1] + quoted) % 2
            yield pa.RecordBatch.from_pylist(done, schema)
        if rest:
            yield pa.RecordBatch.from_pylist([row(rest, index, start, True)], schema)

    schema = pa.schema([("position", pa.int64()), ("index", pa.int64()), ("range", pa.int64()), ("broken", pa.bool_()), ("record", pa.string())])
    pieces = lines.join(F.broadcast(state), ["file", "range"]).select("value", "file", "range", "within", "first", "start").mapInArrow(
        cut, "position bigint, index bigint, range bigint, broken boolean, record string"
    ).where("index > 0")
    whole = pieces.where("not broken").select("position", "record")
    if any(within for _, _, within, _, _ in states):
        parts = pieces.where("broken").groupBy("position").agg(F.sort_array(F.collect_list(F.struct("range", "record"))).alias("parts"))
        whole = whole.unionByName(parts.select("position", F.array_join("parts.record", "\n").alias("record")))
    return whole.select("position", F.regexp_replace("record", "\r$", "").alias("record"))
