"""Hard negatives for contrastive training: for an anchor and one of its positives, the rows of other labels that are almost as near.

Candidates lie in Parquet blocks along a Hilbert curve, one label to a block, and
every block's zone map holds the least and greatest value of each dimension.
Interval arithmetic on a zone map bounds the scores that an anchor can have in the
block, so each anchor reads only blocks that may hold a row for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.tables import written

#: Rows of a block, anchors that read together, and zone maps that are looked through at once.
BLOCK, ANCHORS, ZONES = 1024, 256, 1024
#: Rows that the curve's dimensions and grid are fitted on, and the curve's dimensions and bits of each.
SAMPLE, DIMENSIONS, BITS = 20_000, 12, 5
#: Scores of whole numbers up to this are exact in floating point.
EXACT = float(1 << 52)
#: The squared length of vectors, in steps, below which a hundredfold score fits in 64 bits.
LONGEST = float(1 << 56)


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of grid coordinates on a Hilbert curve through the grid (Skilling's transform)."""
    x = cells.T.astype(np.int64).copy()
    top = 1 << (bits - 1)
    bit = top
    while bit > 1:
        low = bit - 1
        for i in range(len(x)):
            high = (x[i] & bit) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, bit = np.zeros_like(x[0]), top
    while bit > 1:
        flip ^= np.where((x[-1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= flip
    place = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x:
            place = place << 1 | axis >> b & 1
    return place


def matrix(values: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; the floating point unit does them where it is exact."""
    a, b = anchors.astype(np.float64), rows.astype(np.float64)
    if np.sqrt((a * a).sum(axis=1).max(initial=0) * (b * b).sum(axis=1).max(initial=0)) < EXACT:
        return np.rint(a @ b.T).astype(np.int64)
    return anchors @ rows.T


def bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score of each anchor with any vector between ``low`` and ``high``, per zone map."""
    up, down = np.maximum(anchors, 0).astype(np.float64), np.minimum(anchors, 0).astype(np.float64)
    low, high = low.astype(np.float64), high.astype(np.float64)
    slack = 1 + 1e-12 * (np.abs(anchors).astype(np.float64) @ np.maximum(np.abs(low), np.abs(high)).T)
    return up @ low.T + down @ high.T - slack, up @ high.T + down @ low.T + slack


def to_read(least: np.ndarray, greatest: np.ndarray, sizes: np.ndarray, low: np.ndarray, high: np.ndarray, count: int) -> np.ndarray:
    """Whether each anchor must read each zone's block for its ``count`` best scores from ``low`` to ``high``.

    Blocks that lie wholly inside the window promise rows, so a block below the ``count``-th promised score can be left out.
    """
    inside = (greatest <= high[:, None]) & (least >= low[:, None])
    promised = np.where(inside, least, -np.inf)
    order = np.argsort(-promised, axis=1, kind="stable")
    held = np.cumsum(np.where(np.take_along_axis(inside, order, axis=1), sizes[order], 0), axis=1)
    enough = held >= count
    at = np.take_along_axis(order, enough.argmax(axis=1)[:, None], axis=1)
    floor = np.where(enough.any(axis=1), np.take_along_axis(promised, at, axis=1)[:, 0], -np.inf)
    return (greatest >= np.maximum(low, floor)[:, None]) & (least <= high[:, None])


def packed(rows: DataFrame, width: int, size: int) -> DataFrame:
    """Blocks of up to ``size`` rows of ``label, id, vector`` as they come, with a zone map each: ``low`` and ``high``.

    Further columns hold arrays of one length, and come one after the other like the vectors.
    """
    more = rows.columns[3:]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rest = TaskContext.get().partitionId() << 40, None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            cuts = _cuts(table["label"].to_numpy(), size)
            for begin, end in zip(cuts[:-2], cuts[1:-1]):
                number += 1
                yield _block(table.slice(begin, end - begin), number, width, more)
            rest = table.slice(cuts[-2]) if len(cuts) > 1 else None
        if rest is not None and len(rest):
            yield _block(rest, number + 1, width, more)

    extra = "".join(f", {c} array<bigint>" for c in more)
    return rows.mapInArrow(
        pack, f"block bigint, label bigint, size int, low array<bigint>, high array<bigint>, ids array<bigint>, vectors array<bigint>{extra}"
    )


def _cuts(labels: np.ndarray, size: int) -> list[int]:
    """Where blocks begin: at each new label and after ``size`` rows; ends with the number of rows."""
    heads = np.flatnonzero(np.diff(labels, prepend=labels[:1] - 1) != 0)
    return [c for a, b in zip(heads, np.append(heads[1:], len(labels))) for c in range(int(a), int(b), size)] + [len(labels)]


def _block(rows: pa.Table, number: int, width: int, more: list[str]) -> pa.RecordBatch:
    vectors = matrix(rows["vector"], width)
    order = np.argsort(rows["id"].to_numpy(), kind="stable")
    whole = lambda values: pa.array([values])
    return pa.RecordBatch.from_pydict({
        "block": [number], "label": rows["label"][:1].combine_chunks(), "size": pa.array([len(rows)], pa.int32()),
        "low": whole(vectors.min(axis=0)), "high": whole(vectors.max(axis=0)), "ids": whole(rows["id"].to_numpy()[order]),
        "vectors": whole(vectors[order].ravel()), **{c: whole(matrix(rows[c], -1 if len(rows) == 0 else len(rows[c][0]))[order].ravel()) for c in more},
    })


def _met(groups: DataFrame, blocks: DataFrame, width: int, same: bool, count: int, schema: str, search: Callable) -> DataFrame:
    """What ``search`` finds for groups of anchors in every block that one of them must read.

    Anchors carry ``floors`` and ``tops``, the window of scores that each wants ``count`` rows from.
    """
    spark = groups.sparkSession
    packs = max(1, -(-blocks.count() // ZONES))
    zone = F.struct("block", "label", "size", "low", "high")
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(packs)).cast("int").alias("pack")).agg(F.collect_list(zone).alias("zones"))
    asking = groups.select("block", "label", "vectors", "floors", "tops").withColumnRenamed("block", "asker")
    asked = asking.withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1)))).join(zones, "pack")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                zones = batch.column(5)[row].values
                label, read = zones.field("label").to_numpy(), batch.column(1)[row].as_py()
                chosen = np.flatnonzero(label == read if same else label != read)
                zones = zones.take(pa.array(chosen))
                low, high = (matrix(zones.field(side), width) for side in ("low", "high"))
                least, greatest = bounds(matrix(batch.column(2).slice(row, 1), width), low, high)
                floors, tops = (batch.column(k)[row].values.to_numpy().reshape(len(least), -1) for k in (3, 4))
                wanted = np.zeros(len(chosen), bool)
                for window in range(floors.shape[1]) if len(chosen) else ():
                    sizes = zones.field("size").to_numpy()
                    wanted |= to_read(least, greatest, sizes, floors[:, window], tops[:, window], count).any(axis=0)
                found = zones.field("block").filter(pa.array(wanted))
                yield pa.RecordBatch.from_pydict({"asker": pa.array([batch.column(0)[row].as_py()] * len(found), pa.int64()), "block": found})

    reads = asked.select("asker", "label", "vectors", "floors", "tops", "zones").mapInArrow(choose, "asker bigint, block bigint")
    reads = written(reads, "blocks-to-read")
    asking = groups.select(F.col("block").alias("asker"), F.struct("ids", "vectors", "floors", "tops").alias("anchors"))
    pairs = reads.join(asking, "asker").join(blocks.select("block", F.struct("ids", "vectors").alias("rows")), "block").select("anchors", "rows")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                anchors, rows = (batch.column(side)[row] for side in (0, 1))
                numbers = lambda part, name: part[name].values.to_numpy()
                own, others = numbers(anchors, "ids"), numbers(rows, "ids")
                found = scores(numbers(anchors, "vectors").reshape(-1, width), numbers(rows, "vectors").reshape(-1, width))
                windows = [numbers(anchors, side).reshape(len(own), -1) for side in ("floors", "tops")]
                yield search(own, others, found, *windows)

    return pairs.mapInArrow(read, schema)


def _best(own: np.ndarray, others: np.ndarray, found: np.ndarray, floors: np.ndarray, tops: np.ndarray, count: int) -> tuple:
    """Anchor, window, row and score of the ``count`` best rows of a block in each window; rows are in order of their ids."""
    order = np.argsort(-found, axis=1, kind="stable")
    ranked = np.take_along_axis(found, order, axis=1)
    other = others[order] != own[:, None]
    parts = []
    for window in range(floors.shape[1]):
        fits = other & (ranked >= floors[:, window, None]) & (ranked <= tops[:, window, None])
        fits &= np.cumsum(fits, axis=1) <= count
        anchor, at = np.nonzero(fits)
        parts.append((anchor, np.full(len(anchor), window), others[order[anchor, at]], ranked[anchor, at]))
    return tuple(np.concatenate(column) for column in zip(*parts))


def _curve(vectors: DataFrame, width: int, total: int) -> Callable[[DataFrame], DataFrame]:
    """A function that puts rows in order of label and place on a Hilbert curve through the most spread dimensions."""
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    sample = matrix(vectors.where(chance <= SAMPLE / total).select("vector").limit(2 * SAMPLE).toArrow()["vector"], width)
    axes = np.argsort(-sample.std(axis=0), kind="stable")[:DIMENSIONS] if len(sample) else np.arange(min(width, DIMENSIONS))
    edges = np.quantile(sample[:, axes], np.arange(1, 1 << BITS) / (1 << BITS), axis=0).T if len(sample) else np.zeros((len(axes), 1))

    @F.arrow_udf("bigint")
    def place(column: pa.Array) -> pa.Array:
        values = matrix(column, width)[:, axes].T
        return pa.array(hilbert(np.stack([np.searchsorted(cuts, x, side="right") for cuts, x in zip(edges, values)], axis=1), BITS))

    keys = ["label", "place", "id"]
    return lambda rows: rows.withColumn("place", place("vector")).repartitionByRange(*keys).sortWithinPartitions(*keys).drop("place")


def hard_negatives(
    df: DataFrame, anchors: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
    positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every row that ``anchors`` selects.

    Vectors are compared by the inner product of ``floor(scale * x)``, larger first, ties to the smaller id. An
    anchor's positives are the best ``positives`` other rows of its label. Its hard negatives for
    a positive are the best ``negatives`` rows of other labels that score ``low`` to ``high`` percent of the positive.

    Ids and labels are whole numbers. Rows with a null id, label or vector, with null or non-finite values, with
    another length than most, or so long that scores leave 64 bits take no part. Of rows
    with the same id, the one with the smallest label and vector counts. No rows give no result.
    """
    result = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark = df.sparkSession
    sound = F.expr("size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('infinity'))")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks"),
    ).where("id is not null and label is not null and vector is not null").where(sound).where(squares * float(scale) ** 2 < LONGEST)
    whole = F.struct("label", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale)))).alias("vector"), "asks")
    rows = written(rows.groupBy("id").agg(F.min(whole).alias("row")).select("id", "row.*"), "whole-vectors")
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    if not widths:
        return spark.createDataFrame([], result)
    width, total = widths[0]["width"], widths[0]["count"]
    rows = rows.where(F.size("vector") == width)
    along = _curve(rows, width, total)
    blocks = written(packed(along(rows.select("label", "id", "vector")), width, BLOCK), "blocks")
    asking = rows.where("asks").select("label", "id", "vector")

    def nearest(own, others, found, floors, tops):
        anchor, _, row, score = _best(own, others, found, floors, tops, positives)
        return pa.RecordBatch.from_pydict({"id": own[anchor], "positive_id": row, "positive_score": score})

    everything = {"floors": F.array(F.lit(-(1 << 63))), "tops": F.array(F.lit((1 << 63) - 1))}
    groups = written(packed(along(asking.withColumns(everything)), width, ANCHORS), "anchors")
    # The anchor itself is in a block that it reads, so one row more is asked for.
    found = _met(groups, blocks, width, True, positives + 1, "id bigint, positive_id bigint, positive_score bigint", nearest)
    order = Window.partitionBy("id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = written(found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives), "positives")

    def below(anchor, window, row, score, own):
        return pa.RecordBatch.from_pydict({"id": own[anchor], "place": window.astype(np.int32) + 1, "negative_id": row, "negative_score": score})

    down = lambda x: f"(({x}) - pmod({x}, 100L)) div 100L"
    per_place = lambda edge, empty: F.expr(f"transform(sequence(1, {positives}), k -> if(k > size(found), {empty}L, {edge}))")
    score = "get(found, k - 1).positive_score"
    windows = pairs.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("found")).select(
        "id", per_place(f"-({down(f'-{low} * {score}')})", 1).alias("floors"), per_place(down(f"{high} * {score}"), 0).alias("tops")
    )
    groups = written(packed(along(asking.join(windows, "id").select("label", "id", "vector", "floors", "tops")), width, ANCHORS), "anchors")
    found = _met(
        groups, blocks, width, False, negatives, "id bigint, place int, negative_id bigint, negative_score bigint",
        lambda own, others, found, floors, tops: below(*_best(own, others, found, floors, tops, negatives), own),
    )
    order = Window.partitionBy("id", "place").orderBy(F.desc("negative_score"), "negative_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return best.join(pairs, ["id", "place"]).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
