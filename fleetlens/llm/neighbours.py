"""Nearest vectors by an adaptive scan of their dimensions.

Vectors are dealt to the list of their nearest centre, and each query probes the
lists whose centres are nearest, and further ones until they hold enough
vectors. Within a list, randomly rotated vectors are
compared a block of columns at a time: after each block, a hypothesis test on
the partial distance abandons candidates that are almost surely farther than
the neighbours already known. Distances of the survivors are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors that the index is fitted on, and its lists, at most. Every vector is indexed.
SAMPLE, MOST_LISTS = 20_000, 2048
#: Share of true neighbours that the probed lists should hold, by the sample.
RECALL = 0.97
#: Columns per block; how many deviations above the known distance a partial distance may be.
COLUMNS, DEVIATIONS = 16, 2.1
#: Share of the squared lengths by which squared distances may be off.
ROUNDING = 1e-12
#: Candidates and queries that one task compares at once.
CANDIDATES, QUERIES = 4096, 512


@dataclass
class Index:
    centres: np.ndarray
    rotation: np.ndarray
    probes: int

    def nearest(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` lists nearest to each vector, nearest first."""
        return np.argsort(squares(vectors, self.centres), axis=1, kind="stable")[:, :count]


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` to all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def fit_index(sample: np.ndarray, lists: int, neighbours: int, rounds: int = 8) -> Index:
    """Centres by k-means, and as many probes as the sample's own neighbours need."""
    rng = np.random.default_rng(5)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        own = np.concatenate([squares(part, centres).argmin(1) for part in np.array_split(sample, 1 + len(sample) // 4096)])
        counts = np.bincount(own, minlength=len(centres))
        order = np.argsort(own, kind="stable")
        filled = counts > 0
        sums = np.add.reduceat(sample[order], (np.cumsum(counts) - counts)[filled])
        centres[filled] = sums / counts[filled][:, None]
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1], sample.shape[1])))[0]
    index = Index(centres, rotation, 1)
    tried = rng.choice(len(sample), min(300, len(sample)), replace=False)
    near = np.argsort(squares(sample[tried], sample), axis=1)[:, 1 : neighbours + 1]
    own = squares(sample, centres).argmin(1)
    ranks = np.argsort(index.nearest(sample[tried], len(centres)), axis=1)
    needed = np.sort(np.take_along_axis(ranks, own[near], axis=1).ravel())
    index.probes = int(needed[int(RECALL * (len(needed) - 1))]) + 1 if len(needed) else len(centres)
    return index


def scan(queries: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, same: np.ndarray, count: int) -> tuple:
    """Pairs (query, vector, distance) that may be among the ``count`` nearest of each query; ``same`` pairs are left out."""
    turned_q, turned_v = queries @ rotation, vectors @ rotation
    width = queries.shape[1]
    part = squares(turned_q[:, :COLUMNS], turned_v[:, :COLUMNS])
    part[same] = np.inf
    few = min(count, len(vectors)) - 1
    likely = np.argpartition(part, few, axis=1)[:, : few + 1]
    known = np.linalg.norm(queries[:, None] - vectors[likely], axis=2)
    known[np.take_along_axis(same, likely, axis=1)] = np.inf
    limit = known.max(axis=1) ** 2 if few + 1 == count else np.full(len(queries), np.inf)
    # Partial squares come from products of whole vectors, so their rounding errors grow with the vectors' lengths.
    near_q, near_v = (ROUNDING * (x * x).sum(axis=1) for x in (queries, vectors))
    q, v = np.nonzero(part <= _bound(limit, min(COLUMNS, width), width)[:, None] + near_q[:, None] + near_v)
    kept = ~same[q, v]
    q, v = q[kept], v[kept]
    partial = part[q, v]
    for begin in range(COLUMNS, width, COLUMNS):
        block = slice(begin, begin + COLUMNS)
        partial = partial + _by_pair(turned_q[:, block], turned_v[:, block], q, v)
        near = partial <= _bound(limit, min(begin + COLUMNS, width), width)[q] + near_q[q] + near_v[v]
        q, v, partial = q[near], v[near], partial[near]
    return q, v, np.sqrt(_by_pair(queries, vectors, q, v))


def _bound(limit: np.ndarray, seen: int, width: int) -> np.ndarray:
    """The largest partial square after ``seen`` columns that still lets a vector be as near as ``limit``."""
    spread = 1 + DEVIATIONS / np.sqrt(seen) if seen < width else 1
    return limit * (1 + 1e-9) * spread**2 * seen / width


def _by_pair(a: np.ndarray, b: np.ndarray, q: np.ndarray, v: np.ndarray, step: int = 1 << 16) -> np.ndarray:
    parts = [((a[q[i : i + step]] - b[v[i : i + step]]) ** 2).sum(axis=1) for i in range(0, len(q), step)]
    return np.concatenate([np.zeros(0), *parts])


def nearest_vectors(
    df: DataFrame, queries: Column, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 10
) -> DataFrame:
    """``query_id, rank, <id>, score``: the ``count`` nearest other rows of every row that ``queries`` selects.

    ``score`` is the Euclidean distance; ties go to the smaller id. Vectors that
    are null, all zero, hold null or non-finite values, or have another length
    than most take no part, nor do null ids. Fewer candidates give fewer rows.
    """
    spark = df.sparkSession
    sound = F.expr("size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x != 0)")
    rows = df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(sound)
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"query_id {kind}, {id_col} {kind}, score double"
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").limit(1).collect()
    if not widths:
        return spark.createDataFrame([], schema).select("query_id", F.lit(1).alias("rank"), id_col, "score")
    width = widths[0]["width"]
    rows = rows.where(F.size("vector") == width)
    total = widths[0]["count"]
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(chance <= SAMPLE / total).select("vector").limit(2 * SAMPLE).toArrow()["vector"]
    if not len(sample):
        sample = rows.select("vector").limit(SAMPLE).toArrow()["vector"]
    fitted = fit_index(_matrix(sample, width), min(MOST_LISTS, int(np.ceil(np.sqrt(total)))), count)
    index = spark.sparkContext.broadcast(fitted)

    def place(batches):
        for batch in batches:
            lists, sizes = np.unique(index.value.nearest(_matrix(batch.column(0), width), 1), return_counts=True)
            yield pa.RecordBatch.from_pydict({"list": lists, "size": sizes})

    held = rows.select("vector").mapInArrow(place, "list bigint, size bigint").groupBy("list").agg(F.sum("size").alias("size")).toArrow()
    filled = np.zeros(len(fitted.centres), np.int64)
    filled[held["list"].to_numpy()] = held["size"].to_numpy()

    def deal(batches):
        for batch in batches:
            own = index.value
            vectors = _matrix(batch.column(1), width)
            asks = batch.column(2).fill_null(False).to_numpy(zero_copy_only=False)
            lists = own.nearest(vectors, 1)[:, 0]
            order = own.nearest(vectors[asks], len(own.centres))
            # A list is probed if it is among the nearest, or those before it hold too few vectors besides the query.
            before = np.cumsum(filled[order], axis=1) - filled[order]
            probed = (np.arange(order.shape[1]) < own.probes) | (before <= count)
            take = np.concatenate([np.arange(len(vectors)), np.repeat(np.flatnonzero(asks), probed.sum(axis=1))])
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0).take(pa.array(take)), "vector": batch.column(1).take(pa.array(take)),
                "asks": np.arange(len(take)) >= len(vectors), "list": np.concatenate([lists, order[probed]]),
            })

    dealt = rows.mapInArrow(deal, f"id {kind}, vector array<double>, asks boolean, list bigint")
    sizes = dealt.groupBy("list").agg(
        F.ceil(F.count_if(~F.col("asks")) / CANDIDATES).alias("parts"), F.ceil(F.count_if("asks") / QUERIES).alias("askers")
    )
    placed = (
        dealt.join(F.broadcast(sizes), "list").where("parts > 0 and askers > 0")
        .withColumn("own", F.pmod(F.xxhash64("id"), F.when(F.col("asks"), F.col("askers")).otherwise(F.col("parts"))))
        .withColumn("met", F.explode(F.expr("sequence(0, if(asks, parts, askers) - 1)")))
        .select("id", "vector", "asks", "list", F.expr("if(asks, met, own)").alias("part"), F.expr("if(asks, own, met)").alias("asker"))
    )

    def search(group: pa.Table) -> pa.Table:
        asks = group["asks"].to_numpy()
        ids, vectors = group["id"].combine_chunks(), _matrix(group["vector"], width)
        asking, offered = np.flatnonzero(asks), np.flatnonzero(~asks)
        if not len(asking) or not len(offered):
            return pa.table({"query_id": ids[:0], id_col: ids[:0], "score": pa.array([], pa.float64())})
        codes = ids.dictionary_encode().indices.to_numpy()
        same = codes[asking][:, None] == codes[offered]
        q, v, distance = scan(vectors[asking], vectors[offered], index.value.rotation, same, count)
        order = np.argsort(ids.take(pa.array(offered[v])).to_numpy(zero_copy_only=False), kind="stable")
        order = order[np.lexsort((distance[order], q[order]))]
        q, v, distance = q[order], v[order], distance[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < count
        pick = lambda rows: ids.take(pa.array(rows[best]))
        return pa.table({"query_id": pick(asking[q]), id_col: pick(offered[v]), "score": distance[best]})

    found = placed.groupBy("list", "part", "asker").applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy("score", id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", id_col, "score")


def _matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all others, to spot-check the vector space."""
    return nearest_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
