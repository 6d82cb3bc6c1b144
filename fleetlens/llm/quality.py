"""Document quality from a byte-level convolutional network in NumPy.

Learned filters slide over the bytes of overlapping chunks that cover the whole
document. Each chunk keeps the strongest answer of every filter, and the
average over all chunks gives one probability, so no part of a long text goes
unread.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.shingles import raw_bytes
from fleetlens.llm.tables import text_slices, written

#: Bytes per chunk (the next begins half a chunk on), bytes a filter spans, and from one of its places to the next.
CHUNK, SPAN, STRIDE = 256, 8, 1
FILTERS = 12
#: Labelled documents of each class that a fit learns from, at most.
FIT_ROWS = 1000
#: Bytes of text of each class that a fit learns from, at most; beyond that the longest texts are left out.
FIT_BYTES = 24 << 20
READ = 1 << 18


def chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All chunks as rows of bytes, filled up with zeros, and their number per text (1 for an empty one)."""
    raw, ends = raw_bytes(texts)
    half = CHUNK // 2
    counts = np.maximum(1, -(-np.diff(ends) // half) - 1)
    order = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.repeat(ends[:-1], counts) + half * order)[:, None] + np.arange(CHUNK)
    inside = at < np.repeat(ends[1:], counts)[:, None]
    padded = np.append(raw, np.uint8(0))
    return np.where(inside, padded[np.minimum(at, len(raw))], 0), counts


@dataclass
class Network:
    """``filters`` (SPAN, 256, FILTERS) hold what each byte adds at each place of a filter."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def answers(self, rows: np.ndarray) -> np.ndarray:
        """Every filter's answer at every place of every chunk."""
        last = CHUNK - SPAN + 1
        return sum(self.filters[k].take(rows[:, k : last + k : STRIDE], axis=0) for k in range(SPAN)) + self.bias

    def pooled(self, top: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.maximum(top, 0), np.cumsum(counts) - counts) / counts[:, None]

    def strongest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every filter's strongest answer in each chunk and its place, found a few hundred chunks at a time."""
        found = []
        for part in np.array_split(rows, 1 + len(rows) // 512):
            answers = self.answers(part)
            at = answers.argmax(axis=1)
            found.append((np.take_along_axis(answers, at[:, None], axis=1)[:, 0], at))
        top, at = zip(*found)
        return np.concatenate(top), np.concatenate(at)

    def scores(self, texts: pa.Array) -> np.ndarray:
        rows, counts = chunks(texts)
        top = np.concatenate([self.answers(part).max(axis=1) for part in np.array_split(rows, 1 + len(rows) // 512)])
        return sigmoid(self.pooled(top, counts) @ self.weights + self.intercept)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_network(texts: list[str], labels: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.02) -> Network:
    """Fit by Adam on the logistic loss; both classes weigh the same. One class alone gives a constant score."""
    rng = np.random.default_rng(7)
    net = Network(
        rng.normal(0, 0.1, (SPAN, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        rng.normal(0, 0.5, FILTERS).astype(np.float32), np.zeros(1, np.float32),
    )
    share = labels.mean() if len(labels) else 0.5
    if share in (0, 1) or not len(labels):
        net.weights[:] = 0
        net.intercept[:] = (share - 0.5) * 8
        return net
    cost = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    values = [net.filters, net.bias, net.weights, net.intercept]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    pieces = [chunks(pa.array([t], pa.large_string()))[0] for t in texts]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            picked = order[start : start + batch]
            rows, counts = np.concatenate([pieces[i] for i in picked]), np.array([len(pieces[i]) for i in picked])
            step += 1
            for v, g, m, s in zip(values, _gradients(net, rows, counts, labels[picked], cost[picked]), means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)
    return net


def _gradients(net: Network, rows: np.ndarray, counts: np.ndarray, labels: np.ndarray, cost: np.ndarray) -> list:
    top, at = net.strongest(rows)
    pooled = net.pooled(top, counts)
    error = (sigmoid(pooled @ net.weights + net.intercept) - labels) * cost / len(labels)
    back = np.repeat(error / counts, counts)[:, None] * net.weights * (top > 0)
    filters = np.empty_like(net.filters)
    for k in range(SPAN):
        seen = np.take_along_axis(rows, at * STRIDE + k, axis=1).astype(np.int64)
        cells = (seen * FILTERS + np.arange(FILTERS)).ravel()
        filters[k] = np.bincount(cells, back.ravel(), 256 * FILTERS).reshape(256, FILTERS)
    return [filters, back.sum(axis=0), error @ pooled, error.sum(keepdims=True)]


def learn_quality(
    df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    most: int = FIT_ROWS, most_bytes: int = FIT_BYTES,
) -> Network:
    """Fit the network on whole texts of ``df`` that ``labels`` marks 0 or 1.

    It learns from about ``most`` labelled ids of each kind, chosen by a hash; other labels and null ids are left out.
    Of those it takes the shortest texts first, up to ``most_bytes`` of each kind, which bounds the memory of the fit.
    """
    shortest_first = Window.partitionBy("label").orderBy(F.octet_length("text"), "row").rowsBetween(Window.unboundedPreceding, 0)
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    share = F.when(F.col("label") == 1, most / max(1, sizes.get(1, 0))).otherwise(most / max(1, sizes.get(0, 0)))
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / float(1 << 30)
    picked = known.where(chance < share).orderBy(F.xxhash64("id")).limit(3 * most)
    texts = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = written(texts.join(F.broadcast(picked), "id").withColumn("row", F.monotonically_increasing_id()), "labelled")
    sizes = sample.select("row", F.sum(F.octet_length("text")).over(shortest_first).alias("bytes"))
    rows = sorted(sample.join(F.broadcast(sizes.where(F.col("bytes") <= most_bytes)), "row").select("id", "text", "label").collect())
    return fit_network([r["text"] for r in rows], np.array([r["label"] for r in rows]))


def score_quality(df: DataFrame, net: Network, text_col: str = "text", out: str = "quality_score") -> DataFrame:
    """``df`` with the probability of good quality in ``out``; null reads as empty, and empty texts get a score too."""
    shared = df.sparkSession.sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        column = pa.RecordBatch.from_arrays([text], ["text"])
        parts = [shared.value.scores(texts) for _, texts in text_slices([column], text=0, limit=READ)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return df.withColumn(out, score(F.col(text_col).cast("string")))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality as people labelled it; a third of the ids is kept from learning, to measure on."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = score_quality(documents, learn_quality(documents, labels.where(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
