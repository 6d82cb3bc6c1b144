"""Similarity join of texts on their word n-grams.

Texts are banded by MinHash: two texts whose n-gram sets have the wanted
Jaccard similarity agree in at least one band with the target recall. Only
band hashes are shuffled for that. Texts that share a band then meet with their
full n-gram sets, and every such pair is verified exactly.

Groups of many similar texts are never expanded into rows of pairs: texts with
the same words stand in once, a bucket of many texts is compared block by
block, and a block reports each text's number of links and one edge that ties
it to the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.bitfilter import BitFilter, without
from fleetlens.llm.components import components
from fleetlens.llm.shingles import mixed, shingle_hashes, text_keys, word_hashes
from fleetlens.llm.tables import running, text_slices, written

WORDS, SIMILARITY, RECALL = 5, 0.8, 0.9999
#: Texts of a bucket that are compared at once, and the bytes of text hashed at once.
BLOCK, HASHED = 400, 1 << 20


def banding(similarity: float, recall: float, most: int = 192) -> tuple[int, int]:
    """Bands and rows per band: the most rows whose bands still reach ``recall`` with ``most`` hashes."""
    best = (most, 1)
    for rows in range(1, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(similarity**rows)))
        if bands * rows <= most:
            best = (bands, rows)
    return best


def band_hashes(shingles: np.ndarray, counts: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A hash per text (none without shingles) and band, made of the band's MinHashes."""
    starts = running(counts)[:-1]
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    odd = mixed(np.arange(bands * rows, dtype=np.uint64), 7).astype(np.uint32) | np.uint32(1)
    shift = mixed(np.arange(bands * rows, dtype=np.uint64), 8).astype(np.uint32)
    out = np.empty((len(counts), bands), np.int64)
    for band in range(bands):
        key = np.full(len(counts), band, np.uint64)
        for k in range(band * rows, band * rows + rows):
            spread = short * odd[k] + shift[k]
            spread ^= spread >> np.uint32(15)
            key = mixed(key ^ np.minimum.reduceat(spread * odd[k - 1], starts), 9)
        out[:, band] = key.view(np.int64)
    return out


def similar_texts(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
    similarity: float = SIMILARITY, recall: float = RECALL,
) -> DataFrame:
    """One row per row of ``df``: its id, ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows whose sets of ``words``-word runs have at
    least the Jaccard ``similarity`` with this one's, and ``class_id`` is the
    smallest id that such links lead to. Words are parted by white space. A text
    of fewer words is one run; null, empty and blank texts link to nothing and
    keep their own id as class.
    """
    bands, rows = banding(similarity, recall)
    source = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, limit=HASHED):
            hashes, counts = word_hashes(texts)
            one, two = text_keys(hashes, counts)
            shingles, per_text = shingle_hashes(hashes, counts, words)
            full = per_text > 0
            found = iter(band_hashes(shingles, per_text[full], bands, rows))
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "one": pa.array(one), "two": pa.array(two),
                "bands": pa.array([next(found) if f else None for f in full], pa.list_(pa.int64())),
            })

    signed = written(source.mapInArrow(sign, f"id {kind}, one bigint, two bigint, bands array<bigint>"), "signed")
    copies = written(
        signed.where("bands is not null").groupBy("one", "two")
        .agg(F.count("*").alias("copies"), F.min("id").alias("least_id"), F.first("bands").alias("bands"))
        .withColumn("node", F.monotonically_increasing_id()),
        "copies",
    )
    linked = written(_links(source, copies, words, similarity), "links")
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    grouped = (
        copies.select("one", "two", "copies", "least_id", "node").join(roots, "node", "left").join(links, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    classes = written(grouped.groupBy("root").agg(F.min("least_id").alias("class_id")), "classes")
    grouped = grouped.join(classes, "root").select(
        "one", "two", "class_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")
    )
    more = grouped.where("n_links > 0")
    held = BitFilter(more, "one").may_hold("one")
    marked = signed.select("id", "one", "two", (held & F.col("bands").isNotNull()).alias("held"))
    joined = marked.where("held").join(more, ["one", "two"], "left")
    columns = [F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")]
    alone = marked.where("not held").select(F.col("id").alias(id_col), F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return alone.unionByName(joined.select(*columns))


def _links(source: DataFrame, copies: DataFrame, words: int, similarity: float) -> DataFrame:
    """``node, links, root``: in each block of a bucket, a text's links that count there and the least node they lead to."""
    spread = copies.select("node", F.posexplode("bands").alias("band", "bucket"))
    buckets = (
        spread.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("mark"), F.sum(F.hash("node")).alias("sum"))
        .where("size > 1")
        .dropDuplicates(["size", "mark", "sum"])
        .select("bucket", "size")
    )
    shared = (
        spread.join(buckets, "bucket").groupBy("node")
        .agg(F.collect_list(F.struct("band", "bucket", "size")).alias("buckets"))
    )
    candidates = written(copies.select("one", "two", "copies", "node").join(shared, "node"), "candidates")
    held = BitFilter(candidates, "one")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches, text=0, limit=HASHED):
            hashes, counts = word_hashes(texts)
            one, two = text_keys(hashes, counts)
            shingles, per_text = shingle_hashes(hashes, counts, words)
            runs = np.split(shingles, np.cumsum(per_text)[:-1])
            yield pa.RecordBatch.from_pydict({
                "one": pa.array(one), "two": pa.array(two), "shingles": pa.array([np.unique(r).tobytes() for r in runs]),
            })

    sets = source.select("text").mapInArrow(gather, "one bigint, two bigint, shingles binary")
    sets = sets.where(held.may_hold("one")).dropDuplicates(["one", "two"])
    blocks = F.expr(f"int(ceil(size / {BLOCK}))")
    met = (
        sets.join(candidates, ["one", "two"])
        .withColumn("here", F.explode("buckets"))
        .select("node", "copies", "shingles", F.transform("buckets", lambda b: F.struct(b.band, b.bucket)).alias("buckets"), "here.*")
        .withColumn("own", F.pmod(F.hash("node"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
        .select("bucket", "low", "high", "own", "band", "node", "copies", "shingles", "buckets")
    )

    def verify(rows: pa.Table) -> pa.Table:
        return linked_rows(rows, similarity)

    return met.groupBy("bucket", "low", "high").applyInArrow(verify, "node bigint, links bigint, root bigint")


def linked_rows(rows: pa.Table, similarity: float) -> pa.Table:
    """Verify all pairs of one block, or between two blocks, of a bucket.

    A pair that shares several buckets counts in that of its first common band.
    """
    node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
    own, band = rows["own"].to_numpy(), rows["band"][0].as_py()
    sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    common = _common(sets, sizes)
    alike = common >= similarity * (sizes[:, None] + sizes - common) - 1e-9
    np.fill_diagonal(alike, False)
    if rows["low"][0].as_py() != rows["high"][0].as_py():
        alike &= own[:, None] != own
    held = np.zeros((len(node), 1 + max(b["band"] for r in rows["buckets"].to_pylist() for b in r)), np.int64)
    for i, row in enumerate(rows["buckets"].to_pylist()):
        for b in row:
            held[i, b["band"]] = b["bucket"]
    counts = alike.copy()
    for earlier in range(band):
        column = held[:, earlier]
        counts &= ~((column[:, None] == column) & (column != 0))
    links = counts @ copies
    found = alike.any(axis=1)
    alike, node, links = alike[found][:, found], node[found], links[found]
    root, before = node, None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(alike, root, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max))
    return pa.table({"node": node, "links": links, "root": root})


def _common(sets: list[np.ndarray], sizes: np.ndarray, width: int = 4096) -> np.ndarray:
    """The number of common elements of every two sets."""
    values, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[codes] > 1
    codes = (np.cumsum(counts > 1) - 1)[codes[shared]]
    owner = owner[shared]
    common = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, width):
        a, b = np.searchsorted(codes, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], codes[a:b] - start] = 1
        common += has @ has.T
    return common.astype(np.float64)


def drop_similar(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with one row of each class: that whose id is the class id. Rows that share an id stay or go together."""
    classes = written(similar_texts(df, id_col, text_col), "classes")
    return without(df, id_col, classes.where(F.col(id_col) != F.col("class_id")).select(id_col))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share most of their five-word runs, and count each one's links."""
    return similar_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"))
