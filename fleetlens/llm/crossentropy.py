"""Cross-entropy difference of documents under a target and a background language model.

Both are word n-gram models over the same vocabulary, with the same order and
smoothing; only the documents that they count differ. The difference of their
losses, word by word, tells how much more a text resembles the target than the
corpus at large.

The models hold every n-gram of every document, so they grow with the corpus
and are never gathered in one place. The n-grams are shuffled by their hash
into shards, whose number grows with the corpus too. A word's loss is a term of
its n-gram's count plus a term of its history's count, so each shard counts its
own n-grams and adds up its own terms for every document, and the sums of all
shards make the losses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.bitfilter import BitFilter
from fleetlens.llm.shingles import mixed, word_hashes
from fleetlens.llm.tables import free_arrays_at_once, running, text_slices

#: Words per n-gram, words of the vocabulary (others share a place by hash), and the weight of a word never seen after a history.
ORDER, VOCABULARY, UNSEEN = 3, 1 << 20, 1.0
#: Bytes of text whose n-grams make one shard, about, and those read at once.
SHARD_BYTES, READ = 16 << 20, 4 << 20


def ngram_hashes(words: np.ndarray, counts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word's history (the ``order - 1`` words before it) and of its n-gram. Texts begin with empty words."""
    place = np.arange(len(words)) - np.repeat(running(counts)[:-1], counts)
    words = words % np.uint64(VOCABULARY) + np.uint64(1)
    history = np.zeros(len(words), np.uint64)
    for back in range(1, order):
        earlier = np.zeros_like(words)
        earlier[back:] = words[:-back]
        history += mixed(np.where(place >= back, earlier, np.uint64(0)), back)
    return mixed(history, order), mixed(history + mixed(words, order + 1), order + 2)


def shard_sums(codes: np.ndarray, owners: np.ndarray, wanted: np.ndarray, history: bool) -> np.ndarray:
    """Each document's sum of terms under the target and the background model, from all places of a shard's n-grams.

    A document's own places don't count for itself, or every text would be known.
    """
    places = owners.astype(np.uint64)
    places <<= np.uint64(32)
    places |= codes
    places.sort()
    starts = np.flatnonzero(np.diff(places, prepend=~places[:1])).astype(np.int32)
    times = np.diff(starts, append=np.int32(len(places)))
    places = places[starts]
    owner, codes = (places >> np.uint64(32)).astype(np.int32), places.astype(np.uint32)
    del places, starts
    order = np.argsort(codes).astype(np.int32)
    codes = codes[order]
    heads = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
    sizes = np.diff(heads, append=len(codes))
    owner, times = owner[order], times[order]
    del order, codes
    sums = []
    for own in (times * wanted[owner].astype(np.int32), times):
        others = (np.repeat(np.add.reduceat(own, heads, dtype=np.int64), sizes) - own).astype(np.float64)
        others += UNSEEN if history else UNSEEN / VOCABULARY
        terms = np.log(others, out=others)
        terms *= times if history else -times
        sums.append(np.bincount(owner, terms, len(wanted)))
    return np.array(sums)


def marked(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` with a column ``wanted``: whether their ``id`` stands in ``ids``. Only texts that may be wanted are shuffled."""
    ids = ids.where("id is not null").distinct()
    may_be = BitFilter(ids.select(F.xxhash64("id").alias("hash")), "hash").may_hold("hash")
    held = rows.withColumn("hash", F.xxhash64("id")).withColumn("held", may_be).drop("hash")
    found = held.where("held").join(ids.withColumn("wanted", F.lit(True)).hint("merge"), "id", "left")
    found = found.withColumn("wanted", F.coalesce("wanted", F.lit(False)))
    return held.where("not held").withColumn("wanted", F.lit(False)).unionByName(found).drop("held")


def loss_differences(
    df: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", order: int = ORDER,
) -> DataFrame:
    """One row per row of ``df``: its id, ``n_tokens``, mean losses ``target_loss`` and ``background_loss``, ``difference``.

    The target model counts the rows whose id stands in ``target``, the
    background model counts all; neither counts the scored row itself. The lower
    the difference, the closer a text is to the target. Words are parted by white
    space. Null, empty and blank texts have 0 everywhere; null ids are no target.
    """
    rows = df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    shards = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for number, (batch, texts) in enumerate(text_slices(batches, limit=READ)):
            words, counts = word_hashes(texts)
            owner = np.repeat(np.arange(len(counts)), counts)
            wanted = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            found = [(-1 - part - number, batch.column(0).to_pylist(), counts.astype(np.int64).tobytes(), b"", b"")]
            for side, hashes in enumerate(ngram_hashes(words, counts, order)):
                shard = (hashes >> np.uint64(32)) % np.uint64(shards)
                by_shard = np.argsort(shard * np.uint64(len(counts)) + owner.astype(np.uint64), kind="stable")
                cuts = np.searchsorted(shard[by_shard], np.arange(shards + 1, dtype=np.uint64))
                for s in np.flatnonzero(np.diff(cuts)):
                    own = by_shard[cuts[s] : cuts[s + 1]]
                    docs, per_doc = np.unique(owner[own], return_counts=True)
                    heads = np.stack([docs, per_doc, wanted[docs]]).astype(np.uint32)
                    found.append((2 * int(s) + side, None, b"", heads.tobytes(), hashes[own].astype(np.uint32).tobytes()))
            shard, ids, tokens, heads, codes = zip(*found)
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array(shard, pa.int64()), "slice": pa.array([part + number] * len(found), pa.int64()),
                "ids": pa.array(ids, pa.list_(batch.schema.field(0).type)), "tokens": pa.array(tokens, pa.binary()),
                "heads": pa.array(heads, pa.binary()), "codes": pa.array(codes, pa.binary()),
            })

    def add_up(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return rows.select(["slice", "ids", "tokens"]).append_column("docs", pa.array([b""])).append_column("sums", pa.array([b""]))
        free_arrays_at_once()
        heads = [np.frombuffer(h, np.uint32).reshape(3, -1) for h in rows["heads"].to_pylist()]
        docs, counts, wanted = np.concatenate(heads, axis=1)
        codes = np.concatenate([np.frombuffer(c.as_buffer(), np.uint32) for c in rows["codes"]])
        sums = shard_sums(codes, np.repeat(np.arange(len(docs), dtype=np.uint32), counts), wanted, key[0].as_py() % 2 == 0).astype(np.float32)
        cuts = running(np.array([h.shape[1] for h in heads]))
        return pa.table({
            "slice": rows["slice"], "ids": pa.nulls(len(heads), rows.schema.field("ids").type), "tokens": [b""] * len(heads),
            "docs": [h[0].tobytes() for h in heads], "sums": [sums[:, a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
        })

    def finish(rows: pa.Table) -> pa.Table:
        at = int(np.flatnonzero(rows["ids"].is_valid().to_numpy())[0])
        counts = np.frombuffer(rows["tokens"][at].as_py(), np.int64)
        total = np.zeros((2, len(counts)))
        for docs, sums in zip(rows["docs"].to_pylist(), rows["sums"].to_pylist()):
            total[:, np.frombuffer(docs, np.uint32)] += np.frombuffer(sums, np.float32).reshape(2, -1)
        one, two = total / np.maximum(1, counts)
        return pa.table({"id": rows["ids"][at].values, "n_tokens": counts, "target_loss": one, "background_loss": two, "difference": one - two})

    # Equal rows aside, the order is fixed, so a task that runs again makes the same slices.
    ordered = marked(rows, target.select(F.col(id_col).alias("id"))).select("id", "text", "wanted").sortWithinPartitions("id", "text", "wanted")
    places = ordered.mapInArrow(spread, f"shard bigint, slice bigint, ids array<{kind}>, tokens binary, heads binary, codes binary")
    sums = places.groupBy("shard").applyInArrow(add_up, f"slice bigint, ids array<{kind}>, tokens binary, docs binary, sums binary")
    found = sums.groupBy("slice").applyInArrow(
        finish, f"id {kind}, n_tokens bigint, target_loss double, background_loss double, difference double"
    )
    return found.withColumnRenamed("id", id_col)


def document_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document by how much more it resembles those labelled as good than the whole corpus."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return loss_differences(documents, labels.where("quality = 1"))
