"""Removal of passages that repeat across a corpus, by suffix trees of bounded size.

A suffix is a document's words from one place on. Of all suffixes a sample is
taken: in any ``DEPTH`` words, the run of ``PREFIX`` words with the smallest hash
begins one, so equal passages give equal samples. Suffixes with the same
first words belong to one subtree:

1. Prefixes are counted. One that stands once holds no repeat, and nothing of it
   is shuffled again.
2. The others are gathered with the words around them. Prefixes share groups of
   about ``GROUP`` suffixes, and a prefix with more of them is lengthened to
   ``DEPTH`` words, at which depth only the first place of each node is needed.
3. Each group grows its subtrees by doubling the depth of their nodes. A node at
   ``DEPTH`` or deeper with several suffixes is a repeat: its first place stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.shingles import mixed, text_keys, word_hashes
from fleetlens.llm.tables import list_offsets, replacing, running, text_slices, written

#: Words of a repeat at least, and words of a prefix.
DEPTH, PREFIX = 20, 5
#: Suffixes that one task takes at once.
GROUP = 60_000
#: Where a place in the corpus stands in the order of documents: null ids last.
ORDER = ("missing", "id", "doc", "at")


def sampled(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sampled suffixes of many texts: each one's prefix hash, and the first and last of the passages that chose it.

    A passage is given by the number of its first word among ``words``, and
    belongs to the leftmost lightest prefix in it.
    """
    total = len(words) - PREFIX + 1
    if total < DEPTH - PREFIX + 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    prefixes = np.zeros(total, np.uint64)
    for k in range(PREFIX):
        prefixes += mixed(words[k : k + total], seed=k + 1)
    prefixes = mixed(prefixes)
    lightest, width = np.arange(total), 1
    while width < DEPTH - PREFIX + 1:
        step = min(width, DEPTH - PREFIX + 1 - width)
        here, there = lightest[:-step], lightest[step:]
        lightest, width = np.where(prefixes[there] < prefixes[here], there, here), width + step
    begins = np.arange(len(lightest))
    inside = begins + DEPTH <= np.repeat(np.cumsum(counts), counts)[: len(begins)]
    begins, lightest = begins[inside], lightest[inside]
    heads = np.flatnonzero(np.diff(lightest, prepend=-1) != 0)
    return prefixes[lightest[heads]].view(np.int64), begins[heads], begins[np.append(heads[1:], len(begins)) - 1] if len(heads) else heads


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``prefix, docs``: in each slice of texts, the documents that every sampled prefix stands in."""
    for batch, texts in text_slices(batches):
        words, counts = word_hashes(texts)
        prefixes, begins, _ = sampled(words, counts)
        order = np.argsort(prefixes, kind="stable")
        found, sizes = np.unique(prefixes, return_counts=True)
        owner = np.searchsorted(np.cumsum(counts), begins[order], side="right")
        docs = pa.ListArray.from_arrays(pa.array(running(sizes), pa.int32()), batch.column(0).take(pa.array(owner)))
        yield pa.RecordBatch.from_pydict({"prefix": found, "docs": docs})


def _gathered(words: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``sizes`` words from ``begins`` on, one after the other."""
    return words[np.repeat(begins - running(sizes)[:-1], sizes) + np.arange(sizes.sum())]


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words around every sampled suffix whose prefix repeats.

    Of equal pieces in a slice of texts only the first keeps its words; the passages of the others are repeats already.
    """
    for batch, texts in text_slices(batches):
        words, counts = word_hashes(texts)
        prefixes, first, last = sampled(words, counts)
        wanted = np.isin(prefixes, batch.column(3).flatten().to_numpy())
        prefixes, first, last = prefixes[wanted], first[wanted], last[wanted]
        owner = np.searchsorted(np.cumsum(counts), first, side="right")
        at = first - running(counts)[owner]
        sizes = last - first + DEPTH
        flat = _gathered(words, first, sizes)
        one, two = text_keys(flat, sizes)
        ids, docs = batch.column(2).take(pa.array(owner)), batch.column(0).take(pa.array(owner))
        missing = ids.is_null().to_numpy(zero_copy_only=False)
        order = np.lexsort((at, docs.to_numpy(), ids.fill_null(0).to_numpy(), missing, two, one))
        same = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
        # Equal rows are one document: its places are no repeats of themselves.
        place = np.stack([docs.to_numpy(), at])[:, order]
        lead = np.concatenate([[True], ~same])[: len(order)]
        leader = np.maximum.accumulate(np.where(lead, np.arange(len(order)), 0))
        repeated = np.zeros(len(order), bool)
        repeated[order] = (place != place[:, leader]).any(axis=0)
        kept = np.zeros(len(order), bool)
        kept[order[lead]] = True
        shown = np.repeat(kept, sizes)
        lists = pa.ListArray.from_arrays(
            pa.array(running(sizes * kept), pa.int32()), pa.array((flat[shown] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
        )
        useful = pa.array(kept | repeated)
        yield pa.RecordBatch.from_pydict({
            "prefix": pa.array(prefixes), "missing": pa.array(missing), "id": ids, "doc": docs, "at": pa.array(at),
            "passages": pa.array(last - first + 1), "words": lists,
        }).filter(useful)


def deep_nodes(words: np.ndarray, ends: np.ndarray, begins: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """The node at ``depth`` words that each suffix in ``begins`` passes through.

    ``ends`` holds for every word where its piece of text ends. Nodes of depth
    1 are words; two nodes of a depth that follow each other make one of up to twice that depth.
    """
    nodes, reach = np.unique(words, return_inverse=True)[1].astype(np.int64), 1
    places = np.arange(len(words))
    while reach < depth:
        step = min(reach, depth - reach)
        last = reach + step == depth
        here = begins if last else places[places + reach + step <= ends]
        pairs = nodes[here] * (len(words) + 1) + nodes[here + step]
        found = np.unique(pairs, return_inverse=True)[1]
        if last:
            return found
        nodes = np.zeros(len(words), np.int64)
        nodes[here], reach = found, reach + step
    return nodes[begins]


def _repeats(group: pa.Table) -> pa.Table:
    """``id, doc, start, stop``: the words of a group's repeats, all but the first place of each."""
    group = group.combine_chunks()
    lists = group["words"].chunk(0) if group["words"].num_chunks else group["words"].combine_chunks()
    offsets, passages = list_offsets(lists), group["passages"].to_numpy()
    owner = np.repeat(np.arange(len(passages)), passages)
    shift = np.arange(len(owner)) - running(passages)[owner]
    ends = np.repeat(offsets[1:], np.diff(offsets))
    node = deep_nodes(lists.flatten().to_numpy(), ends, offsets[owner] + shift)
    at, doc = group["at"].to_numpy()[owner] + shift, group["doc"].to_numpy()[owner]
    ids = group["id"].combine_chunks()
    order = np.lexsort((at, doc, ids.fill_null(0).to_numpy()[owner], group["missing"].to_numpy()[owner], node))
    lead = np.diff(node[order], prepend=-1) != 0
    leader = order[np.maximum.accumulate(np.where(lead, np.arange(len(order)), 0))]
    repeated = np.zeros(len(order), bool)
    repeated[order] = (doc[order] != doc[leader]) | (at[order] != at[leader])
    edge = np.diff(owner, prepend=-1) != 0
    heads = np.flatnonzero(repeated & (edge | ~np.concatenate([[False], repeated[:-1]])))
    tails = np.flatnonzero(repeated & np.append(edge[1:] | ~repeated[1:], True)) if len(repeated) else heads
    return pa.table({"id": ids.take(pa.array(owner[heads])), "doc": doc[heads], "start": at[heads], "stop": at[tails] + DEPTH})


def _lengthened(pieces: DataFrame) -> DataFrame:
    """The repeats among prefixes that are too frequent for a group, by whole passages; equal ones are merged before the shuffle."""
    place = F.struct("missing", "id", "doc", (F.col("at") + F.col("shift")).alias("start"))
    passages = pieces.withColumn("shift", F.explode(F.sequence(F.lit(0).cast("long"), F.col("passages") - 1))).select(
        F.expr(f"slice(words, int(shift) + 1, {DEPTH})").alias("passage"), place.alias("place")
    )
    first = written(passages.groupBy("passage").agg(F.min("place").alias("first"), F.count("*").alias("places")).where("places > 1"), "first-places")
    later = passages.join(first, "passage").where("place != first")
    return later.select("place.id", "place.doc", "place.start", (F.col("place.start") + DEPTH).alias("stop"))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``id, doc, start, stop``: runs of words that repeat an earlier passage, for documents ``doc, text, id``."""
    named = docs.select("doc", "text").mapInArrow(_prefixes, "prefix bigint, docs array<bigint>")
    often = named.withColumn("places", F.sum(F.size("docs")).over(Window.partitionBy("prefix"))).where("places > 1")
    hits = often.select("prefix", F.explode("docs").alias("doc")).groupBy("doc").agg(F.collect_set("prefix").alias("prefixes"))
    schema = "prefix bigint, missing boolean, id bigint, doc bigint, at bigint, passages bigint, words array<int>"
    pieces = written(docs.join(hits, "doc").select("doc", "text", "id", "prefixes").mapInArrow(_pieces, schema), "pieces")
    known = pieces.where("size(words) = 0").select(
        "id", "doc", F.col("at").alias("start"), (F.col("at") + F.col("passages") + DEPTH - 1).alias("stop")
    )
    worded = pieces.where("size(words) > 0")
    sizes = worded.groupBy("prefix").count()
    # At most one row for every GROUP pieces.
    frequent = written(sizes.where(F.col("count") > GROUP).select("prefix"), "frequent-prefixes")
    groups = max(1, -(-worded.count() // GROUP))
    grouped = (
        worded.join(F.broadcast(frequent), "prefix", "left_anti")
        .groupBy(F.pmod(F.xxhash64("prefix"), F.lit(groups)).alias("group"))
        .applyInArrow(_repeats, "id bigint, doc bigint, start bigint, stop bigint")
    )
    return known.unionByName(grouped).unionByName(_lengthened(worded.join(F.broadcast(frequent), "prefix", "left_semi")))


def drop_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` without words that belong to a passage of ``DEPTH`` words standing earlier; adds ``n_words`` and ``n_removed``.

    Earlier is a smaller whole-number id (null ids come last; rows with the same
    id follow a hash of their text), or an earlier place in the same text. Equal rows
    count as one document and all keep the same words. What is left of each
    text is its words joined by one space; null and empty texts give empty ones.
    Words are parted by ASCII white space and compared by hashes.
    """
    text, key = F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.col(id_col).cast("long")
    keyed = df.withColumn("_id", key).withColumn("_doc", F.xxhash64(key, text))
    docs = df.select(F.xxhash64(key, text).alias("doc"), text.alias("text"), key.alias("id"))
    runs = repeated_runs(docs).groupBy(F.col("id").alias("_run_id"), F.col("doc").alias("_run_doc")).agg(
        F.collect_list("start").alias("_starts"), F.collect_list("stop").alias("_stops")
    )
    joined = keyed.join(runs, (F.col("_doc") == F.col("_run_doc")) & F.col("_id").eqNullSafe(F.col("_run_id")), "left")

    @F.arrow_udf("text string, n_words bigint, n_removed bigint")
    def left(texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        found = []
        for text, start, stop in zip(texts, starts, stops):
            words = (text.as_py() or "").encode().split()
            if not start.is_valid:
                found.append((b" ".join(words), len(words), 0))
                continue
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, start.values.to_numpy(), 1)
            np.add.at(edges, stop.values.to_numpy(), -1)
            kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
            found.append((b" ".join([words[k] for k in kept]), len(words), len(words) - len(kept)))
        columns = list(zip(*found)) or [[], [], []]
        kinds = (pa.binary(), pa.int64(), pa.int64())
        text, total, removed = (pa.array(c, k) for c, k in zip(columns, kinds))
        return pa.StructArray.from_arrays([text.cast(pa.string()), total, removed], ["text", "n_words", "n_removed"])

    done = joined.withColumn("_left", left(text, "_starts", "_stops"))
    added = {text_col: F.col("_left.text"), "n_words": F.col("_left.n_words"), "n_removed": F.col("_left.n_removed")}
    return done.select(replacing(df, added))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document after passages that other documents hold already are cut, as counts and a digest."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_passages(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
