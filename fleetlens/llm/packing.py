"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents become token pieces of at most one sequence. Every partition packs
its pieces by best fit, longest first. Nearly full sequences are final; the
others go on as items that keep their pieces together, meet those of other
partitions, and are packed again. As full sequences leave, fewer groups meet in each round, until
one group is left or no more items fit together.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.merging import PairTable, merge_words
from fleetlens.llm.pieces import shipped
from fleetlens.llm.tables import joined_text, list_offsets, running, text_slices, written

MODEL = "word_bpe_49k.json"
SEQUENCE = 4096
END = 1
#: A sequence with at most this share of free room is final at once.
SPARE = 1 / 512
#: Items that one task packs together.
GROUP = 50_000


class WordBpe:
    """Encoder of a lower-casing byte-level BPE vocabulary with word-end marks (a ``tokenizers`` JSON file)."""

    #: The vocabulary's split pattern, and the mark between words.
    PARTS = regex.compile(r"\x00|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}\x00]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        model = json.loads(Path(path).read_text())["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.library = Tokenizer.from_file(path)
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = [b for b in range(256) if b not in shown]
        signs = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.inner = np.array([vocab[signs[b]] for b in range(256)], np.int32)
        self.last = np.array([vocab[signs[b] + end] for b in range(256)], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.pairs = PairTable(*np.array([(vocab[a], vocab[b], i, vocab[a + b]) for i, (a, b) in enumerate(pairs)]).T)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and their number per text."""
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        ids, counts = self._words(coded.dictionary)
        indices = coded.indices
        flat = pa.LargeListArray.from_arrays(running(counts), pa.array(ids)).take(indices).flatten().to_numpy()
        return flat, np.diff(running(counts[indices.to_numpy()])[list_offsets(words)])

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts without spaces; those with special tokens or NUL go through the library."""
        odd = np.flatnonzero(pc.match_substring_regex(words, r"\x00|<\|").to_numpy(zero_copy_only=False))
        kept = words
        if len(odd):
            strings = words.to_pylist()
            kept = pa.array(["" if i in set(odd.tolist()) else w for i, w in enumerate(strings)], pa.large_string())
        joined = joined_text(kept, "\0")
        plain = unicodedata.normalize("NFC", joined).replace("Σ", "σ").lower()
        parts = pa.array(self.PARTS.findall(plain), pa.large_string()).dictionary_encode()
        marks = pc.equal(parts.dictionary, "\0").to_numpy(zero_copy_only=False)
        ids, counts = self._parts(parts.dictionary)
        counts[marks] = 0
        lists = pa.LargeListArray.from_arrays(running(counts), pa.array(ids))
        indices = parts.indices.to_numpy()
        word = np.cumsum(marks[indices])
        flat = lists.take(parts.indices).flatten().to_numpy()
        per_word = np.bincount(word, weights=counts[indices], minlength=len(words)).astype(np.int64)
        if len(odd):
            runs = np.split(flat, np.cumsum(per_word)[:-1])
            for i in odd:
                runs[i] = np.array(self.library.encode(strings[i], add_special_tokens=False).ids, np.int32)
            flat, per_word = np.concatenate(runs), np.array([len(r) for r in runs], np.int64)
        return flat, per_word

    def _parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of parts that are merged on their own; the mark between words gives none."""
        raw = np.frombuffer(joined_text(parts, "").encode(), np.uint8)
        lengths = pc.binary_length(parts).to_numpy()
        symbols = self.inner[raw]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[raw[ends]]
        real = raw != 0
        ids, merged = merge_words(symbols[real], lengths[raw[ends] != 0], self.pairs)
        counts = np.zeros(len(parts), np.int64)
        counts[raw[ends] != 0] = merged
        return ids, counts


@functools.lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def best_fit(lengths: Iterable[int], size: int) -> list[list[int]]:
    """Put items into bins of ``size``, longest first, each into the fullest bin with room; lists of item numbers."""
    bins: list[list[int]] = []
    open_bins: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0
    lengths = np.asarray(lengths)
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            into = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, into = size, len(bins)
            bins.append([])
        bins[into].append(item)
        left = room - length
        if left:
            open_bins[left].append(into)
            rooms |= 1 << left
    return bins


def _bins(sizes: np.ndarray, members: list[list[dict]], kind: pa.DataType, size: int) -> pa.RecordBatch:
    """One row per packed sequence: its fill, all its pieces in order, and where each begins."""
    packed = best_fit(sizes, size)
    pieces = [[piece for item in b for piece in members[item]] for b in packed]
    return pa.RecordBatch.from_pydict({
        "fill": pa.array([int(sizes[b].sum()) for b in packed], pa.int32()),
        "pieces": pa.array(pieces, kind),
        "offsets": [running(np.array([p["length"] for p in row]))[:-1] for row in pieces],
    })


def token_pieces(
    df: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE,
    with_ids: bool = False,
) -> DataFrame:
    """The token pieces of each document: ``id, piece, start, length, ids_crc32`` and, if asked, ``ids``.

    A document's tokens are its text's ids and one end id, so null and empty
    texts give that id alone. Only documents longer than ``size`` are cut.
    """
    name = shipped(df.sparkSession, model)
    source = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = word_bpe(SparkFiles.get(name))
        for rows, texts in text_slices(batches):
            ids, counts = own.encode(texts)
            ends = np.cumsum(counts)
            ids = np.insert(ids, ends, END).astype("<u4")
            counts = counts + 1
            per_text = -(-counts // size)
            doc = np.repeat(np.arange(len(counts)), per_text)
            piece = np.arange(len(doc)) - np.repeat(running(per_text)[:-1], per_text)
            start = piece * size
            length = np.minimum(counts[doc] - start, size)
            begins = running(counts)[:-1][doc] + start
            raw = memoryview(ids.tobytes())
            columns = {
                "id": rows.column(0).take(pa.array(doc)),
                "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()),
                "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(
                    [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begins, begins + length)], pa.int64()
                ),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(running(length).astype(np.int32), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return source.mapInArrow(pieces, schema + ", ids array<int>" * with_ids)


def pack(pieces: DataFrame, size: int = SEQUENCE, spare: float = SPARE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``size``.

    Every piece gets one place and the places of a sequence follow each other
    from 0. Which sequence a piece gets depends on how rows lie in partitions.
    """
    spark = pieces.sparkSession
    member = pieces.schema.simpleString()
    schema = f"fill int, pieces array<{member}>, offsets array<bigint>"
    full = size - int(size * spare)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            kind = pa.list_(pa.struct(batch.schema))
            yield _bins(batch.column("length").to_numpy(), [[r] for r in batch.to_pylist()], kind, size)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            members = batch.column("pieces")
            yield _bins(batch.column("fill").to_numpy(), members.to_pylist(), members.type, size)

    bins = written(pieces.mapInArrow(first, schema), "packed")
    final, rest = bins.where(F.col("fill") >= full), bins.where(F.col("fill") < full)
    count, before = rest.count(), None
    while count > 1 and (before is None or count < 0.98 * before):
        groups = -(-count // GROUP)
        bins = written(rest.repartition(groups).mapInArrow(again, schema), "packed")
        final, rest = final.unionByName(bins.where(F.col("fill") >= full)), bins.where(F.col("fill") < full)
        if groups == 1:
            break
        count, before = rest.count(), count
    return (
        final.unionByName(rest)
        .withColumn("sequence_id", F.monotonically_increasing_id())
        .select("sequence_id", F.explode(F.arrays_zip("pieces", "offsets")).alias("placed"))
        .select("placed.pieces.*", "sequence_id", F.col("placed.offsets").alias("offset"))
    )


def _gathered(batches: Iterator[pa.RecordBatch], rows: int = GROUP) -> Iterator[pa.RecordBatch]:
    """Join small batches, so that best fit sees up to ``rows`` items at once."""
    held, count = [], 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            held, count = [], 0
    if count:
        yield pa.Table.from_batches(held).combine_chunks().to_batches()[0]


def packed_documents(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Pack every document's tokens into training sequences: which piece goes to which place."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), model)


def pack_documents(documents: DataFrame, model: str | None = None) -> DataFrame:
    """Encode and pack whole texts; the pieces are written in between, so that no task holds an encoder and bins."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return pack(written(token_pieces(documents, model), "pieces")).withColumnRenamed("id", "doc_id")
