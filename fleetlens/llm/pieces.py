"""SentencePiece BPE encoding and decoding of whole text columns.

Each distinct word of a slice of texts is encoded once, all of them together
by :func:`fleetlens.llm.merging.merge_words`; Arrow then gathers the words'
ids in text order. The model file decides everything: pieces, scores and the
bytes that stand in for unknown characters.
"""

from __future__ import annotations

import codecs
import functools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.merging import PairTable, merge_words
from fleetlens.llm.tables import joined_text, list_offsets, running, text_slices

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
#: Texts decoded at once.
DECODED = 500
#: Bytes of text encoded at once.
ENCODED = 4 << 20
#: Every space but the first of a run, and a space at the start or behind the escape itself.
INNER_SPACE = regex.compile(f"(?<=[ {SPACE}]) |^ ")

codecs.register_error("each_byte", lambda e: ("�", e.start + 1))


class PieceCodec:
    """Encoder and decoder of a SentencePiece BPE model with byte fallback and identity normalisation."""

    def __init__(self, model: str):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(Path(model).read_bytes())
        pieces = proto.pieces
        kinds = proto.SentencePiece
        normal = {p.piece: i for i, p in enumerate(pieces) if p.type == kinds.NORMAL}
        self.size = len(pieces)
        self.byte_ids = np.array([i for i, p in enumerate(pieces) if p.type == kinds.BYTE], np.int32)
        self.start = np.arange(0x110000, dtype=np.int32) + self.size
        for piece, i in normal.items():
            if len(piece) == 1:
                self.start[ord(piece)] = i
        _, ranks = np.unique([-p.score for p in pieces], return_inverse=True)
        symbol = lambda s: normal.get(s, int(self.start[ord(s)]) if len(s) == 1 else None)
        pairs = [
            (symbol(piece[:cut]), symbol(piece[cut:]), ranks[i], i)
            for piece, i in normal.items()
            for cut in range(1, len(piece))
        ]
        self.pairs = PairTable(*np.array([p for p in pairs if None not in p[:2]]).T)
        surface = {kinds.CONTROL: lambda p: b"", kinds.UNKNOWN: lambda p: proto.trainer_spec.unk_surface.encode(),
                   kinds.BYTE: lambda p: bytes([int(p[3:-1], 16)])}
        self.spaced = np.array([p.type == kinds.NORMAL and p.piece.startswith(SPACE) for p in pieces])
        self.silent = np.array([p.type == kinds.CONTROL for p in pieces])
        plain = lambda p: p.replace(SPACE, " ").encode()
        self.surfaces = pa.array([surface.get(p.type, plain)(p.piece) for p in pieces], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and their number per text."""
        spaced = pc.match_substring_regex(texts, f"^ |  |{SPACE} ").to_numpy(zero_copy_only=False)
        if spaced.any():
            texts = pa.array(
                [INNER_SPACE.sub(SPACE, t) if odd else t for t, odd in zip(texts.to_pylist(), spaced)],
                pa.large_string(),
            )
        words = pc.split_pattern(texts, " ")
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary
        points = np.frombuffer(joined_text(distinct, "").encode("utf-32-le"), np.uint32)
        lengths = pc.utf8_length(distinct).to_numpy() + 1
        heads = running(lengths)[:-1]
        symbols = np.empty(lengths.sum(), np.int32)
        inner = np.ones(len(symbols), bool)
        inner[heads] = False
        symbols[heads] = self.start[ord(SPACE)]
        symbols[inner] = self.start[points]
        ids, counts = merge_words(symbols, lengths, self.pairs)
        ids, counts = self._fall_back(ids, counts)
        indices = coded.indices
        lists = pa.LargeListArray.from_arrays(running(counts), pa.array(ids))
        per_word = running(counts[indices.to_numpy()])[list_offsets(words)]
        per_text = np.diff(per_word)
        blank = pc.equal(texts, "").to_numpy(zero_copy_only=False)
        flat = lists.take(indices).flatten().to_numpy()
        if blank.any():
            flat, per_text = flat[~np.repeat(blank, per_text)], np.where(blank, 0, per_text)
        return flat, per_text

    def _fall_back(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Characters without a piece become the pieces of their UTF-8 bytes."""
        unknown = ids >= self.size
        if not unknown.any():
            return ids, counts
        codes = ids[unknown] - self.size
        wide = np.ones(len(ids), np.int64)
        wide[unknown] = 1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)
        raw = codes.astype("<u4").tobytes().decode("utf-32-le").encode()
        counts = np.diff(running(wide)[running(counts)])
        ids = np.repeat(ids, wide)
        ids[np.repeat(unknown, wide)] = self.byte_ids[np.frombuffer(raw, np.uint8)]
        return ids, counts

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The text of each run of ids; the space that encoding puts in front is taken off."""
        silent = self.silent[ids]
        if silent.any():
            ids, counts = ids[~silent], counts - np.diff(running(silent)[running(counts)])
        taken = self.surfaces.take(pa.array(ids))
        ends = running(pc.binary_length(taken).to_numpy())[running(counts)]
        joined = b"".join(taken.to_pylist()) if taken.buffers()[2] is None else taken.buffers()[2].to_pybytes()
        first = np.zeros(len(counts), bool)
        filled = counts > 0
        first[filled] = self.spaced[ids[running(counts)[:-1][filled]]]
        return [joined[a + f : b].decode("utf-8", "each_byte") for a, b, f in zip(ends, ends[1:], first)]


@functools.lru_cache(maxsize=2)
def codec(model: str) -> PieceCodec:
    return PieceCodec(model)


def shipped(spark: SparkSession, path: str) -> str:
    """Send a local model file to the executors; returns the name they find it under."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(df: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``df``: its id and ``ids`` (array of int), the ids of the whole text.

    Null and empty texts give an empty array. ``model`` is a SentencePiece BPE
    model file on the driver. No begin or end ids, no sampling.
    """
    name = shipped(df.sparkSession, model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(SparkFiles.get(name))
        for rows, texts in text_slices(batches, limit=ENCODED):
            ids, counts = own.encode(texts)
            lists = pa.ListArray.from_arrays(running(counts).astype(np.int32), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([rows.column(0), lists], ["id", "ids"])

    source = df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(df: DataFrame, model: str, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """``df`` with the text of each array of ids in ``out``.

    A null array gives an empty text. Bytes that form no character become U+FFFD each.
    """
    name = shipped(df.sparkSession, model)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        found = [pa.array([], pa.string())]
        for at in range(0, len(lists), DECODED):
            part = lists.slice(at, DECODED)
            counts = pc.fill_null(pc.list_value_length(part), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            found.append(pa.array(codec(SparkFiles.get(name)).decode(part.flatten().to_numpy(), counts), pa.string()))
        return pa.concat_arrays(found)

    return df.withColumn(out, decode(F.col(ids_col)))


def piece_digests(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and report the number of ids and a digest of each.

    A changed digest shows a changed encoding without storing ids or texts.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), model)
    return decode_ids(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
