"""Encoding and packing against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm import packing, pieces
from fleetlens.llm.pieces import PieceCodec

PIECES = ["a", "b", "e", "  ", " ", "▁", "er", "th", "é", "==", "-", "\n", "1", "https", "A", "ß", "…", "0", "'s", "Σ", "<|endoftext|>"]


def random_texts(count: int, seed: int = 3) -> list[str]:
    pick = random.Random(seed)
    texts = ["".join(pick.choice(PIECES) for _ in range(pick.randint(0, 40))) for _ in range(count)]
    return [*texts, "a" * 5000, "ab" * 3000, "".join(pick.choice("acgt") for _ in range(9000))]


def split(ids, counts):
    return [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]


def test_pieces_equal_the_library(tokenizers):
    model = os.path.join(tokenizers, pieces.MODEL)
    library, own, texts = sentencepiece.SentencePieceProcessor(model_file=model), PieceCodec(model), random_texts(2000)
    ids, counts = own.encode(pa.array(texts, pa.large_string()))
    expected = library.encode(texts)
    assert split(ids, counts) == expected
    assert own.decode(ids, counts) == [library.decode(x) for x in expected]


def test_word_ids_equal_the_library(tokenizers):
    path = os.path.join(tokenizers, packing.MODEL)
    library, texts = Tokenizer.from_file(path), random_texts(2000)
    ids, counts = packing.WordBpe(path).encode(pa.array(texts, pa.large_string()))
    assert split(ids, counts) == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_odd_documents_are_encoded_and_decoded(spark, odd_documents, no_documents, tokenizers):
    model = os.path.join(tokenizers, pieces.MODEL)
    encoded = pieces.decode_ids(pieces.encode_texts(odd_documents, model), model)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    expected = sorted((r.doc_id is None, r.doc_id or 0, library.encode(r.text or ""), r.text or "") for r in odd_documents.collect())
    assert sorted((r.doc_id is None, r.doc_id or 0, r.ids, r.decoded) for r in encoded.collect()) == expected
    assert pieces.encode_texts(no_documents, model).count() == 0


def test_decoding_any_ids(spark, tokenizers):
    model = os.path.join(tokenizers, pieces.MODEL)
    broken = [[200, 201], [], None, [1, 2], [0], [263, 231, 134], [1, 259, 263], [1, 275, 2, 263]]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(broken)], "doc_id long, ids array<int>")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    found = [r.decoded for r in pieces.decode_ids(df, model).orderBy("doc_id").collect()]
    assert found == [library.decode(x or []) for x in broken]


def test_every_piece_is_packed_once_without_gaps(spark, odd_documents, no_documents, tokenizers):
    model = os.path.join(tokenizers, packing.MODEL)
    placed = packing.pack(packing.token_pieces(odd_documents, model, with_ids=True)).collect()
    library = Tokenizer.from_file(model)
    expected = []
    for row in odd_documents.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [1]
        for number, start in enumerate(range(0, len(ids), 4096)):
            expected.append((str(row.doc_id), number, start, ids[start : start + 4096]))
    assert sorted((str(r.id), r.piece, r.start, r.ids) for r in placed) == sorted(expected)
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids) for r in placed)
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in sequences.values():
        ends = [0] + [o + n for o, n in sorted(spans)]
        assert [o for o, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 4096
    assert packing.pack(packing.token_pieces(no_documents, model)).count() == 0


def test_packing_is_close_to_the_fewest_sequences(spark):
    lengths = spark.range(4000).repartition(16).select("id", (1 + F.pmod(F.hash("id"), F.lit(2500))).cast("long").alias("length"))
    total = lengths.agg(F.sum("length")).first()[0]
    assert packing.pack(lengths).select("sequence_id").distinct().count() <= 1.01 * total / 4096 + 1


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_best_fit_holds_every_item_once(lengths):
    bins = packing.best_fit(lengths, 50)
    assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
    assert all(sum(lengths[i] for i in b) <= 50 for b in bins)
    assert len(bins) <= 1 + 2 * sum(lengths) // 50
