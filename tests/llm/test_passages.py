"""Removal of repeated passages against a plain version that compares all windows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import passages
from fleetlens.llm.passages import DEPTH, deep_nodes, documents_without_repeats, drop_repeated_passages


def plain(rows):
    """(id, text) to (words, removed words, kept text), window by window."""
    seen, out = set(), []
    for key, text in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - DEPTH + 1):
            window = tuple(words[i : i + DEPTH])
            if window in seen:
                gone[i : i + DEPTH] = [True] * DEPTH
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        out.append((key, len(words), sum(gone), kept))
    return sorted(out, key=str)


def found(df):
    return sorted((tuple(r) for r in drop_repeated_passages(df).select("doc_id", "n_words", "n_removed", "text").collect()), key=str)


@pytest.fixture(scope="module")
def shared_passages():
    """Texts made up for the test: passages of 15 to 60 words shared in whole and in part, repeated runs and copies."""
    rng = random.Random(4)
    word = lambda: rng.choice(["a", "b", "the", "ünï", "x1"]) if rng.random() < 0.5 else f"w{rng.randrange(3000)}"
    shared = [[word() for _ in range(rng.randrange(15, 60))] for _ in range(12)]
    rows = []
    for key in range(150):
        words = [word() for _ in range(rng.randrange(0, 50))]
        for _ in range(rng.randrange(0, 4)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage) // 2)
            words += passage[cut : len(passage) - rng.randrange(5)] + [word() for _ in range(rng.randrange(0, 8))]
        rows.append((key, rng.choice([" ", "\n", "  "]).join(words)))
    rows += [(200, rows[3][1]), (201, rows[3][1]), (202, "same " * 300), (203, "same " * 100), (204, None), (205, " "), (None, rows[5][1])]
    rng.shuffle(rows)
    return rows


def test_equals_comparing_all_windows(spark, shared_passages):
    df = spark.createDataFrame(shared_passages, "doc_id long, text string").repartition(5)
    assert found(df) == plain(shared_passages)


def test_frequent_prefixes_are_lengthened(spark, shared_passages, monkeypatch):
    monkeypatch.setattr(passages, "GROUP", 3)
    df = spark.createDataFrame(shared_passages, "doc_id long, text string").repartition(7)
    assert found(df) == plain(shared_passages)


def test_odd_documents(odd_documents, no_documents):
    left = drop_repeated_passages(odd_documents)
    assert set(left.columns) == {*odd_documents.columns, "n_words", "n_removed"}
    rows = left.collect()
    assert len(rows) == odd_documents.count()
    assert {r.n_removed for r in rows if r.n_words < DEPTH} == {0}
    long = [r for r in rows if r.n_words == 40_000]
    assert [(r.n_removed, r.text) for r in long] == [(39_999, "word")]
    assert drop_repeated_passages(no_documents).count() == 0


def test_equal_rows_stay_alike(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = found(spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string"))
    assert rows == [(1, 30, 0, text), (1, 30, 0, text), (2, 30, 30, "")]


def test_deep_nodes_are_equal_runs():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 2, 400)
    ends = np.repeat([100, 400], [100, 300])
    begins = np.flatnonzero(np.arange(400) + 6 <= ends)
    nodes = deep_nodes(words, ends, begins, 6)
    runs = [tuple(words[b : b + 6]) for b in begins]
    assert len(set(zip(nodes.tolist(), runs))) == len(set(runs)) == len(set(nodes.tolist()))


def test_documents(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect()]
    digests = documents_without_repeats(spark, sf_small)
    kept = spark.createDataFrame(plain(rows), "doc_id long, n_words long, n_removed long, text string")
    expected = kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256))
    assert sorted(digests.collect()) == sorted(expected.collect())
