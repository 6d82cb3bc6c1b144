"""Classifiers, language models, scans and searches, on small made-up rows and held-out documents."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import crossentropy, languages, licences, neighbours, quality, urls


def test_languages_of_held_out_documents(spark, sf_mid):
    documents = spark.read.parquet(f"{sf_mid}/documents.parquet")
    found = languages.document_languages(spark, sf_mid).where("held_out").join(documents.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_a_mixed_text_has_both_languages(spark):
    english, german = "the house and the garden with that thing ", "das haus und der garten mit einem ding "
    learned = spark.createDataFrame([(english * 9, "en"), (german * 9, "de"), ("x", None), (None, "de")], "text string, lang string")
    known = languages.learn_languages(learned)
    mixed = spark.createDataFrame([(english * 6 + german * 3,), (english * 5,)], "text string")
    both, alone = languages.identify_languages(mixed, known).collect()
    assert both.lang_pred == "en" and sorted(both.lang_set) == ["de", "en"] and 0.5 < both.lang_share < 0.8
    assert alone.lang_set == ["en"] and alone.lang_share > 0.9 and alone.lang_gain > 0


def test_languages_of_odd_rows(odd_documents, no_documents):
    found = languages.identify_languages(odd_documents, languages.learn_languages(odd_documents)).collect()
    letterless = {"", "  ", "\n\t", "12345 67890", "?!… —", None}
    assert all((r.lang_pred == "und") == (r.text in letterless or r.text.startswith("😀")) for r in found)
    assert all(0 <= r.lang_share <= 1 for r in found)
    unknown = languages.identify_languages(odd_documents, languages.learn_languages(no_documents))
    assert {r.lang_pred for r in unknown.collect()} == {"und"}


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = quality.document_quality(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = found.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("share")).collect()
    assert all(r.share > 0.85 for r in right)


def test_quality_of_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(4, 1), (5, 0), (6, 1), (9, 0), (None, 1), (7, None)], "doc_id long, quality int")
    net = quality.learn_quality(odd_documents, labels)
    assert all(0 <= r.quality_score <= 1 for r in quality.score_quality(odd_documents, net).collect())
    constant = quality.learn_quality(no_documents, labels)
    assert quality.score_quality(odd_documents, constant).where("quality_score = 0.5").count() == odd_documents.count()
    assert quality.score_quality(no_documents, net).count() == 0


def test_quality_learns_within_a_bound_of_bytes(spark):
    rows = [(i, ["good words here ", "$$$ ## "][i % 2] * (1 + i // 2), i % 2) for i in range(20)] + [(20, "x" * 3_000_000, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    bounded = quality.learn_quality(df, df, most_bytes=2000)
    fitting = quality.learn_quality(df.where("doc_id < 20"), df.where("doc_id < 20"), most_bytes=2000)
    assert np.array_equal(bounded.filters, fitting.filters)


def test_the_whole_text_counts_for_quality():
    import pyarrow as pa

    rows, counts = quality.chunks(pa.array(["x" * 1000, "", "ab"], pa.large_string()))
    assert counts.tolist() == [7, 1, 1] and (rows[6] == ord("x")).sum() == 1000 - 6 * 128 and rows[7].sum() == 0


def test_a_leading_byte_hardly_moves_the_quality():
    import pyarrow as pa

    # Made-up texts: good ones have words, bad ones signs.
    rng = np.random.default_rng(3)
    make = lambda words: " ".join(rng.choice(words, 12))
    texts = [make([["garden", "river", "house", "tree"], ["$$$", "win!!", "###", "%%"]][i % 2]) for i in range(200)]
    net = quality.fit_network(texts, np.arange(200) % 2 == 0)
    plain, moved = (net.scores(pa.array([start + t for t in texts], pa.large_string())) for start in ("", " "))
    inner = net.answers(quality.chunks(pa.array(texts, pa.large_string()))[0]).max(axis=1)
    later = net.answers(quality.chunks(pa.array([" " + t for t in texts], pa.large_string()))[0]).max(axis=1)
    assert np.abs(plain - moved).max() < 0.05 and (later >= inner - 1e-4).mean() > 0.95


def plain_losses(rows, order):
    """Losses of ``(id, text, wanted)`` rows by counting tuples of words, each row without its own counts."""
    def grams(text):
        words = [""] * (order - 1) + (text or "").split()
        return [tuple(words[i - order + 1 : i + 1]) for i in range(order - 1, len(words))]

    found = {}
    for i, text, _ in rows:
        means = []
        for only_wanted in (True, False):
            others = [g for j, t, w in rows if j != i and (w or not only_wanted) for g in grams(t)]
            full, history = Counter(others), Counter(g[:-1] for g in others)
            seen = [(full[g] + 1 / crossentropy.VOCABULARY) / (history[g[:-1]] + 1) for g in grams(text)]
            means.append(-sum(map(math.log, seen)) / max(1, len(seen)))
        found[i] = (len(grams(text)), *means)
    return found


@pytest.mark.parametrize("order", [1, 2, 3])
@pytest.mark.parametrize("shard_bytes", [100, 1 << 20])
def test_losses_equal_those_of_counted_words(spark, monkeypatch, order, shard_bytes):
    monkeypatch.setattr(crossentropy, "SHARD_BYTES", shard_bytes)
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(list("abcdefé"), rng.integers(1, 40))), bool(i % 3 == 0)) for i in range(40)]
    rows += [(50, rows[1][1], None), (51, None, None), (52, "", True), (53, " \n", False)]
    df = spark.createDataFrame(rows, "doc_id long, text string, wanted boolean").repartition(3)
    found = {r[0]: r for r in crossentropy.loss_differences(df, df.where("wanted"), order=order).collect()}
    wanted = plain_losses(rows, order)
    assert found.keys() == wanted.keys()
    for i, (n, target, background) in wanted.items():
        assert found[i].n_tokens == n
        assert np.allclose(found[i][2:], [target, background, target - background], atol=1e-4)


def test_losses_of_odd_rows(odd_documents, no_documents):
    assert crossentropy.loss_differences(odd_documents, odd_documents).count() == odd_documents.count()
    known = odd_documents.where("doc_id is not null")
    assert all(r.difference == 0 for r in crossentropy.loss_differences(known, odd_documents).collect())
    assert crossentropy.loss_differences(no_documents, odd_documents).count() == 0


def test_licences(spark):
    cases = {
        "MIT License, mit license": (4, 2, 0, 2, "mit", "mit"),
        "Licensed under the Apache License, Version 2.0 or later": (10, 1, 3, 3, "apache", "apache,apache-2.0"),
        "the gnu lesser general public license v2 1": (8, 1, 3, 3, "gpl", "gpl,lgpl-2.1"),
        "GNU Lesser General Public License version 2.1": (8, 1, 2, 2, "gpl", "gpl,lgpl-2.1"),
        "SPDX-License-Identifier: BSD-3-Clause": (6, 0, None, None, "", "bsd-3-clause"),
        "É mit\nlicense É mit licenses": (6, 1, 1, 1, "mit", "mit"),
        "nothing of that kind": (4, 0, None, None, "", ""),
    }
    found = licences.scan_licences(spark.createDataFrame([(t,) for t in cases], "text string"))
    columns = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    assert {r.text: tuple(r[c] for c in columns) for r in found.collect()} == cases


def test_licences_by_identifier_and_by_sentence(spark):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted"
    cases = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl,gpl-3.0",
        "Released under the MIT License.": "mit",
        "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
        "It is GPL-3.0 code": "gpl-3.0", "a GPLv3 library": "gpl-3.0", "LGPL v2.1+": "lgpl-2.1", "Beerware License": "beerware",
        "the Expat licence": "mit", "License: MIT": "mit", "Released under ISC": "isc", "3-clause BSD license": "bsd-3-clause",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa-4.0",
        f"{grant} and associated documentation files": "mit",
        f"{grant}, associated documentation and/or data": "upl-1.0",
        f"{bsd}.": "bsd",
        f"{bsd} provided that: 1. x. Neither the name of y may be used to endorse or promote products": "bsd-3-clause",
        "GNU General Public License as published by the Free Software Foundation, either version 2 of the License": "gpl,gpl-2.0",
        "Fahrt mit 0 Fehlern, EPL 2-0, zlib and MIT": "",
    }
    for label, *_ in licences.LICENSES:
        cases |= {f"SPDX-License-Identifier: {label}": label, f"It is available under {label.upper()}.": label}
    found = licences.scan_licences(spark.createDataFrame([(t,) for t in cases], "text string"))
    assert {r.text: r.labels for r in found.collect()} == cases


def test_licences_of_a_long_text_of_mentions(spark):
    """Made up for the test: a megabyte of mentions, with others where scanned pieces meet."""
    filler = "word " * ((licences.PIECE - 60) // 5)
    apart = "".join(filler + " " * (k % 3) + "x" * k + " licensed under the gnu lesser general public license v2.1 or " for k in range(0, 60, 7))
    rows = [("license: mit, " * 75_000,), (apart,), (apart.replace("lesser ", ""),)]
    many, lesser, plain = licences.scan_licences(spark.createDataFrame(rows, "text string")).collect()
    assert (many.labels, many.n_words, many.n_base) == ("mit", 150_000, 74_999)
    assert (lesser.labels, lesser.score) == ("gpl,lgpl-2.1", 0.95) and plain.labels == "gpl,gpl-2.0"


def test_licences_of_odd_rows(odd_documents, no_documents):
    found = licences.scan_licences(odd_documents)
    assert found.columns.count("score") == 1 and found.where("labels = '' and score = 0").count() == odd_documents.count()
    assert found.where("text is null").first().n_words == 0 and licences.scan_licences(no_documents).count() == 0


def test_url_rules_and_classifier(spark):
    cases = {
        "http://a.example.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://A.net/de": ("a.net", "/de", "net/", "block"),
        "https://planet/x": ("planet", "/x", None, "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "http://x.org/fr/a#b/?": ("x.org", "/fr/a", "org/fr/", "allow"),
        "http://free-casino.example.com/en/9": ("free-casino.example.com", "/en/9", None, "block"),
        "http://shop.example.org/online-casino/win": ("shop.example.org", "/online-casino/win", None, "block"),
        "http://shop.example.org/garden/roses": ("shop.example.org", "/garden/roses", None, "allow"),
        "ftp": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://h?a://b/c": ("h", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "mine") for u in cases], "url string, host string")
    found = urls.judge_urls(df, urls.learn_urls(spark)).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == cases


def test_nearest_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(1500, 24)) + 3 * rng.integers(0, 2, (1500, 1)), 3)
    vectors[100:400] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5100, []), (5200, [0.0] * 24), (5300, [math.nan] * 24), (5400, [None] * 24), (5500, [1.0]), (None, [1.0] * 24), (5600, [math.inf] * 24)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(5)
    found = neighbours.nearest_vectors(df, F.col("vec_id") % 50 == 0).collect()
    hit = 0
    for q in range(0, 1500, 50):
        distance = np.linalg.norm(vectors - vectors[q], axis=1)
        order = [i for i in np.lexsort((np.arange(1500), distance)) if i != q][:10]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [(r.score, r.vec_id) for r in own] == sorted((r.score, r.vec_id) for r in own)
        assert np.allclose([r.score for r in own], distance[[r.vec_id for r in own]], atol=1e-12)
        hit += len({r.vec_id for r in own} & set(order))
    assert len(found) == 300 and hit >= 0.9 * 300


def test_outliers_have_all_their_neighbours(spark):
    rng = np.random.default_rng(4)
    dense = np.repeat(rng.normal(size=(20, 16)) * 10, 50, axis=0) + rng.normal(size=(1000, 16)) / 100
    far = rng.normal(size=(5, 16)) * 1000
    rows = [(i, v.tolist()) for i, v in enumerate(np.concatenate([dense, far]))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(df, F.col("vec_id") >= 995).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == dict.fromkeys(range(995, 1005), 10)


@pytest.mark.parametrize("scale", [1, 100, 10_000])
def test_equal_vectors_find_each_other(spark, scale):
    vectors = np.repeat(np.random.default_rng(6).normal(size=(40, 32)) * scale, 40, axis=0)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(df, F.col("vec_id") % 40 == 0).collect()
    assert len(found) == 400 and all(r.score == 0 and r.vec_id // 40 == r.query_id // 40 for r in found)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = neighbours.nearest_vectors(few, F.col("vec_id") < 2).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 1), (0, 2), (1, 2), (1, 0)]
    assert neighbours.nearest_vectors(few.where("false"), F.lit(True)).count() == 0
