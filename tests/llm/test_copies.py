"""Exact and near copies against brute force."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from fleetlens.llm.bitfilter import BitFilter, without
from fleetlens.llm.components import components
from fleetlens.llm.exact import drop_repeats, repeated_texts
from fleetlens.llm.near import banding, drop_similar, similar_texts


def digest(text):
    return hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", text or "").encode()).hexdigest()


def test_repeated_texts(odd_documents, no_documents):
    groups = {}
    for row in odd_documents.collect():
        groups.setdefault(digest(row.text), []).append(row.doc_id)
    found = {}
    for row in repeated_texts(odd_documents).collect():
        found.setdefault(row.text_sha256, []).append(row)
    assert {k: sorted(map(str, v)) for k, v in groups.items()} == {k: sorted(str(r.doc_id) for r in v) for k, v in found.items()}
    for key, rows in found.items():
        least = min((i for i in groups[key] if i is not None), default=None)
        assert {(r.keep_id, r.group_size) for r in rows} == {(least, len(rows))}
        assert [r.doc_id for r in rows if r.kept] == [least]
    assert repeated_texts(no_documents).count() == 0


def test_parts_of_a_table_find_the_same_repeats(odd_documents):
    whole, parted = (sorted(map(str, repeated_texts(odd_documents, part_rows=n).select("keep_id", "group_size", "text_sha256").collect())) for n in (1000, 7))
    assert whole == parted


def test_drop_repeats_keeps_rows_whole(odd_documents, no_documents):
    kept = drop_repeats(odd_documents)
    expected = sorted(str(r.doc_id) for r in repeated_texts(odd_documents).where("kept").collect())
    assert kept.columns == odd_documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == expected
    assert drop_repeats(no_documents).count() == 0


def shingles(text, width=5):
    words = re.findall("[^ \t-\r]+", text or "")
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute(rows):
    sets = [shingles(t) for _, t in rows]
    root, links = list(range(len(rows))), [0] * len(rows)
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), key), key)
    return sorted((key, least[find(i)], links[i]) for i, (key, _) in enumerate(rows))


def test_similar_texts_equal_brute_force(spark):
    pick = random.Random(5)
    rows = []
    for _ in range(25):
        words = [str(pick.randrange(500)) for _ in range(pick.randint(1, 150))]
        for _ in range(pick.choice([1, 2, 3, 20])):
            changed = [w if pick.random() > 0.006 else "new" for w in words]
            rows.append((len(rows), " ".join(changed)))
    found = similar_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert sorted(tuple(r) for r in found.collect()) == brute(rows)


def test_similar_texts_of_odd_rows(odd_documents, no_documents):
    found = similar_texts(odd_documents)
    assert found.count() == odd_documents.count()
    blank = found.join(odd_documents.where("trim(text) = ''").select("doc_id"), "doc_id").collect()
    assert blank and all(r.class_id == r.doc_id and r.n_links == 0 for r in blank)
    kept = drop_similar(odd_documents)
    assert kept.columns == odd_documents.columns and kept.where("text = 'the same text twice'").count() == 1
    assert similar_texts(no_documents).count() == 0


def test_banding_reaches_its_recall():
    for similarity in (0.5, 0.8, 0.95):
        bands, rows = banding(similarity, 0.99)
        assert 1 - (1 - similarity**rows) ** bands >= 0.99


def test_bit_filter_misses_nothing(spark):
    rows = spark.range(3000).select((F.col("id") % 1000).alias("n"), F.xxhash64(F.col("id") % 2000).alias("hash"))
    found = rows.withColumn("held", BitFilter(rows, "hash", least=2).may_hold("hash"))
    often = {r.hash for r in rows.groupBy("hash").count().where("count > 1").collect()}
    held = {r.hash for r in found.where("held").select("hash").distinct().collect()}
    assert often <= held and len(held) < len(often) + 300
    assert {r.n for r in without(rows, "n", rows.where("n < 990").select("n")).collect()} == set(range(990, 1000))


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 130)] + [(129, 99), (200, 200)]
    found = {r.node: r.root for r in components(spark.createDataFrame(path + star, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 99 for i in range(99, 130)}
