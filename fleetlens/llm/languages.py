"""Language identification for texts that may mix languages.

Every word has a likelihood under each known language, from the byte trigrams
that it is made of. Expectation-maximisation over a document's words estimates
which share of them each language wrote. The document's languages are the set
with the best penalised likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.shingles import raw_bytes
from fleetlens.llm.tables import replacing, running, text_slices

SLOTS = 1 << 18
MIX = np.uint32(0x9E3779B1)
#: Labelled texts of each language that a fit learns from, at most; bytes of text read at once.
FIT_ROWS, READ = 3000, 1 << 19
ROUNDS = 8
#: What a further language must gain in log-likelihood: times the logarithm of the number of words, and times its root.
COST, COST_ROOT = 2.0, 0.2
UNKNOWN = "und"


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all words, where each word's begin, and the number of words per text.

    Words are runs of ASCII letters and other bytes above 127, in lower case,
    with one space on either side.
    """
    raw, ends = raw_bytes(pc.utf8_lower(texts))
    if not len(raw):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
    letter = (raw >= 128) | ((raw >= 97) & (raw <= 122))
    edge = np.zeros(len(raw) + 1, bool)
    edge[ends] = True
    first = letter & (np.append(True, ~letter[:-1]) | edge[:-1])
    last = letter & (np.append(~letter[1:], True) | edge[1:])
    at = np.flatnonzero(letter)
    before = np.where(first[at], 32, raw[at - 1]).astype(np.uint32)
    after = np.where(last[at], 32, raw[(at + 1) % len(raw)]).astype(np.uint32)
    grams = ((before << np.uint32(16) | raw[at].astype(np.uint32) << np.uint32(8) | after) * MIX) >> np.uint32(14)
    starts = np.flatnonzero(first)
    return grams, np.flatnonzero(first[at]), np.diff(np.searchsorted(starts, ends))


@dataclass
class Languages:
    names: list[str]
    table: np.ndarray  # (SLOTS, languages): log-probability of each hashed trigram

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's share of every language, which languages it is written in, and how well they explain it."""
        grams, starts, counts = trigrams(texts)
        shares = np.zeros((len(counts), len(self.names)))
        chosen, gain = np.zeros(shares.shape, bool), np.zeros(len(counts))
        full = counts > 0
        if not full.any() or not self.names:
            return shares, chosen, gain
        words = np.add.reduceat(self.table.take(grams, axis=0), starts)
        heads = (np.cumsum(counts) - counts)[full]
        per_text, number = counts[full], np.repeat(np.arange(full.sum()), counts[full])
        top = words.max(axis=1, keepdims=True)
        likely = np.exp(words - top)
        everything = np.ones((len(per_text), len(self.names)), bool)
        all_shares, fit = self._mix(likely, heads, per_text, number, everything)
        order = np.argsort(-all_shares, axis=1)
        rank = np.argsort(order, axis=1)
        best, value = rank < 1, np.full(len(per_text), -np.inf)
        for size in range(1, len(self.names) + 1):
            allowed = rank < size
            own = self._mix(likely, heads, per_text, number, allowed)[1]
            own -= (size - 1) * (COST * np.log(per_text + 1) + COST_ROOT * per_text**0.5)
            better = own > value
            value = np.where(better, own, value)
            best = np.where(better[:, None], allowed, best)
        shares[full], chosen[full] = all_shares, best
        lengths = np.add.reduceat(np.diff(np.append(starts, len(grams))), heads)
        gain[full] = (fit + np.add.reduceat(top[:, 0], heads)) / lengths + np.log(SLOTS)
        return shares, chosen, gain

    def _mix(self, likely, heads, per_text, number, allowed) -> tuple[np.ndarray, np.ndarray]:
        """The shares of the allowed languages that fit each text's words best, and their log-likelihood."""
        shares = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(ROUNDS if allowed.sum(axis=1).max() > 1 else 0):
            joint = likely * shares[number]
            joint /= joint.sum(axis=1, keepdims=True) + 1e-30
            shares = np.add.reduceat(joint, heads) / per_text[:, None]
        return shares, np.add.reduceat(np.log((likely * shares[number]).sum(axis=1) + 1e-30), heads)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = FIT_ROWS) -> Languages:
    """Learn trigram probabilities from whole texts with a known language, about ``most`` of each, chosen by hash.

    Texts without a language are left out. Without any labelled text no language is known.
    """
    known = labelled.where(F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")
    )
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    names = sorted(sizes)
    if not names:
        return Languages([], np.zeros((SLOTS, 0), np.float32))
    limits = F.create_map(*[F.lit(x) for n in names for x in (n, most / sizes[n])])
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(names), SLOTS), np.int64)
        for rows, texts in text_slices(batches, text=0, limit=READ):
            grams, starts, counts = trigrams(texts)
            lang = np.array([names.index(n) for n in rows.column(1).to_pylist()])
            per_text = np.diff(np.append(starts, len(grams))[running(counts)])
            cells = np.repeat(lang, per_text) * SLOTS + grams
            seen += np.bincount(cells, minlength=seen.size).reshape(seen.shape)
        lang, slot = np.nonzero(seen)
        yield pa.RecordBatch.from_pydict({"lang": lang, "slot": slot, "n": seen[lang, slot]})

    counted = known.where(chance < limits[F.col("lang")]).mapInArrow(count, "lang bigint, slot bigint, n bigint")
    table = np.full((SLOTS, len(names)), 0.5)
    totals = counted.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    table[totals["slot"].to_numpy(), totals["lang"].to_numpy()] += totals["n"].to_numpy()
    return Languages(names, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify_languages(df: DataFrame, known: Languages, text_col: str = "text") -> DataFrame:
    """``df`` with ``lang_pred``, its share of the words ``lang_share``, ``lang_set`` and ``lang_gain``.

    ``lang_set`` has all languages of the text. ``lang_gain`` tells by how much
    the known languages explain each trigram better than chance; below 0 the text
    is in none of them. Null texts and texts without a letter are ``und`` with
    share and gain 0 and an empty set.
    """
    shared = df.sparkSession.sparkContext.broadcast(known)

    @F.arrow_udf("lang_pred string, lang_share double, lang_set array<string>, lang_gain double")
    def identify(text: pa.Array) -> pa.Array:
        names = np.array([*shared.value.names, UNKNOWN], object)
        kinds = {"lang_pred": pa.string(), "lang_share": pa.float64(), "lang_set": pa.list_(pa.string()), "lang_gain": pa.float64()}
        found = [pa.array([], pa.struct(kinds.items()))]
        for _, texts in text_slices([pa.RecordBatch.from_arrays([text], ["text"])], text=0, limit=READ):
            shares, chosen, gain = shared.value.identify(texts)
            letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            known_text = letters & chosen.any(axis=1)
            best = shares.argmax(axis=1) if len(names) > 1 else np.zeros(len(texts), int)
            columns = {
                "lang_pred": names[np.where(known_text, best, -1)],
                "lang_share": np.where(known_text, np.minimum(shares.max(axis=1, initial=0), 1), 0.0),
                "lang_set": [list(names[:-1][c]) if k else [] for c, k in zip(chosen, known_text)],
                "lang_gain": np.where(known_text, gain, 0.0),
            }
            found.append(pa.StructArray.from_arrays([pa.array(columns[n], k) for n, k in kinds.items()], list(kinds)))
        return pa.concat_arrays(found)

    found = F.col("_languages")
    return df.withColumn("_languages", identify(F.col(text_col).cast("string"))).select(
        replacing(df, {name: found[name] for name in ("lang_pred", "lang_share", "lang_set", "lang_gain")})
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify every document's language; a quarter of the ids is kept from learning, to measure on."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    known = learn_languages(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", "text"), known).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_share").alias("score"), "lang_set"
    )
