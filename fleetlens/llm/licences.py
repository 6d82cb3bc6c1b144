"""License scans of whole texts with ordered signature rules, in SQL functions only.

Signatures are names of licences, their short identifiers, and sentences of licence texts that don't name themselves.

A text's words are put in lower case with single spaces between them. Signature
patterns whose keyword occurs are matched there. A match inside a longer one is
suppressed, and of equal places the rule that stands first wins.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.tables import replacing

#: Signs that part words: ASCII except digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that always count, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: What may stand between a name and its version, written ~ in the patterns below.
VERSION = "(?: licen[cs]e)?(?: ?v ?| version | ?)"

#: label, start of a word in every match of the name, name as a pattern over words, identifier as a pattern over words
LICENSES = [
    ("0bsd", "bsd", "(zero clause|0 clause) bsd|bsd zero clause", "0bsd"),
    ("afl-3.0", "academic", "academic free licen[cs]e~3 0", "afl~3( 0)?"),
    ("agpl-1.0", "affero", "affero general public licen[cs]e~1( 0)?", "agpl~1( 0)?( only| or later)?"),
    ("agpl-3.0", "affero", "(gnu )?affero general public licen[cs]e~3( 0)?", "agpl~3( 0)?( only| or later)?"),
    ("apache-1.1", "apache", "apache (software )?licen[cs]e~1 1", "apache~1 1"),
    ("apache-2.0", "apache", "apache (software )?licen[cs]e~2( 0)?", "apache~2 0"),
    ("artistic-1.0", "artistic", "artistic licen[cs]e~1 0", "artistic~1( 0)?"),
    ("artistic-2.0", "artistic", "artistic licen[cs]e~2 0", "artistic~2( 0)?"),
    ("beerware", "beer", "beer ?ware licen[cs]e", "beerware"),
    ("bsd-2-clause", "bsd", "(simplified|freebsd|2 clause|two clause) bsd|bsd (2|two) clause", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(new|modified|revised|3 clause|three clause) bsd|bsd (3|three) clause", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(original|old|4 clause|four clause) bsd|bsd (4|four) clause", "bsd 4 clause"),
    ("bsl-1.0", "boost", "boost software licen[cs]e~1( 0)?", "bsl~1( 0)?"),
    ("busl-1.1", "business", "business source licen[cs]e~1 1", "busl~1 1"),
    ("cc-by-3.0", "creative", "creative commons attribution 3 0", "cc by 3 0"),
    ("cc-by-4.0", "creative", "creative commons attribution 4 0", "cc by 4 0"),
    ("cc-by-nc-4.0", "creative", "creative commons attribution non ?commercial 4 0", "cc by nc 4 0"),
    ("cc-by-nc-nd-4.0", "creative", "creative commons attribution non ?commercial no ?deriv(ative)?s 4 0", "cc by nc nd 4 0"),
    ("cc-by-nc-sa-4.0", "creative", "creative commons attribution non ?commercial share ?alike 4 0", "cc by nc sa 4 0"),
    ("cc-by-nd-4.0", "creative", "creative commons attribution no ?deriv(ative)?s 4 0", "cc by nd 4 0"),
    ("cc-by-sa-3.0", "creative", "creative commons attribution share ?alike 3 0", "cc by sa 3 0"),
    ("cc-by-sa-4.0", "creative", "creative commons attribution share ?alike 4 0", "cc by sa 4 0"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?( universal)?", "cc0 1 0"),
    ("cddl-1.0", "distribution", "common development and distribution licen[cs]e~1 0", "cddl~1( 0)?"),
    ("cecill-2.1", "cecill", "cecill (free software )?licen[cs]e~2 1", "cecill~2 1"),
    ("cpl-1.0", "common", "common public licen[cs]e~1 0", "cpl~1( 0)?"),
    ("ecl-2.0", "educational", "educational community licen[cs]e~2 0", "ecl~2( 0)?"),
    ("epl-1.0", "eclipse", "eclipse public licen[cs]e~1( 0)?", "epl~1( 0)?"),
    ("epl-2.0", "eclipse", "eclipse public licen[cs]e~2( 0)?", "epl~2( 0)?"),
    ("eupl-1.2", "european", "european union public licen[cs]e~1 2", "eupl~1 2"),
    ("gfdl-1.3", "documentation", "(gnu )?free documentation licen[cs]e~1 3", "gfdl~1 3( only| or later)?"),
    ("gpl-1.0", "general", "(gnu )?general public licen[cs]e~1( 0)?", "gpl~1( 0)?( only| or later)?"),
    ("gpl-2.0", "general", "(gnu )?general public licen[cs]e~2( 0)?", "gpl~2( 0)?( only| or later)?"),
    ("gpl-3.0", "general", "(gnu )?general public licen[cs]e~3( 0)?", "gpl~3( 0)?( only| or later)?"),
    ("isc", "isc", "isc licen[cs]e", "isc"),
    ("lgpl-2.1", "lesser", "(gnu )?lesser general public licen[cs]e~2 1", "lgpl~2 1( only| or later)?"),
    ("lgpl-3.0", "lesser", "(gnu )?lesser general public licen[cs]e~3( 0)?", "lgpl~3( 0)?( only| or later)?"),
    ("mit", "licen", "(mit|expat) licen[cs]e", "mit"),
    ("mit-0", "mit", "mit no attribution( licen[cs]e)?", "mit 0"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e~1 1", "mpl~1 1"),
    ("mpl-2.0", "mozilla", "mozilla public licen[cs]e~2( 0)?", "mpl~2( 0)?"),
    ("ms-pl", "microsoft", "microsoft public licen[cs]e", "ms pl"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[cs]e", "ms rl"),
    ("odbl-1.0", "database", "open (data commons open )?database licen[cs]e~1( 0)?", "odbl~1( 0)?"),
    ("ofl-1.1", "font", "(sil )?open font licen[cs]e~1 1", "ofl~1 1"),
    ("osl-3.0", "open", "open software licen[cs]e~3 0", "osl~3( 0)?"),
    ("postgresql", "postgresql", "postgresql licen[cs]e", "postgresql"),
    ("psf-2.0", "python", "python software foundation licen[cs]e~2", "psf~2( 0)?"),
    ("sspl-1.0", "server", "server side public licen[cs]e~1", "sspl~1( 0)?"),
    ("unlicense", "unlicense", "(the )?unlicense", "unlicense"),
    ("upl-1.0", "universal", "universal permissive licen[cs]e~1 0", "upl~1( 0)?"),
    ("wtfpl", "wtfpl", "wtfpl(~2)?", "wtfpl"),
    ("zlib", "zlib", "zlib( libpng)? licen[cs]e", "zlib"),
]
#: Licences named without a version, as in LICENSES.
FAMILIES = [
    ("agpl", "affero", "(gnu )?affero general public licen[cs]e", "agpl"),
    ("apache", "apache", "apache (software )?licen[cs]e", "apache"),
    ("cc-by", "creative", "creative commons attribution", "cc by"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial", "cc by nc"),
    ("cc-by-nc-nd", "creative", "creative commons attribution non ?commercial no ?deriv(ative)?s", "cc by nc nd"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike", "cc by nc sa"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(ative)?s", "cc by nd"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike", "cc by sa"),
    ("bsd", "bsd", "bsd( style)? licen[cs]e", "bsd"),
    ("gpl", "general", "(gnu )?general public licen[cs]e", "gpl"),
    ("lgpl", "lesser", "(gnu )?lesser general public licen[cs]e", "lgpl"),
]
#: Identifiers that are also other words, match results or products. They count only where a licence is spoken of.
AMBIGUOUS = {
    "afl-3.0", "apache", "artistic-1.0", "artistic-2.0", "bsd", "bsl-1.0", "cc-by", "cpl-1.0", "ecl-2.0", "epl-1.0", "epl-2.0",
    "gpl", "isc", "mit", "mit-0", "ofl-1.1", "osl-3.0", "postgresql", "psf-2.0", "upl-1.0", "zlib",
}

_GRANT = "permission is hereby granted free of charge to any person"
_BSD = "redistribution and use in source and binary forms with or without modification are permitted"
_PUBLISHED = "general public licen[cs]e as published by the free software foundation (either )?version"
#: label, start of a word in every match, and a sentence of the licence's text or of the notice it asks for.
#: Of sentences that begin alike, the longest match wins, so that a licence isn't taken for one that it extends.
SENTENCES = [
    ("0bsd", "permission", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("agpl-3.0", "affero", f"affero {_PUBLISHED} 3"),
    ("apache-2.0", "perpetual", "perpetual worldwide non exclusive no charge royalty free irrevocable copyright licen[cs]e to reproduce prepare derivative works of"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("bsd-4-clause", "redistribution", f"{_BSD} .{{0,1500}}?all advertising materials mentioning features(.{{0,600}}? endorse or promote products)?"),
    ("bsd-3-clause", "redistribution", f"{_BSD} .{{0,1500}}?endorse or promote products"),
    ("bsd-2-clause", "redistribution", f"{_BSD} .{{0,1000}}?materials provided with the distribution this software is provided"),
    ("bsd", "redistribution", _BSD),
    ("bsl-1.0", "permission", f"{_GRANT} or organi[sz]ation obtaining a copy of the software and accompanying documentation"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("gpl-2.0", "general", f"{_PUBLISHED} 2"),
    ("gpl-3.0", "general", f"{_PUBLISHED} 3"),
    ("isc", "permission", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("lgpl-2.1", "lesser", f"lesser {_PUBLISHED} 2 1"),
    ("lgpl-3.0", "lesser", f"lesser {_PUBLISHED} 3"),
    ("mit-0", "permission", f"{_GRANT} obtaining a copy of this software and .{{0,400}}?is furnished to do so the software is provided"),
    ("mit", "permission", f"{_GRANT} obtaining a copy of this software(?! associated)( and associated documentation files)?"),
    ("mit", "permission", "this permission notice shall be included in all copies or substantial portions of the software"),
    ("ofl-1.1", "permission", f"{_GRANT} obtaining a copy of the font software"),
    ("postgresql", "permission", "for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("upl-1.0", "permission", f"{_GRANT} obtaining a copy of this software associated documentation and or data"),
    ("wtfpl", "fuck", "do what the fuck you want to"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
] + [
    (label, "creativecommons", tag.replace("cc", "creativecommons org licenses", 1)) for label, _, _, tag in LICENSES + FAMILIES if label.startswith("cc-")
]

#: Signs of a text that are scanned at once, and more signs than any signature's match has.
PIECE, LONGEST = 16_384, 1000

SPDX = "spdx license identifier {}"
#: What may stand around a name or identifier where a licence is spoken of, and how sure that makes a match.
FORMS = [
    ("(licen[cs]ed|released|distributed|published|available|provided|covered) under (the |an? )?(terms of (the )?)?{}", 0.95),
    ("(subject to the|terms of|conditions of|governed by) (the )?{}", 0.9),
    ("licen[cs]e[sd]? (is )?(the )?{}", 0.85),
    ("{} licen[cs]ed?", 0.85),
]
SENTENCE_SCORE, BARE_SCORE, PHRASE_SCORE = 0.95, 0.8, 0.7


def _literal(pattern: str) -> str:
    """What every match of an identifier's pattern begins with."""
    return re.match("[a-z0-9 ]+", pattern)[0].strip()


def rules() -> list[tuple[str, str, str, float]]:
    """label, keyword, pattern and score of every signature, in order of priority. Every match has a word that begins with the keyword."""
    tags = [(label, _literal(tag), tag) for label, _, _, tag in LICENSES + FAMILIES]
    names = [(label, key, name) for label, key, name, _ in LICENSES + FAMILIES]
    bare = names + [t for t in tags if t[0] not in AMBIGUOUS]
    found = [(label, key, SPDX.format(f"(?:{tag})"), 1.0) for label, key, tag in tags]
    found += [(*sentence, SENTENCE_SCORE) for sentence in SENTENCES]
    found += [(label, key, form.format(f"(?:{p})"), score) for form, score in FORMS for label, key, p in names + tags]
    found += [(*signature, BARE_SCORE) for signature in bare]
    return [(label, key, f"(?<= )(?:{p.replace('~', VERSION)})(?= )", score) for label, key, p, score in found]


def gate() -> str:
    """A pattern for words of which every text with a signature or phrase has one, by first letter to fail fast."""
    words = {f"{verb} under" for verb in ("released", "distributed", "published", "available", "provided", "covered")}
    words |= {"licen[cs]", "subject to the", "terms of", "conditions of", "governed by", "bsd", "cc0", "creative commons", "mit no attribution"}
    words |= {_literal(tag) for label, _, _, tag in LICENSES + FAMILIES if label not in AMBIGUOUS} | {key for _, key, _ in SENTENCES}
    letters = sorted({w[0] for w in words})
    return "(?i)(?:^| )(?:" + "|".join(f"{x}(?:{'|'.join(sorted(w[1:] for w in words if w[0] == x))})" for x in letters) + ")"


def _spaces(text: Column) -> Column:
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _matches(body: Column, rule: Column) -> Column:
    """Start, end, rank, label and score of every match of a rule; time grows with the square of their number."""
    found = F.regexp_extract_all(body, rule.pattern, F.lit(0))
    between = F.split(body, rule.pattern, -1)
    walked = F.aggregate(
        F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("hit")),
        F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,back:int,rank:int,label:string,score:double>>)").alias("all")),
        lambda done, x: F.struct(
            (done.at + F.length(x.gap) + F.length(x.hit)).alias("at"),
            F.array_append(done.all, F.struct(
                (done.at + F.length(x.gap)).alias("start"), (-done.at - F.length(x.gap) - F.length(x.hit)).alias("back"),
                rule["rank"].alias("rank"), rule.label.alias("label"), rule.score.alias("score"),
            )).alias("all"),
        ),
    )
    return walked.all


def scan_licences(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with ``n_words``, ``n_base``, ``first_word``, ``last_word``, ``base_labels``, ``labels`` and ``score``.

    ``n_base`` counts the places of PHRASES; ``first_word`` and ``last_word`` are
    the least and greatest word numbers where one starts, or null. ``labels``
    also has the surviving signatures' labels, and ``score`` is that of the surest.
    Null and empty texts have no words and no labels.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    words = F.trim(F.regexp_replace(text, BETWEEN, " "))
    by_key: dict[str, list[dict]] = {}
    for rank, (label, key, pattern, score) in enumerate(rules()):
        by_key.setdefault(f" {key}", []).append({"rank": rank, "label": label, "pattern": pattern, "score": score})
    # One constant is planned much faster than thousands.
    table = F.from_json(
        F.lit(json.dumps([{"key": key, "own": own} for key, own in by_key.items()])),
        "array<struct<key:string,own:array<struct<rank:int,label:string,pattern:string,score:double>>>>",
    )
    own = df.withColumn("_words", words).withColumn(
        "_body", F.when(F.col("_words").rlike(gate()), F.translate(F.concat(F.lit(" "), "_words", F.lit(" ")), UPPER, LOWER))
    )
    body = F.col("_body")
    count = F.when(F.col("_words") == "", F.lit(0).cast("long")).otherwise(_spaces(F.col("_words")) + 1)
    has = {p: F.coalesce(F.contains(body, F.lit(f" {p} ")), F.lit(False)) for p in PHRASES}
    places = {p: F.when(has[p], F.regexp_count(body, F.lit(f"(?<= ){p}(?= )"))).otherwise(0) for p in PHRASES}
    first = [F.when(has[p], _spaces(F.substring_index(body, f" {p} ", 1))) for p in PHRASES]
    last = [F.when(has[p], count - _spaces(F.substring_index(body, f" {p} ", -1)) - len(p.split())) for p in PHRASES]

    def surviving(piece: Column, number: Column) -> Column:
        """Labels and best score of the matches that begin in the middle of a piece and lie in no other match."""
        signatures = F.flatten(F.transform(F.filter(table, lambda r: F.contains(piece, r.key)), lambda r: r.own))
        matches = F.flatten(F.transform(signatures, lambda r: _matches(piece, r)))
        counts = lambda m: (m.start < PIECE + LONGEST) & ((m.start >= LONGEST) | (number == 0))
        return F.aggregate(
            F.array_sort(matches),
            F.struct(F.lit(0).alias("end"), F.expr("cast(array() as array<string>)").alias("labels"), F.lit(0.0).alias("score")),
            lambda kept, m: F.when(-m.back <= kept.end, kept).otherwise(F.struct(
                (-m.back).alias("end"), F.when(counts(m), F.array_union(kept.labels, F.array(m.label))).otherwise(kept.labels).alias("labels"),
                F.when(counts(m), F.greatest(kept.score, m.score)).otherwise(kept.score).alias("score"),
            )),
        )

    # Each piece reaches into the next one, by enough to hold all matches that begin in its middle and what contains them.
    pieces = F.regexp_extract_all(body, F.lit(f"(?s)(?=(.{{1,{PIECE + 2 * LONGEST}}})).{{1,{PIECE}}}"), F.lit(1))
    base = F.array_compact(F.array(*[F.when(has[p], F.lit(label)) for p, label in PHRASES.items()]))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    # Most texts are one piece, and need no cutting.
    kept = F.when(F.length(body) <= PIECE + LONGEST, F.array(surviving(body, F.lit(0)))).otherwise(F.transform(pieces, surviving))
    found = own.withColumn("_kept", F.when(body.isNotNull(), kept)).withColumn("_base", base)
    return found.select(replacing(df, {
        "n_words": count,
        "n_base": sum(places.values(), F.lit(0)).cast("long"),
        "first_word": F.array_min(F.array(*first)),
        "last_word": F.array_max(F.array(*last)),
        "base_labels": joined(F.col("_base")),
        "labels": joined(F.concat("_base", F.coalesce(F.flatten("_kept.labels"), F.expr("cast(array() as array<string>)")))),
        "score": F.greatest(F.coalesce(F.array_max("_kept.score"), F.lit(0.0)), F.when(F.size("_base") > 0, PHRASE_SCORE).otherwise(0.0)),
    }))


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the licences that each document names or quotes."""
    return scan_licences(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")).drop("text")
