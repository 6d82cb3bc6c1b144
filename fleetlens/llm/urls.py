"""URL filters: allow and block rules for sites, and a classifier for all other addresses.

The classifier is a logistic regression on hashed character n-grams of host and
path, trained on a small labelled table. Everything runs in SQL functions and
Spark ML transformers.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.licences import LOWER, UPPER

#: Verdicts by site: host and its subdomains, then the start of the path.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

#: Site names made up to train on: what to keep out, and ordinary sites.
BLOCKED = """
casino casino-royal online-casino win-casino casino24 bets free-bets best-bets sport-bets betting bet-now betwin pills diet-pills
pills-online pharmacy-pills viagra cheap-viagra cheap-meds cheap-loans cheap-replica ads ads-server adserver my-ads click-ads
track ad-track track-click tracker tracking-pixel popup-ads poker free-poker poker-stars slots free-slots jackpot jackpot-win
lottery-win win-cash free-cash free-money payday-loan quick-loan adult-cams adult-video xxx xxx-video porn free-porn hot-dating
crack-keygen free-download win-prizes adult adult-x adult-dating spam spam-mail spam-bot phishing malware warez escort
""".split()
ALLOWED = """
news daily-news blog docs library university museum weather wiki recipes council hospital school journal research gardening travel
project forum bookshop music theatre maps railway science astronomy nation atlas otherside shoes kitchen bank post-office radio
garden roses star stations northern interest ontheroad heather father brother theory weatherby southern another threads author
thunder onion tension session readers orchard handler render ocean winter freedom freeland beta alphabet trackless roadside window
cheapside adsorption pillow betterment thanet rhine ether thornton there then these those that with from they here where when
table double noble enable horrible stable cable humble nation ration motion option portion edition audition other either tenth
month earth north south truth health wealth breath them thesis theme fish dish shed shore ship wish hand land sand stand and under
thirst first worst entry enter present patent content inner dinner tent hint print mint rent her herd heron error terror mirror
ingest singer ringing evening morning string spring thing nothing something reed greed agreed red bread tread are area care ethos
""".split()
#: Every name stands in each of these addresses, as a site and as a part of the path, so that only the names tell.
ADDRESSES = [
    "http://{}.example.com/en/1204.html", "https://www.{}.example.org/fr/77/", "http://m.{}.example.net/de/5?page=2", "https://blog.{}.example/",
    "http://shop.example.com/{}/12", "https://www.example.org/en/{}.html", "http://example.net/{}", "https://blog.example/2024/{}/index.html",
]
FEATURES = 1 << 18


def url_parts(url: str) -> tuple[Column, Column]:
    """Host in lower case, and path. Without ``://`` both are empty."""
    text = F.coalesce(F.col(url).cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(text, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _ngrams(text: Column, mark: str, sizes: tuple[int, ...] = (3, 4, 5)) -> list[Column]:
    """All character n-grams of a text between bounds, each behind a mark for where it is from."""
    bounded = F.concat(F.lit("^"), text, F.lit("$"))
    return [
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(bounded) - (size - 1))),
            lambda i, size=size: F.concat(F.lit(mark), F.substring(bounded, i, F.lit(size))),
        )
        for size in sizes
    ]


def featured(df: DataFrame, host: Column, path: Column) -> DataFrame:
    """``df`` with the hashed n-grams of host and path in ``_features``."""
    grams = df.withColumn("_grams", F.concat(*_ngrams(host, "h"), *_ngrams(path, "p")))
    return HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True).transform(grams)


def learn_urls(spark: SparkSession, blocked: list[str] = BLOCKED, allowed: list[str] = ALLOWED) -> LogisticRegressionModel:
    """Fit the classifier on addresses whose site or path is to block or to allow."""
    sites = [(site, 1.0) for site in blocked] + [(site, 0.0) for site in allowed]
    rows = [(address.format(site), label) for site, label in sites for address in ADDRESSES]
    table = spark.createDataFrame(rows, "url string, label double").coalesce(1)
    learner = LogisticRegression(featuresCol="_features", regParam=0.02, maxIter=40)
    return learner.fit(featured(table, *url_parts("url")).select("_features", "label"))


def judge_urls(df: DataFrame, model: LogisticRegressionModel, url_col: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``.

    The longest rule that fits gives the verdict. Without one, ``rule`` is null
    and the classifier blocks from a score of 0.5. Null addresses have an empty host and path.
    """
    host, path = url_parts(url_col)
    own = [c for c in df.columns if c.lower() not in ("host", "path", "rule", "verdict", "block_score")]
    row = F.struct(*[F.col(f"`{c}`") for c in own]).alias("_row")
    parted = df.select(row, host.alias("host"), path.alias("path"))
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        site, _, start = rule.partition("/")
        inside = (F.col("host") == site) | F.col("host").endswith(f".{site}")
        fits.append(F.when(inside & F.col("path").startswith(f"/{start}"), F.lit(rule)))
    scored = model.transform(featured(parted, F.col("host"), F.col("path")))
    verdicts = F.create_map(*[F.lit(x) for item in rules.items() for x in item])
    score = vector_to_array("probability")[1]
    return scored.select(
        "_row.*", "host", "path", F.coalesce(*fits).alias("rule"), score.alias("block_score")
    ).withColumn("verdict", F.coalesce(verdicts[F.col("rule")], F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the address of every web page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, learn_urls(spark)).select("page_id", "host", "path", "rule", "verdict", "block_score")
