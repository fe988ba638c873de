"""Allow or block URLs by host rules and, where no rule fits, by a learned classifier.

The classifier is a logistic regression on hashed character n-grams of host and
path. Everything is built from DataFrame operations and Spark's own learning
library, so scoring never leaves the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 14
SIZES = (3, 4, 5)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Decides for ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)

#: Invented host names of sites whose pages make poor training text, and of ordinary ones.
UNWANTED = (
    "casino-royal online-casino poker-win mega-jackpot best-bets sport-bets freebets betting-tips cheap-meds "
    "online-pills diet-pills cheap-viagra adult-chat xxx-videos adult-dating hot-sex ads-server track-ads adtrack "
    "popup-ads link-farm spam-links buy-backlinks content-farm fast-loans cheap-watches free-iphone crypto-doubler "
    "win-prizes slots-bonus adult-cams free-spins cheap-tickets-spam click-tracker porn-x casinos-vip"
).split()
ORDINARY = (
    "library morning gardens toolkit university weather museum railway kitchen astronomy school hospital cyclists "
    "parliament rivers theatre botany harbour literature bakery thornton station geography translation another nation "
    "shore weaving northern feather leather heather weather-station brother mathematics athletics southend history "
    "motion fiction section tradition education foundation conditions exhibition nutrition thinking anthem theory "
    "therapy thesis thread threshold throne thunder thames thatcher lighthouse birth-records health earth-science "
    "father-mother cathedral ethics gathering rhythm method authors panther hawthorn cotton cushion fashion mansion "
    "passion onions tension pensions city-council town-hall book-club open-data river-trust"
).split()
#: How the examples' addresses continue; ordinary and unwanted sites use the same forms.
FORMS = ("https://{}.example/en/4410", "http://www.{}.example/de/72.html", "https://blog.{}.example/fr/9031/", "https://m.{}.example/es/518")


def host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def grams(text: Column) -> Column:
    """All character n-grams of ``text``, with marks at both ends."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))

    def of(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.length(marked) - size + 1, F.lit(1)))
        return F.transform(starts, lambda start: F.substr(marked, start, F.lit(size)))

    return F.flatten(F.array(*map(of, SIZES)))


def _features(urls: DataFrame, host_column: str, path_column: str) -> DataFrame:
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    return hashing.transform(urls.withColumn("_grams", grams(F.concat(host_column, path_column))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in examples as ``(url, unwanted)``."""
    rows = [
        (FORMS[(k + shift) % len(FORMS)].format(name), unwanted)
        for names, unwanted in ((UNWANTED, 1.0), (ORDINARY, 0.0)) for k, name in enumerate(names) for shift in (0, 1)
    ]
    return spark.createDataFrame(rows, "url string, unwanted double")


def train_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit on a small table of ``url`` and ``unwanted`` (1 or 0); rows with nulls are left out."""
    known = labelled.where("url is not null and unwanted is not null").coalesce(1)
    rows = _features(known.select(host(F.col("url")).alias("_host"), path(F.col("url")).alias("_path"), "unwanted"), "_host", "_path")
    learner = LogisticRegression(featuresCol="_features", labelCol="unwanted", regParam=0.01, maxIter=40)
    return learner.fit(rows.select("_features", "unwanted"))


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, url: str = "url", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``pages`` with ``host``, ``path``, the fitting ``rule``, ``unwanted`` probability and ``verdict``.

    The longest fitting rule decides; without one a probability of one half or
    more blocks. A null URL or one without ``://`` has an empty host and path
    and is judged by the classifier. Columns of the added names are replaced.
    """
    added = ["host", "path", "rule", "unwanted", "verdict"]
    own = [c for c in pages.columns if c not in added or c == url]
    split = pages.select(*own, host(F.col(url)).alias("_host"), path(F.col(url)).alias("_path"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.name)):
        fits = ((F.col("_host") == r.host) | F.col("_host").endswith("." + r.host)) & F.col("_path").startswith(r.path)
        rule, verdict = F.when(fits, F.lit(r.name)).otherwise(rule), F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    scorer = model.copy({model.getParam("probabilityCol"): "_probability", model.getParam("rawPredictionCol"): "", model.getParam("predictionCol"): ""})
    scored = scorer.transform(_features(split, "_host", "_path"))
    unwanted = vector_to_array("_probability")[1]
    return scored.select(
        *[c for c in own if c not in added], F.col("_host").alias("host"), F.col("_path").alias("path"), rule.alias("rule"),
        unwanted.alias("unwanted"), F.coalesce(verdict, F.when(unwanted >= 0.5, "block").otherwise("allow")).alias("verdict"),
    )
