"""A learned matcher: does a pair of raw records with different ids denote the same brewery?

Training pairs come from the data itself, without hand labels:

* positives: listings of the same API id on different snapshots whose
  contents differ (phones, websites and spellings drift between weeks), each
  paired with the id's latest listing, a star per id;
* negatives: each id's latest listing paired with the latest listing of a
  partner id chosen by a hash permutation (bucket ``h`` meets bucket ``h + 1``),
  so the pair count grows linearly and every bucket is small.

Pairs are described by similarity features computed with built-in functions
(slug equality, edit-distance and token overlap of names, phone digits,
website, postal code, address, coordinate distance) and a logistic
regression is fitted with Spark ML. Candidates are all pairs of ids that share
a link key: a phone, a website, the slugged name and city, or the slugged
address and postal code. The ids of a common key are cut into blocks that meet
in separate tasks, where pairs are scored as they are made. Written out are the
likely matches, and each id's pair with the smallest id of its key, likely or not.
Ids whose latest listings say the same are one class: only its smallest id meets
others, and each further id is paired with it once, so copies cost no pairs among themselves.
A phone or website may belong to many breweries, so with the name's first word it
is a key of its own.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kegline.functions.slug import slug
from kegline.functions.text import coerce_numeric, phone_digits
from kegline.session import ensure_checkpoint_dir

RECORD_FIELDS = ("name", "city", "state", "country", "postal_code", "address_1", "phone", "website_url", "latitude", "longitude")

FEATURES = (
    "same_name", "name_similarity", "name_token_overlap", "same_city", "same_state", "same_country",
    "same_phone", "same_website", "same_postal", "same_address", "near", "far",
)

#: Ids in a block of one key, the most blocks of a key, and the score from which a pair is a likely match.
BLOCK_IDS, MOST_BLOCKS = 256, 64
LIKELY = 0.5

#: Fields in which two listings agree when they say the same.
CONTENT = ("name_slug", "city", "state", "country", "postal", "address", "phone", "website", "lat", "lon")


def record_versions(raw: DataFrame) -> DataFrame:
    """Distinct listings per id with their normalized comparison fields and last day."""
    versions = raw.groupBy("id", *RECORD_FIELDS).agg(F.max("run_day").alias("last_day"))
    return versions.select(
        "id",
        "last_day",
        slug("name").alias("name_slug"),
        F.filter(F.split(F.coalesce(slug("name"), F.lit("")), "_"), lambda w: w != "").alias("name_tokens"),
        slug("city").alias("city"),
        slug("state").alias("state"),
        slug("country").alias("country"),
        F.regexp_replace(F.col("postal_code"), r"\s+", "").alias("postal"),
        slug("address_1").alias("address"),
        F.when(F.length(phone_digits("phone")) >= 7, phone_digits("phone")).alias("phone"),
        F.nullif(F.lower(F.trim(F.col("website_url"))), F.lit("")).alias("website"),
        coerce_numeric("latitude").alias("lat"),
        coerce_numeric("longitude").alias("lon"),
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """One listing per id: the latest, ties broken by content."""
    cols = [c for c in versions.columns if c != "id"]
    best = versions.groupBy("id").agg(F.max(F.struct("last_day", *[F.col(c) for c in cols if c != "last_day"])).alias("v"))
    return best.select("id", *[F.col(f"v.{c}").alias(c) for c in cols])


def _pair(left: DataFrame, right: DataFrame, on: Column) -> DataFrame:
    a = left.select(*[F.col(c).alias(f"a_{c}") for c in left.columns])
    b = right.select(*[F.col(c).alias(f"b_{c}") for c in right.columns])
    return a.join(b, on(a, b) if callable(on) else on)


def _eq(a: str, b: str) -> Column:
    return F.coalesce((F.col(a) == F.col(b)).cast("double"), F.lit(0.0))


def pair_features(pairs: DataFrame) -> DataFrame:
    """Similarity features of ``a_*`` / ``b_*`` record pairs."""
    name_a, name_b = F.coalesce(F.col("a_name_slug"), F.lit("")), F.coalesce(F.col("b_name_slug"), F.lit(""))
    longest = F.greatest(F.length(name_a), F.length(name_b), F.lit(1))
    union = F.size(F.array_union("a_name_tokens", "b_name_tokens"))
    overlap = F.size(F.array_intersect("a_name_tokens", "b_name_tokens")) / F.greatest(union, F.lit(1))
    dlat = F.radians(F.col("b_lat") - F.col("a_lat"))
    dlon = F.radians(F.col("b_lon") - F.col("a_lon"))
    h = F.sin(dlat / 2) ** 2 + F.cos(F.radians("a_lat")) * F.cos(F.radians("b_lat")) * F.sin(dlon / 2) ** 2
    km = 2 * 6371.0 * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
    known = F.col("a_lat").isNotNull() & F.col("b_lat").isNotNull() & F.col("a_lon").isNotNull() & F.col("b_lon").isNotNull() & ~F.isnan(km)
    return pairs.withColumns({
        "same_name": _eq("a_name_slug", "b_name_slug"),
        "name_similarity": (1 - F.levenshtein(name_a, name_b) / longest).cast("double"),
        "name_token_overlap": overlap.cast("double"),
        "same_city": _eq("a_city", "b_city"),
        "same_state": _eq("a_state", "b_state"),
        "same_country": _eq("a_country", "b_country"),
        "same_phone": _eq("a_phone", "b_phone"),
        "same_website": _eq("a_website", "b_website"),
        "same_postal": _eq("a_postal", "b_postal"),
        "same_address": _eq("a_address", "b_address"),
        "near": F.when(known & (km < 1.0), 1.0).otherwise(0.0),
        "far": F.when(known & (km > 50.0), 1.0).otherwise(0.0),
    })


def training_pairs(versions: DataFrame, buckets: int | None = None) -> DataFrame:
    """Labelled pairs of :func:`record_versions`: same id across snapshots (1) and hash-permuted id pairs (0)."""
    latest = latest_versions(versions)
    positives = _pair(versions, latest, lambda a, b: (a["a_id"] == b["b_id"]) & (a["a_last_day"] != b["b_last_day"]))
    positives = positives.withColumn("label", F.lit(1.0))
    n = buckets or max(1, latest.count())
    bucket = F.pmod(F.xxhash64("id"), F.lit(n))
    left = latest.withColumn("bucket", bucket)
    right = latest.withColumn("bucket", F.pmod(bucket - 1, F.lit(n)))
    negatives = _pair(left, right, lambda a, b: (a["a_bucket"] == b["b_bucket"]) & (a["a_id"] != b["b_id"]))
    negatives = negatives.drop("a_bucket", "b_bucket").withColumn("label", F.lit(0.0))
    return pair_features(positives.unionByName(negatives))


def fit_matcher(pairs: DataFrame) -> PipelineModel:
    """Logistic regression over the pair features."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, model]).fit(pairs)


def match_score(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """Pairs with ``score``, the model's probability that they are the same brewery."""
    scored = model.transform(pairs)
    return scored.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def link_keys() -> Column:
    """The keys under which a listing meets others; NULL where it lacks the fields of a key."""
    word = F.get("name_tokens", F.lit(0))
    phone, website = F.concat(F.lit("p:"), F.col("phone")), F.concat(F.lit("w:"), F.col("website"))
    return F.array(
        phone,
        website,
        F.concat(phone, F.lit("|"), word),
        F.concat(website, F.lit("|"), word),
        F.when((F.col("name_slug") != "") & F.col("city").isNotNull(), F.concat_ws("|", F.lit("n"), F.col("name_slug"), F.col("city"))),
        F.when((F.col("address") != "") & F.col("postal").isNotNull(), F.concat_ws("|", F.lit("a"), F.col("address"), F.col("postal"))),
    )


def candidate_pairs(latest: DataFrame) -> DataFrame:
    """All pairs of :func:`latest_versions` that share a link key, smaller id first, once for each key.

    ``star`` marks pairs with the smallest id of the key.
    """
    members = latest.where("id is not null").withColumn("key", F.explode(link_keys())).where("key is not null")
    sizes = members.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("anchor")).where("n > 1")
    blocks = F.least(F.ceil(F.col("n") / BLOCK_IDS), F.lit(MOST_BLOCKS)).cast("int")
    placed = members.join(sizes.select("key", "anchor", blocks.alias("blocks")), "key").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    # A block is the lower side towards itself and all later blocks, and the higher side towards the earlier ones.
    lower = placed.withColumn("low", F.col("own")).withColumn("high", F.explode(F.sequence("own", F.col("blocks") - 1)))
    higher = placed.withColumn("high", F.col("own")).withColumn("low", F.explode(F.sequence(F.lit(0), "own")))
    place = ["key", "low", "high"]
    met = _pair(
        lower.select(*latest.columns, *place, "anchor"), higher.select(*latest.columns, *place),
        lambda a, b: (a["a_key"] == b["b_key"]) & (a["a_low"] == b["b_low"]) & (a["a_high"] == b["b_high"])
        & ((a["a_low"] < a["a_high"]) | (a["a_id"] < b["b_id"])),
    )
    # The features are the same from both sides, so only the ids need an order.
    pairs = met.withColumn("id_a", F.least("a_id", "b_id")).withColumn("id_b", F.greatest("a_id", "b_id"))
    return pair_features(pairs.withColumn("star", F.col("id_a") == F.col("a_anchor")))


def copy_pairs(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Listings that differ from each other, and a pair for every further id that repeats one of them.

    The smallest id stands for all ids with its content. Listings without a link key are never paired.
    """
    linked = latest.where("id is not null").where(F.exists(link_keys(), lambda k: k.isNotNull()))
    first = linked.groupBy(*CONTENT).agg(F.min_by(F.struct(*latest.columns), "id").alias("first"), F.count("*").alias("n"))
    same = [F.col(c).eqNullSafe(F.col(f"o_{c}")) for c in CONTENT]
    repeated = first.where("n > 1").select(F.col("first.id").alias("id_a"), *[F.col(c).alias(f"o_{c}") for c in CONTENT])
    members = linked.join(repeated, on=same).where(F.col("id") != F.col("id_a"))
    sides = [F.col(c).alias(f"{side}_{c}") for side in "ab" for c in latest.columns if c != "id"]
    return first.select("first.*"), pair_features(members.select("id_a", F.col("id").alias("id_b"), *sides))


def duplicate_match_model(raw: DataFrame) -> DataFrame:
    """Scored pairs of different ids: ``id_a, id_b, score`` and the evidence.

    Holds every likely match among differing listings that share a link key, each one's pair
    with the smallest id of the key, and one pair for every id that repeats another's listing.
    """
    # Stored, so that listings are reduced and slugged once for training and for both sides of the pairs.
    ensure_checkpoint_dir(raw.sparkSession)
    versions = record_versions(raw).checkpoint()
    model = fit_matcher(training_pairs(versions).select("label", *FEATURES).checkpoint())
    distinct, copies = copy_pairs(latest_versions(versions).checkpoint())
    columns = ["id_a", "id_b", "score", *FEATURES]
    met = match_score(model, candidate_pairs(distinct.checkpoint())).where(F.col("star") | (F.col("score") >= LIKELY))
    return met.select(columns).dropDuplicates(["id_a", "id_b"]).unionByName(match_score(model, copies).select(columns))


def held_out_auc(raw: DataFrame, folds: int = 5) -> float:
    """Area under the ROC curve on training pairs held out by a hash split."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    ensure_checkpoint_dir(raw.sparkSession)
    pairs = training_pairs(record_versions(raw).checkpoint())
    fold = F.pmod(F.xxhash64("a_id", "b_id"), F.lit(folds))
    train, test = pairs.where(fold != 0), pairs.where(fold == 0)
    scored = fit_matcher(train).transform(test)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(scored)
