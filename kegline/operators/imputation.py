"""Predict a missing brewery type, learning from the records that have one.

Two learned sources are combined. The strongest evidence is the brewery's
own history: the other listings of the same API id that carry a type (types
are the slugs of ``brewery_type``, so spelling variants agree); the most
frequent one wins. For an id never listed with a type, a multinomial naive
Bayes model over a bag of tokens (the words of the slugged name plus tagged
place slugs, hashed into a sparse vector) predicts it. Both are distributed
JVM jobs: a grouped vote joined on id, and Spark ML training and scoring.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.ml.functions import vector_to_array

from kegline.functions.slug import slug

#: The fitted model holds this many numbers for each type on the driver.
NUM_FEATURES = 1 << 14


def record_tokens() -> Column:
    """Name words and tagged place slugs of a raw record."""
    words = F.filter(F.split(F.coalesce(slug("name"), F.lit("")), "_"), lambda w: w != "")
    places = F.array(
        F.concat(F.lit("country="), F.coalesce(slug("country"), F.lit(""))),
        F.concat(F.lit("state="), F.coalesce(slug("state"), F.lit(""))),
        F.concat(F.lit("city="), F.coalesce(slug("city"), F.lit(""))),
    )
    return F.concat(words, places)


def training_rows(raw: DataFrame) -> DataFrame:
    """Distinct labelled records with their tokens; repeated rows count once."""
    labelled = raw.where(F.col("brewery_type").isNotNull()).select(
        "name", "country", "state", "city", slug("brewery_type").alias("label_text")
    ).where(F.col("label_text") != "").distinct()
    return labelled.withColumn("tokens", record_tokens())


def fit_type_model(train: DataFrame, smoothing: float = 0.5) -> PipelineModel:
    """Fit the token hashing, label indexing and naive Bayes stages."""
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip")
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
        indexer,
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])
    return pipeline.fit(train)


def predict_types(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Records with ``predicted_type`` and the model's ``confidence`` in it."""
    labels = model.stages[1].labels
    scored = model.stages[0].transform(records.withColumn("tokens", record_tokens()))
    scored = model.stages[2].transform(scored)
    to_text = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    out = to_text.transform(scored)
    return out.withColumn("confidence", F.array_max(vector_to_array("probability"))).drop(
        "tokens", "features", "rawPrediction", "probability", "prediction"
    )


def id_type_votes(raw: DataFrame) -> DataFrame:
    """Per id: its most frequent labelled type and that type's share of its votes."""
    votes = raw.where(F.col("brewery_type").isNotNull()).select("id", slug("brewery_type").alias("t")).where(
        F.col("t") != ""
    ).groupBy("id", "t").agg(F.count(F.lit(1)).alias("n"))
    return votes.groupBy("id").agg(
        F.max_by("t", F.struct("n", F.col("t"))).alias("id_type"),
        (F.max("n") / F.sum("n")).alias("id_share"),
    )


def impute_types(labelled: DataFrame, missing: DataFrame) -> DataFrame:
    """Predict ``brewery_type`` for ``missing`` records from ``labelled`` ones.

    Returns the missing records' location and name with ``predicted_type``,
    ``confidence`` and ``source`` (``id_history`` or ``name_model``).
    """
    model = fit_type_model(training_rows(labelled))
    by_id = missing.join(id_type_votes(labelled), "id", "left")
    scored = predict_types(model, by_id)
    from_history = F.col("id_type").isNotNull()
    return scored.select(
        "run_day", "page", "pos", "id", "name",
        F.when(from_history, F.col("id_type")).otherwise(F.col("predicted_type")).alias("predicted_type"),
        F.when(from_history, F.col("id_share")).otherwise(F.col("confidence")).alias("confidence"),
        F.when(from_history, "id_history").otherwise("name_model").alias("source"),
    )


def brewery_type_imputation(raw: DataFrame) -> DataFrame:
    """Predicted type for every raw record without one, learned from the others."""
    cols = ["run_day", "page", "pos", "id", "name", "country", "state", "city", "brewery_type"]
    records = raw.select(*cols)
    return impute_types(records.where(F.col("brewery_type").isNotNull()), records.where(F.col("brewery_type").isNull()))
