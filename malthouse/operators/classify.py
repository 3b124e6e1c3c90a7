"""Predict a brewery's type from its name and location with Spark ML.

Features are hashed tokens: the lower-cased words of the name plus the cleaned
country, state and city as tagged tokens. A multinomial naive Bayes model is
trained in one distributed pass over breweries whose type is known.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 18
UNKNOWN_TYPES = ("", "unknown")


def type_is_missing(c: Column) -> Column:
    """True when a brewery type is NULL, blank or 'unknown'."""
    t = F.lower(F.trim(c))
    return c.isNull() | t.isin(*UNKNOWN_TYPES)


def with_tokens(df: DataFrame) -> DataFrame:
    """Add `tokens`: name words and tagged location values."""
    words = F.filter(F.split(F.lower(F.coalesce(F.col("name"), F.lit(""))), "[^\\p{L}\\p{N}]+"), lambda w: w != "")
    places = F.array(
        *[F.concat(F.lit(f"{c}="), F.coalesce(F.col(c), F.lit(""))) for c in ("country", "state", "city")]
    )
    return df.withColumn("tokens", F.concat(words, places))


def train_type_model(labelled: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit the tokens-to-type model on rows with a known brewery_type."""
    stages = [
        StringIndexer(inputCol="brewery_type", outputCol="label", handleInvalid="skip"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES),
        NaiveBayes(modelType="multinomial", smoothing=smoothing, featuresCol="features", labelCol="label"),
    ]
    return Pipeline(stages=stages).fit(with_tokens(labelled))


def predict_types(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add predicted_type and confidence (the model's probability of that type)."""
    labels = model.stages[0].labels
    scored = model.transform(with_tokens(rows).withColumn("brewery_type", F.lit(labels[0])))
    back = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=labels)
    out = back.transform(scored)
    return out.withColumn("confidence", F.array_max(vector_to_array("probability")))


def held_out_accuracy(labelled: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> float:
    """Accuracy on a held-out split of labelled rows (split by a hash of the id)."""
    bucket = F.abs(F.xxhash64("id", F.lit(seed))) % 1000
    cut = int(test_fraction * 1000)
    train, test = labelled.where(bucket >= cut), labelled.where(bucket < cut)
    model = train_type_model(train)
    scored = predict_types(model, test.withColumnRenamed("brewery_type", "actual_type"))
    row = scored.agg(F.avg((F.col("predicted_type") == F.col("actual_type")).cast("double")).alias("a")).first()
    return float(row["a"] or 0.0)
