"""Classifying delay descriptions as weather-related from their text.

Controllers' free-text logs say what happened ("tree blown onto line", "signal stuck at red"), so
the words alone predict whether a delay is weather-related. The model is Spark ML's multinomial
naive Bayes over hashed word counts: lower-cased alphabetic tokens (numbers such as station codes
are dropped), hashed into a fixed-width vector so the feature space does not grow with the
vocabulary. Training is a single distributed aggregation over the labelled rows, so it scales with
the data like any other group-by.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FEATURES = 1 << 16
# Light additive smoothing: with tens of thousands of hashed features, add-one smoothing would
# outweigh the word counts of a small training set and leave only the class prior.
SMOOTHING = 0.01


def weather_text_pipeline(text_col: str = "text", label_col: str = "label") -> Pipeline:
    tokenizer = RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"\p{L}+", gaps=False)
    tf = HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=NUM_FEATURES)
    nb = NaiveBayes(
        featuresCol="_features",
        labelCol=label_col,
        modelType="multinomial",
        smoothing=SMOOTHING,
        probabilityCol="_probability",
        predictionCol="_prediction",
        rawPredictionCol="_raw",
    )
    return Pipeline(stages=[tokenizer, tf, nb])


def fit(labelled: DataFrame, text_col: str = "text", label_col: str = "label") -> PipelineModel:
    """Fit on rows with a text column and a 0/1 ``label`` column."""
    data = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
    return weather_text_pipeline().fit(data)


def predict(model: PipelineModel, rows: DataFrame, text_col: str = "text") -> DataFrame:
    """``rows`` with ``p_weather`` (probability of label 1) and ``predicted`` (p >= 0.5)."""
    scored = model.transform(rows.withColumn("text", F.col(text_col)))
    p = vector_to_array(F.col("_probability"))[1]
    return scored.withColumn("p_weather", p).withColumn("predicted", F.col("p_weather") >= 0.5).drop(
        "_tokens", "_features", "_raw", "_probability", "_prediction"
    )
