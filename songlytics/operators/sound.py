"""Genre from audio features: a random forest over the clustering features.

It serves tracks whose words are not known. Trees split one feature at a time,
so features need no scaling and a genre may lie in several places.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from songlytics.functions.features import RAW_FEATURES


def fit(labelled: DataFrame, trees: int = 40, depth: int = 10, seed: int = 42) -> PipelineModel | None:
    """A model of ``genre`` over the raw features of ``labelled``, or None without rows."""
    if labelled.isEmpty():
        return None
    index = StringIndexer(inputCol="genre", outputCol="label", stringOrderType="alphabetAsc").fit(labelled)
    features = VectorAssembler(inputCols=RAW_FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=64, seed=seed, featureSubsetStrategy="all")
    fitted = forest.fit(features.transform(index.transform(labelled)).select("features", "label"))
    return PipelineModel([features, fitted, IndexToString(inputCol="prediction", outputCol="predicted", labels=index.labels)])


def predict(model: PipelineModel, songs: DataFrame) -> DataFrame:
    """``songs`` with ``predicted`` and ``probability``, the model's for that genre."""
    chosen = F.get(vector_to_array("probability"), F.col("prediction").cast("int"))
    return (model.transform(songs).withColumn("probability", chosen)
            .select(*songs.columns, "predicted", "probability"))


def held_out_accuracy(model: PipelineModel, training: DataFrame, test: DataFrame) -> DataFrame:
    """One row: test rows, correct ones, accuracy and that of always naming the largest genre, in percent."""
    largest = training.groupBy("genre").count().orderBy(F.desc("count"), "genre").first()["genre"]
    right = F.count_if(F.col("predicted") == F.col("genre"))
    return predict(model, test).agg(
        F.count("*").alias("test_rows"), right.alias("correct"), F.try_divide(100.0 * right, F.count("*")).alias("accuracy"),
        F.try_divide(100.0 * F.count_if(F.col("genre") == largest), F.count("*")).alias("majority_accuracy"))
