"""Labelled measurement samples."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import register_binarize_function


def binarize_labels(samples: DataFrame) -> DataFrame:
    """Samples with their class code as a binary label: 2 gives 0, 4 gives 1, anything else fails the job.

    The function is also registered for SQL statements, as ``binarize``.
    """
    register_binarize_function(samples.sparkSession)
    return samples.select("sample_id", "clas", F.expr("binarize(clas)").alias("label"))


BINARIZE_LABELS_SQL = """SELECT sample_id, clas,
CASE clas WHEN 2 THEN 0 WHEN 4 THEN 1 ELSE error('unknown label') END AS label FROM labelled_samples"""


def sample_class_predictions(samples: DataFrame) -> DataFrame:
    """(sample_id, label, prediction) of the samples held out from learning, those whose id is divisible by 5.

    A logistic regression learns the class from the measurements of all other samples. A missing measurement
    counts as the mean of the samples learned from. With nothing to learn from, every prediction is 0.
    """
    register_binarize_function(samples.sparkSession)
    measured = [c for c in samples.columns if c not in ("sample_id", "clas")]
    rows = samples.distinct().withColumn("label", F.expr("binarize(clas)"))
    held_out, learned = rows.where("sample_id % 5 = 0"), rows.where("sample_id % 5 <> 0")
    means = learned.agg(*(F.avg(c).alias(c) for c in measured), F.count("label").alias("learned")).first()
    if not means["learned"]:
        return held_out.select("sample_id", "label", F.lit(0).alias("prediction"))
    filled = lambda df: df.select("sample_id", "label", *(F.coalesce(c, F.lit(means[c] or 0.0)).alias(c) for c in measured))
    vectors = VectorAssembler(inputCols=measured, outputCol="features")
    model = LogisticRegression(regParam=0.01).fit(vectors.transform(filled(learned)))
    scored = model.transform(vectors.transform(filled(held_out)))
    return scored.select("sample_id", "label", F.col("prediction").cast("int").alias("prediction"))
