"""Scoring of county rows that arrive as a text file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.plans.county import KEY, LINEAR_MODEL, PREDICTED, linear_prediction, model_inputs
from kiln.sources import model_store
from kiln.sources.files import read_text_table

NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def number_or_null(cell: Column) -> Column:
    """The cell as a number if it is one and nothing else; spaces around it make it unreadable."""
    return F.when(cell.rlike(NUMBER), cell.try_cast("double"))


def score_county_file(spark: SparkSession, path: str, tensors: DataFrame, version: str | None = None,
                      out: str | None = None) -> DataFrame:
    """Predict every row of the delivered file(s) at ``path`` with a saved version of the linear model.

    Gives ``record_id, version, unreadable`` and the prediction. Files are comma-separated with a header; text with
    commas or quotes is quoted, and a quote inside is doubled. An empty cell is missing. One that holds anything but a
    number counts as missing too, and is counted as ``unreadable`` where the model needs it. ``version`` is the newest by
    default. A version that does not exist and features that the file lacks fail the job by name. With ``out`` the
    predictions are written there in front of all columns as they were delivered.
    """
    delivered = read_text_table(spark, path)
    model = model_store.load_latest(tensors, LINEAR_MODEL, ["features"], version)
    needed = model_inputs(delivered, model["features"].names)
    rows = delivered.select(F.struct("*").alias("delivered"), F.col(KEY).try_cast("long").alias(KEY),
                            *(number_or_null(F.col(c)).alias(f"value_{i}") for i, c in enumerate(needed)))
    unreadable = sum((F.when(F.col("delivered")[c].isNotNull() & F.col(f"value_{i}").isNull(), 1).otherwise(0)
                      for i, c in enumerate(needed)), F.lit(0))
    rows = rows.select("delivered", KEY, unreadable.cast("int").alias("unreadable"),
                       *(F.col(f"value_{i}").alias(c) for i, c in enumerate(needed)))
    scored = rows.withColumn(PREDICTED, linear_prediction(rows, tensors, model.version))
    if out:
        (scored.select(PREDICTED, "delivered.*").write.mode("overwrite").option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(out))
    return scored.select(KEY, F.lit(model.version).alias("version"), "unreadable", PREDICTED)
