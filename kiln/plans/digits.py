"""Digit-image jobs: ingest with quarantine, normalisation, splits, epoch
batches, test sampling, bilinear resizing, batch scoring and evaluation.

Input ``digit_images`` holds one 28x28 grayscale digit per row as raw
bytes, with its source shard (train or test file), position and label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.pixels import resize_images
from kiln.operators import images as I
from kiln.operators.classification import argmax, evaluate_scored, explode_scores, roc_points, softmax
from kiln.session import cut_lineage, read_table, ship_package


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return I.valid_digits(read_table(spark, root, "digit_images"))


def digit_ingest(spark: SparkSession, root: str, out: str | None = None,
                 quarantine: str | None = None) -> DataFrame:
    """Valid digits (repeats once, right byte count, label 0..9) with pixels as ints."""
    checked = I.checked_digits(read_table(spark, root, "digit_images"))
    if quarantine:
        checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine)
    clean = I.digit_pixels(checked.where(F.col("reason").isNull() & F.col("split").isNotNull()))
    if out:
        clean.write.mode("overwrite").partitionBy("split").parquet(out)
    return clean.select("image_id", "split", "ordinal", "label", "pixels")


def digit_normalize(spark: SparkSession, root: str, mean: float = I.TRAIN_MEAN,
                    std: float = I.TRAIN_STD) -> DataFrame:
    """Pixels as ``(v/255 - mean)/std`` floats."""
    px = I.digit_pixels(_valid(spark, root))
    return px.select("image_id", I.normalized(F.col("pixels"), mean, std).alias("pixels"))


def digit_split(spark: SparkSession, root: str) -> DataFrame:
    """Train shard cut 90/10 into train and val by hash rank; test shard stays test."""
    return I.split_digits(_valid(spark, root))


def digit_epoch_batches(spark: SparkSession, root: str, epochs: int = 10,
                        batch_size: int = 128) -> DataFrame:
    """Mini-batch number of every training digit in every epoch."""
    train = cut_lineage(I.split_digits(_valid(spark, root)).where(F.col("split") == "train").select("image_id"))
    n = train.count()
    return I.epoch_batches(train, n, epochs, batch_size)


def digit_test_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """A 10% sample of test digits without replacement, by smallest key hash."""
    test = _valid(spark, root).where(F.col("split") == "test").select("image_id", "label")
    return I.sample_smallest_hash(test, "image_id", fraction, seed)


def digit_resize(spark: SparkSession, root: str, size: int = 32) -> DataFrame:
    """Every valid digit, whatever its stored size, scaled bilinearly to size x size."""
    ship_package(spark)
    return resize_images(_valid(spark, root), "image_id", size)


def score_dense(valid: DataFrame, params=None, mean: float = I.TRAIN_MEAN,
                std: float = I.TRAIN_STD) -> DataFrame:
    """Logits, probabilities and class of each image under a dense classifier."""
    ship_package(valid.sparkSession)
    logits = valid.select("image_id", "label",
                          I.dense_logits_udf(params, mean, std)(F.col("pixels")).alias("logits"))
    return logits.select("image_id", "label", "logits", softmax(F.col("logits")).alias("probs"),
                         argmax(F.col("logits")).alias("prediction"))


def digit_dense_score(spark: SparkSession, root: str) -> DataFrame:
    """Test digits scored by the dense architecture under the fixed stand-in weights."""
    test = _valid(spark, root).where(F.col("split") == "test")
    return score_dense(test)


def digit_classifier_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, weighted and macro F1, cross-entropy, macro and micro AUC."""
    scored = cut_lineage(digit_dense_score(spark, root).select("label", "logits", "probs", "prediction"))
    return evaluate_scored(scored, n_classes=10).select(
        "accuracy", "weighted_f1", "macro_f1", "cross_entropy", "macro_auc", "micro_auc")


def digit_roc_curves(spark: SparkSession, root: str) -> DataFrame:
    """One-vs-rest ROC points per digit class."""
    scored = cut_lineage(digit_dense_score(spark, root).select("label", "logits", "probs", "prediction"))
    pairs = explode_scores(scored, "label", "probs")
    return roc_points(pairs, ["class"]).select("class", "threshold", "fpr", "tpr")
