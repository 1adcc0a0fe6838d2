"""Jobs over the batch logs that training runs write (``train_batches``).

They turn raw, repeated and restarted logs into learning curves, find where
early stopping ends regression runs, pick the best trials of a grid search,
summarise classifier sweeps and list segmenter checkpoints.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import trainlog
from kiln.session import read_table

CLASSIFIERS = ["dense", "convnet", "vgg", "resnet18", "gcn1", "gcn2"]


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return trainlog.clean_log(read_table(spark, root, "train_batches"))


def train_log_clean(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per logged batch, the latest log line winning."""
    clean = _clean(spark, root)
    if out:
        clean.write.mode("overwrite").partitionBy("split").parquet(out)
    return clean


def epoch_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Learning curves per run, epoch and split."""
    return trainlog.epoch_curves(_clean(spark, root)).select(*trainlog.CURVE_COLUMNS)


def training_run_costs(spark: SparkSession, root: str) -> DataFrame:
    """Duration, trained and lost rows, throughput and point of divergence of every training run."""
    return trainlog.run_costs(read_table(spark, root, "train_batches"))


def _trials(spark: SparkSession, root: str, patience: int = 10) -> DataFrame:
    clean = _clean(spark, root).where(F.col("model").startswith("mlp"))
    return trainlog.early_stop(trainlog.epoch_curves(clean), trainlog.run_settings(clean), patience)


def regressor_early_stop(spark: SparkSession, root: str, patience: int = 10,
                         out: str | None = None) -> DataFrame:
    """The grid-search trial log: stop epoch and best validation epoch per run."""
    trials = _trials(spark, root, patience).drop("first_logged_at")
    if out:
        trials.write.mode("overwrite").parquet(os.path.join(out, "trial_log"))
    return trials


def best_trial_per_lr(spark: SparkSession, root: str) -> DataFrame:
    """The best regression trial for each model and learning rate."""
    won = trainlog.best_trials(_trials(spark, root), ["model", "lr"])
    return won.select("model", "lr", F.col("_w.run_id").alias("run_id"),
                      F.col("_w.dropout").alias("dropout"), F.col("_w.batch_size").alias("batch_size"),
                      F.col("_w.best_epoch").alias("best_epoch"), F.col("_w.best_r2").alias("best_r2"),
                      F.col("_w.best_mse").alias("best_mse"))


def best_trial_overall(spark: SparkSession, root: str) -> DataFrame:
    """The best regression trial of each model."""
    won = trainlog.best_trials(_trials(spark, root), ["model"])
    return won.select("model", F.col("_w.run_id").alias("run_id"), F.col("_w.lr").alias("lr"),
                      F.col("_w.dropout").alias("dropout"), F.col("_w.batch_size").alias("batch_size"),
                      F.col("_w.best_epoch").alias("best_epoch"), F.col("_w.best_r2").alias("best_r2"),
                      F.col("_w.best_mse").alias("best_mse"))


def classifier_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Last-epoch and best-epoch validation accuracy and loss of classifier runs."""
    clean = _clean(spark, root).where(F.col("model").isin(CLASSIFIERS))
    val = trainlog.epoch_curves(clean).where(F.col("split") == "val")
    per_run = val.groupBy("run_id").agg(
        F.max(F.struct("epoch", "accuracy", "row_loss")).alias("_last"),
        F.max(F.when(F.col("accuracy").isNotNull(),
                     F.struct(F.col("accuracy"), (-F.col("epoch")).alias("_e"), F.col("epoch"))))
        .alias("_best"))
    settings = trainlog.run_settings(clean).select("run_id", "model", "lr")
    return per_run.join(settings, "run_id").select(
        "run_id", "model", "lr",
        F.col("_last.epoch").cast("int").alias("last_epoch"),
        F.col("_last.accuracy").alias("last_accuracy"), F.col("_last.row_loss").alias("last_loss"),
        F.col("_best.epoch").cast("int").alias("best_epoch"),
        F.col("_best.accuracy").alias("best_accuracy"))


def segmenter_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Epochs at which each segmentation run saves a checkpoint."""
    clean = _clean(spark, root).where(F.col("model").startswith("unet"))
    return trainlog.checkpoints(trainlog.epoch_curves(clean))
