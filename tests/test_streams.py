"""Streams fed in chunks, stopped and resumed, end equal to the batch jobs."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kiln.plans import county, training_logs
from kiln.streaming import county_streams, monitor_stream


def land(df, root, name, chunks, order):
    """Write ``df`` as ``chunks`` successive landings into ``root/name.parquet``."""
    ranked = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(*order))).persist()
    for c in range(1, chunks + 1):
        yield lambda c=c: ranked.where(F.col("_chunk") == c).drop("_chunk").coalesce(1).write.mode(
            "append").parquet(os.path.join(root, f"{name}.parquet"))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def odd(data_root):
    """The small tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def resumed_stream(spark, src_df, name, order, run, extra_tables=()):
    root = tempfile.mkdtemp(prefix="kiln-stream-src-")
    for tname, tdf in extra_tables:
        tdf.write.parquet(os.path.join(root, f"{tname}.parquet"))
    state = tempfile.mkdtemp(prefix="kiln-stream-state-")
    landings = list(land(src_df, root, name, 3, order))
    landings[0]()
    run(spark, root, state=state, max_files_per_trigger=1)   # first run, then a stop
    landings[1]()
    landings[2]()
    return root, run(spark, root, state=state, max_files_per_trigger=1)   # resumed run


def test_current_rows_stream_with_late_rows_and_restart(spark, odd):
    records = spark.read.parquet(os.path.join(odd, "county_records.parquet"))
    root, out = resumed_stream(spark, records, "county_records", [F.desc("received_at")],
                               county_streams.county_current_rows_stream)
    assert rows(out) == rows(county.county_current_rows(spark, odd))


def test_score_stream_matches_batch_scoring(spark, odd):
    records = spark.read.parquet(os.path.join(odd, "county_records.parquet"))
    tensors = spark.read.parquet(os.path.join(odd, "model_tensors.parquet"))
    root, out = resumed_stream(spark, records, "county_records", [F.desc("received_at")],
                               county_streams.county_score_stream, [("model_tensors", tensors)])
    assert rows(out) == rows(county.county_linear_score(spark, odd))


def test_a_resumed_scoring_stream_keeps_its_model(spark, odd, out_dir):
    state, tensors = os.path.join(out_dir, "state"), spark.read.parquet(os.path.join(odd, "model_tensors.parquet"))
    oldest = tensors.where("model = 'linear_county'").agg(F.min("version")).first()[0]
    for name, df in (("model_tensors", tensors.where(F.col("version") == oldest)),
                     ("county_records", spark.read.parquet(os.path.join(odd, "county_records.parquet")))):
        df.write.parquet(os.path.join(out_dir, f"{name}.parquet"))
    before = rows(county_streams.county_score_stream(spark, out_dir, state=state))
    tensors.where(F.col("version") != oldest).write.mode("append").parquet(os.path.join(out_dir, "model_tensors.parquet"))
    spark.read.parquet(os.path.join(odd, "county_records.parquet")).write.mode("append").parquet(os.path.join(out_dir, "county_records.parquet"))
    assert rows(county_streams.county_score_stream(spark, out_dir, state=state)) == before


def test_training_monitor_stream_matches_curves(spark, odd):
    logs = spark.read.parquet(os.path.join(odd, "train_batches.parquet"))
    root, out = resumed_stream(spark, logs, "train_batches", [F.desc("logged_at")],
                               monitor_stream.training_monitor_stream)
    assert rows(out) == rows(training_logs.epoch_metrics(spark, odd))
