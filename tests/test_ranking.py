"""Exact ranks, splits and latest-row resolution against brute-force versions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kiln.functions.hashing import hash32, unit_hash
from kiln.operators.latest import latest_per_key, nulls_lowest
from kiln.operators.ranking import rank_by_hash, rank_sorted, rank_within_groups
from kiln.operators.splits import nested_sizes, nested_split, ratio_sizes


def test_portable_hash_value(spark):
    row = spark.range(1).select(hash32(100, F.lit(0)).alias("h"), unit_hash(100, F.lit(0)).alias("u")).first()
    assert row["h"] == 2483841418
    assert row["u"] == pytest.approx(2483841418 / 2 ** 32)


def test_rank_by_hash_equals_global_row_number(spark):
    df = spark.range(5000).withColumnRenamed("id", "k").repartition(9)
    df = df.withColumn("h", hash32(7, F.col("k")) % 1000)   # forces many ties in the hash
    got = {r["k"]: r["rank"] for r in rank_by_hash(df, "h", "k", 5000).collect()}
    want = {r["k"]: r["rn"] for r in df.withColumn(
        "rn", F.row_number().over(Window.orderBy("h", "k"))).collect()}
    assert got == want


def test_rank_within_groups_with_one_hot_group(spark):
    rows = [(1 if i % 3 else i % 7, i * 5 + (i % 4)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, node long").repartition(6)
    got = {r["node"]: r["rank"] for r in rank_within_groups(df, "g", "node", width=64).collect()}
    want = {r["node"]: r["rn"] for r in df.withColumn(
        "rn", F.row_number().over(Window.partitionBy("g").orderBy("node"))).collect()}
    assert got == want


def test_split_sizes():
    assert nested_sizes(11) == (6, 2, 3)
    assert ratio_sizes(600, [0.8, 0.1, 0.1]) == [480, 60, 60]


def test_nested_split_is_complete_disjoint_and_partition_independent(spark):
    df = spark.range(1001).withColumnRenamed("id", "k")
    a = {r["k"]: r["split"] for r in nested_split(df.repartition(3), "k").collect()}
    b = {r["k"]: r["split"] for r in nested_split(df.repartition(11), "k").collect()}
    assert a == b and len(a) == 1001
    counts = {s: sum(1 for v in a.values() if v == s) for s in ("train", "val", "test")}
    assert (counts["train"], counts["val"], counts["test"]) == nested_sizes(1001)


def test_latest_per_key_ignores_order_and_repeats(spark):
    # made-up deliveries: (key, time, target, value)
    rows = [(1, 10, 5.0, "a"), (1, 20, None, "b"), (1, 20, 3.0, "c"), (2, 5, 1.0, "x"),
            (2, 5, 1.0, "x"), (3, 7, None, "only")]
    order = [F.col("t"), *nulls_lowest("target")]
    results = []
    for seed in range(3):
        shuffled = rows * 2
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "key long, t long, target double, v string").repartition(4)
        results.append(sorted(tuple(r) for r in latest_per_key(df, ["key"], order).collect()))
    assert results[0] == results[1] == results[2]
    assert results[0] == [(1, 20, 3.0, "c"), (2, 5, 1.0, "x"), (3, 7, None, "only")]


def test_text_is_ranked_as_sorted(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ab") if i % 3 else "a", rng.choice(["", "B", "a", "é", "a b", "\U0001F600", "\uffee"]) * rng.randint(0, 3), i)
            for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, name string, i int").repartition(9)
    found = {(r.g, r["rank"]): (r.name, r.i) for r in rank_sorted(df, ["g"], ["name", "i"]).collect()}
    for g in "ab":
        ordered = sorted((name, i) for at, name, i in rows if at == g)
        assert [found[g, k + 1] for k in range(len(ordered))] == ordered
