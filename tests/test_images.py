"""Pixel decoding, resizing, masks and segmentation scores."""

import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kiln.functions.pixels import (PIECE_VALUES, bytes_to_ints, gray_bytes, interpolation_matrix, resize_udf,
                                   resized_pieces)
from kiln.operators import images as I


def brute_bilinear(img, size):
    h, w = img.shape
    out = np.zeros((size, size))
    for i in range(size):
        for j in range(size):
            y = min(max((i + 0.5) * h / size - 0.5, 0), h - 1)
            x = min(max((j + 0.5) * w / size - 0.5, 0), w - 1)
            y0, x0 = int(np.floor(y)), int(np.floor(x))
            y1, x1 = min(y0 + 1, h - 1), min(x0 + 1, w - 1)
            fy, fx = y - y0, x - x0
            out[i, j] = ((1 - fy) * ((1 - fx) * img[y0, x0] + fx * img[y0, x1])
                         + fy * ((1 - fx) * img[y1, x0] + fx * img[y1, x1]))
    return out


def test_resize_matches_brute_force_and_keeps_constants(spark):
    rng = np.random.default_rng(0)
    imgs = [rng.integers(0, 256, size=(28, 28), dtype=np.uint8), np.full((28, 28), 77, dtype=np.uint8)]
    df = spark.createDataFrame([(i, bytearray(m.tobytes())) for i, m in enumerate(imgs)], "id long, px binary")
    out = {r["id"]: np.array(r["p"]) for r in df.select("id", resize_udf(32)("px", F.lit(28), F.lit(28)).alias("p")).collect()}
    assert np.allclose(out[0].reshape(32, 32), brute_bilinear(imgs[0].astype(float), 32), atol=1e-4)
    assert np.all(out[1] == 77.0)
    assert interpolation_matrix(28, 64).sum(axis=1) == pytest.approx(np.ones(64))


def test_mask_threshold_and_gray():
    assert list((gray_bytes(np.array([127, 128], dtype=np.uint8), 1) >= 128).astype(int)) == [0, 1]
    rgb = np.array([128, 128, 128, 10, 200, 30], dtype=np.uint8)
    assert list(gray_bytes(rgb, 3)) == [128, round(0.299 * 10 + 0.587 * 200 + 0.114 * 30)]


def test_segmentation_counts_known_answer():
    c = I.segmentation_counts(np.array([0.9, 0.5, 0.6, 0.1]), np.array([1.0, 1.0, 0.0, 0.0]))
    assert c["bce"] == pytest.approx(0.455040, abs=1e-6)
    dice = (2 * c["inter"] + 1e-6) / (c["pred_pos"] + c["true_pos"] + 1e-6)
    iou = (c["inter"] + 1e-6) / (c["pred_pos"] + c["true_pos"] - c["inter"] + 1e-6)
    assert round(dice, 4) == 0.5 and round(iou, 4) == 0.3333
    empty = I.segmentation_counts(np.array([0.1, 0.2]), np.array([0.0, 0.0]))
    assert (2 * empty["inter"] + 1e-6) / (empty["pred_pos"] + empty["true_pos"] + 1e-6) == 1.0


def test_digit_checks(spark):
    good = bytearray(range(256)) * 3 + bytearray(16)
    rows = [(1, I.TRAIN_SHARD, 0, 28, 28, good, 3), (1, I.TRAIN_SHARD, 0, 28, 28, good, 3),
            (2, I.TEST_SHARD, 0, 28, 28, good[:700], 4), (3, I.TEST_SHARD, 1, 28, 28, good, None),
            (4, I.TEST_SHARD, 2, 28, 28, good, 12)]
    df = spark.createDataFrame(rows, "image_id long, shard string, ordinal int, height int, width int, "
                                     "pixels binary, label int")
    checked = {r["image_id"]: (r["split"], r["reason"]) for r in I.checked_digits(df).collect()}
    assert checked == {1: ("train", None), 2: ("test", "pixels"), 3: ("test", "label"), 4: ("test", "label")}
    px = I.digit_pixels(I.valid_digits(df)).collect()
    assert len(px) == 1 and px[0]["pixels"][:3] == [0, 1, 2] and len(px[0]["pixels"]) == 784


def test_dense_formula_weights():
    (w0, b0), *_ = I.formula_weights((784, 512, 256, 128, 10))
    assert w0.shape == (512, 784)
    assert w0[0, 0] == -5 / 16 and w0[1, 2] == ((7 + 6) % 11 - 5) / 16
    assert list(b0[:3]) == [-0.125, 0.0, 0.125]


def test_scan_stem(spark):
    df = spark.createDataFrame([("train/image/a_1_scan.png",), ("test/mask/b_vessel.png",), ("x/y/plain.png",)], "p string")
    assert [r[0] for r in df.select(I.scan_stem(F.col("p"))).collect()] == ["a_1", "b", "plain.png"]


def test_resize_takes_images_of_any_size(spark):
    rows = [(1, bytes([9] * 6), 2, 3), (2, bytes(range(16)), 4, 4), (3, b"", 0, 4), (4, bytes([7] * 6), 2, 3)]
    df = spark.createDataFrame(rows, "id int, px binary, h int, w int").coalesce(1)
    out = {r["id"]: r["p"] for r in df.select("id", resize_udf(4)("px", "h", "w").alias("p")).collect()}
    assert out == {1: [9.0] * 16, 2: [float(v) for v in range(16)], 3: None, 4: [7.0] * 16}


def test_splitting_digits_shuffles_no_pixels(spark, data_root):
    digits = spark.read.parquet(f"{data_root}/sf0.001/digit_images.parquet")
    plan = I.valid_digits(digits).select("image_id", "split")._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate" in line]
    assert grouped and not any("pixels" in line for line in grouped)


def test_pixel_lists_are_made_from_the_arrow_column():
    data = pa.array([b"\x00\xff", None, b"", b"\x07"], pa.binary())
    assert bytes_to_ints.func(data).to_pylist() == [[0, 255], None, [], [7]]
    assert bytes_to_ints.func(data.slice(1, 3)).to_pylist() == [None, [], [7]]


def test_enlarged_digits_are_handed_on_in_pieces():
    n = 50
    batch = pd.DataFrame({"id": range(n), "pixels": [bytes([i]) * 784 for i in range(n)], "height": 28, "width": 28})
    parts = list(resized_pieces(iter([batch]), "id", 224))
    assert max(len(p) for p in parts) * 224 * 224 <= PIECE_VALUES
    assert [i for p in parts for i in p["id"]] == list(range(n))
    assert all((x == i).all() and len(x) == 224 * 224 for p in parts for i, x in zip(p["id"], p["pixels"]))


def test_decoded_scans_are_handed_on_in_pieces():
    n, side = 30, 256
    image = np.tile(np.array([0, 51, 255], dtype=np.uint8), side * side).tobytes()
    batch = pd.DataFrame({"split": "train", "stem": [str(i) for i in range(n)], "height": side, "width": side,
                          "image_data": [image] * n, "mask_data": [bytes([127, 128]) * (side * side // 2)] * n, "mask_channels": 1})
    parts = list(I.decode_scans(iter([batch])))
    assert max(len(p) for p in parts) * 3 * side * side <= PIECE_VALUES
    assert [s for p in parts for s in p["stem"]] == list(batch["stem"])
    first = parts[0].iloc[0]
    assert np.array_equal(first["pixels"].reshape(3, -1)[:, 0], np.array([0, 0.2, 1], dtype=np.float32))
    assert list(first["mask"][:4]) == [0, 1, 0, 1]


def test_scoring_holds_few_digits_as_numbers():
    pixels = pd.Series([bytes([i % 256]) * 784 for i in range(10000)])
    score = I.dense_logits_udf().func
    tracemalloc.start()
    logits = score(pixels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10000 * 784 * 8      # less than all digits as numbers once
    assert len(logits) == 10000 and np.allclose(logits[9999], score(pixels[9999:])[0])
