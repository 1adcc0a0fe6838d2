"""Digit and scan preparation: validation, splits, normalisation, batching,
and the fixed-weight dense classifier used to check scoring end to end.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.hashing import hash32
from kiln.functions.pixels import bytes_to_ints, gray_bytes, interpolation_matrix, pieces
from kiln.operators.ranking import rank_by_hash
from kiln.operators.splits import ratio_split
from kiln.session import cut_lineage, ship_package

TRAIN_SHARD = "train-images-idx3-ubyte"
TEST_SHARD = "t10k-images-idx3-ubyte"
TRAIN_MEAN, TRAIN_STD = 0.1307, 0.3081   # digit normalisation used in training
SCORE_MEAN, SCORE_STD = 0.5, 0.5          # the alternative used by quick scoring
DENSE_LAYERS = [784, 512, 256, 128, 10]   # the dense digit classifier


# ------------------------------------------------------------------ digits

def checked_digits(images: DataFrame) -> DataFrame:
    """De-duplicated digit rows with split and a rejection reason (NULL when valid).

    Rows are judged before repeats are dropped, so jobs that need no pixels don't shuffle them."""
    reason = (F.when(F.octet_length("pixels") != F.col("height") * F.col("width"), "pixels")
              .when(F.col("label").isNull() | ~F.col("label").between(0, 9), "label"))
    split = F.when(F.col("shard") == TRAIN_SHARD, "train").when(F.col("shard") == TEST_SHARD, "test")
    return images.withColumn("split", split).withColumn("reason", reason).dropDuplicates(["image_id"])


def valid_digits(images: DataFrame) -> DataFrame:
    return checked_digits(images).where(F.col("reason").isNull() & F.col("split").isNotNull())


def digit_pixels(valid: DataFrame) -> DataFrame:
    ship_package(valid.sparkSession)
    return valid.select("image_id", "split", "ordinal", "label",
                        bytes_to_ints(F.col("pixels")).alias("pixels"))


def normalized(pixels: Column, mean: float = TRAIN_MEAN, std: float = TRAIN_STD) -> Column:
    """``(v/255 - mean)/std`` for every byte, as floats."""
    return F.transform(pixels, lambda v: ((v / 255.0 - mean) / std).cast("float"))


def split_digits(valid: DataFrame, seed: int = 42, train_share: float = 0.9) -> DataFrame:
    """(image_id, split): test shard stays test; the train shard is cut by hash rank."""
    train = valid.where(F.col("split") == "train")
    cut = ratio_split(train, "image_id", [train_share, 1.0 - train_share], ["train", "val"], seed)
    test = valid.where(F.col("split") == "test").select("image_id", F.lit("test").alias("split"))
    return cut.unionByName(test)


def epoch_batches(train_ids: DataFrame, n_rows: int, epochs: int = 10, batch_size: int = 128) -> DataFrame:
    """(image_id, epoch, batch): a fresh hash order every epoch, fixed-size batches."""
    per_epoch = train_ids.select("image_id", F.explode(F.sequence(F.lit(1), F.lit(epochs))).alias("epoch"))
    hashed = per_epoch.withColumn("_h", hash32(F.col("epoch"), F.col("image_id")))
    ranked = rank_by_hash(hashed, "_h", "image_id", n_rows, by=["epoch"])
    return ranked.select("image_id", F.col("epoch").cast("int").alias("epoch"),
                         F.floor((F.col("rank") - 1) / batch_size).cast("int").alias("batch"))


def sample_smallest_hash(rows: DataFrame, key: str, fraction: float, seed: int = 0) -> DataFrame:
    """Rows with the floor(fraction * n) smallest hashes of their key."""
    rows = cut_lineage(rows)
    n = rows.count()
    k = int(np.floor(fraction * n))
    ranked = rank_by_hash(rows.withColumn("_h", hash32(seed, F.col(key))), "_h", key, n)
    return ranked.where(F.col("rank") <= k).drop("_h", "rank")


def smallest_hash_rows(rows: DataFrame, key: str, k: int, seed: int = 0) -> DataFrame:
    """The ``k`` rows with the smallest hashes of their key (a repeatable sample of fixed size)."""
    rows = cut_lineage(rows)
    n = rows.count()
    ranked = rank_by_hash(rows.withColumn("_h", hash32(seed, F.col(key))), "_h", key, n)
    return ranked.where(F.col("rank") <= k).drop("_h", "rank")


@functools.lru_cache(maxsize=4)
def formula_weights(layers: tuple[int, ...]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Stand-in weights W[L][o][i] = ((7o + 3i + 5L) mod 11 - 5)/16, b[o] = (o mod 3 - 1)/8."""
    out = []
    for layer, (n_in, n_out) in enumerate(zip(layers[:-1], layers[1:])):
        o = np.arange(n_out)[:, None]
        i = np.arange(n_in)[None, :]
        w = ((7 * o + 3 * i + 5 * layer) % 11 - 5) / 16.0
        b = ((np.arange(n_out) % 3) - 1) / 8.0
        out.append((w, b))
    return out


def mlp_forward(x: np.ndarray, params: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """ReLU after every layer but the last."""
    h = x
    for k, (w, b) in enumerate(params):
        h = h @ w.T + b
        if k < len(params) - 1:
            np.maximum(h, 0.0, out=h)
    return h


def dense_logits_udf(params: list[tuple[np.ndarray, np.ndarray]] | None = None,
                     mean: float = TRAIN_MEAN, std: float = TRAIN_STD):
    """Pandas UDF: raw pixel bytes to the dense classifier's logits."""
    fixed = params

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def logits(data: pd.Series) -> pd.Series:
        if len(data) == 0:
            return pd.Series([], dtype=object)
        weights = fixed if fixed is not None else formula_weights(tuple(DENSE_LAYERS))
        out = []
        for piece in pieces(len(data), len(data.iloc[0])):
            x = np.stack([np.frombuffer(b, dtype=np.uint8) for b in data.iloc[piece]]).astype(np.float64)
            out.extend(mlp_forward((x / 255.0 - mean) / std, weights))
        return pd.Series(out)

    return logits


# ------------------------------------------------------------------- scans

def scan_stem(path: Column) -> Column:
    """File name without its folder and without the last underscore and what follows."""
    name = F.element_at(F.split(path, "/"), -1)
    return F.regexp_replace(name, "_[^_]*$", "")


SIZES = ("height", "width", "channels")


def scan_pairs(files: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """``split, stem, image_path, mask_path`` of every image with data and mask that share split and stem.

    Further ``columns`` of both files follow, as ``image_<column>`` and ``mask_<column>``. Each file crosses one join.
    """
    def side(kind: str) -> DataFrame:
        rows = files.where(F.col("kind") == kind)
        rows = rows.where(F.octet_length("data") > 0) if kind == "image" else rows
        return rows.select("split", scan_stem(F.col("path")).alias("stem"),
                           *(F.col(c).alias(f"{kind}_{c}") for c in ("path", *columns)))

    return side("image").join(side("mask"), ["split", "stem"])


def unpaired_scans(files: DataFrame) -> DataFrame:
    """Images and masks without a partner, and images with empty data."""
    tagged = files.withColumn("stem", scan_stem(F.col("path")))
    images = tagged.where(F.col("kind") == "image")
    empty = images.where(F.octet_length("data") == 0).select("split", "stem", "path", "kind",
                                                               F.lit("empty data").alias("reason"))
    usable = images.where(F.octet_length("data") > 0)
    masks = tagged.where(F.col("kind") == "mask")
    lone_images = usable.join(masks.select("split", "stem"), ["split", "stem"], "left_anti").select(
        "split", "stem", "path", "kind", F.lit("no mask").alias("reason"))
    lone_masks = masks.join(usable.select("split", "stem"), ["split", "stem"], "left_anti").select(
        "split", "stem", "path", "kind", F.lit("no image").alias("reason"))
    return empty.unionByName(lone_images).unionByName(lone_masks)


def scan_problem() -> Column:
    """Why a pair with its sizes and data (see :func:`scan_pairs`) cannot be decoded, or NULL."""
    def wrong(kind: str, channels: Column) -> Column:
        return F.octet_length(f"{kind}_data") != F.col(f"{kind}_height") * F.col(f"{kind}_width") * channels

    return (F.when(wrong("image", F.lit(3)), "image byte count")
            .when(~F.col("mask_channels").isin(1, 3) | wrong("mask", F.col("mask_channels")), "mask byte count")
            .when((F.col("image_height") != F.col("mask_height")) | (F.col("image_width") != F.col("mask_width")), "size mismatch"))


PREPARED = "split string, stem string, height int, width int, pixels array<float>, mask array<tinyint>"


def decode_scans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Image bytes (HWC, 3 channels) to CHW floats in [0, 1] and mask bytes to 0 or 1, in small pieces of each batch."""
    shares = (np.arange(256) / 255.0).astype(np.float32)
    for batch in batches:
        largest = int((batch["height"] * batch["width"]).max()) if len(batch) else 1
        for piece in pieces(len(batch), 3 * largest):
            part = batch.iloc[piece]
            pixels = [shares[np.frombuffer(b, dtype=np.uint8).reshape(-1, 3).T.reshape(-1)] for b in part["image_data"]]
            masks = [(gray_bytes(np.frombuffer(b, dtype=np.uint8), int(c)) >= 128).astype(np.int8)
                     for b, c in zip(part["mask_data"], part["mask_channels"])]
            yield part[["split", "stem", "height", "width"]].assign(pixels=pixels, mask=masks)


def decode_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs (see :func:`scan_pairs`, with sizes and data) as numbers (see :func:`decode_scans`)."""
    ship_package(pairs.sparkSession)
    return pairs.select("split", "stem", F.col("image_height").alias("height"), F.col("image_width").alias("width"),
                        "image_data", "mask_data", "mask_channels").mapInPandas(decode_scans, PREPARED)


TRAINING_SCAN = "split string, stem string, orientation int, size int, pixels array<float>, mask array<tinyint>"


def training_scans(pairs: DataFrame, size: int, turned: Column) -> DataFrame:
    """Pairs (see :func:`scan_pairs`, with sizes and data) as ``size`` x ``size`` training input.

    Where ``turned`` is true a pair comes in eight orientations: orientation k is mirrored left to right from k = 4 on,
    then turned clockwise by k mod 4 quarter turns. Pairs are decoded one at a time, so memory doesn't grow with ``size``.
    """
    ship_package(pairs.sparkSession)

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples(index=False):
                rows, columns = interpolation_matrix(r.image_height, size), interpolation_matrix(r.image_width, size)
                image = np.frombuffer(r.image_data, np.uint8).reshape(r.image_height, r.image_width, 3).astype(np.float64)
                gray = gray_bytes(np.frombuffer(r.mask_data, np.uint8), int(r.mask_channels)).reshape(r.image_height, r.image_width)
                planes = np.stack([rows @ plane @ columns.T for plane in (*np.moveaxis(image, 2, 0), gray.astype(np.float64))])
                out = []
                for k in range(8 if r.turned else 1):
                    turned = np.rot90(planes[:, :, ::-1] if k >= 4 else planes, -(k % 4), axes=(1, 2))
                    out.append((r.split, r.stem, k, size, (turned[:3] / 255).astype(np.float32).reshape(-1),
                                (turned[3] > 127.5).astype(np.int8).reshape(-1)))
                yield pd.DataFrame(out, columns=["split", "stem", "orientation", "size", "pixels", "mask"])

    needed = ["split", "stem", "image_height", "image_width", "image_data", "mask_channels", "mask_data"]
    return pairs.select(*needed, turned.alias("turned")).mapInPandas(prepare, TRAINING_SCAN)


SCORES = T.StructType([T.StructField(n, t) for n, t in [
    ("pixels", T.LongType()), ("pred_pos", T.LongType()), ("true_pos", T.LongType()),
    ("inter", T.LongType()), ("bce", T.DoubleType())]])


def segmentation_counts(p: np.ndarray, y: np.ndarray) -> dict:
    """Pixel counts and mean binary cross-entropy (logs floored at -100)."""
    with np.errstate(divide="ignore"):
        log_p = np.maximum(np.log(p), -100.0)
        log_q = np.maximum(np.log(1.0 - p), -100.0)
    bce = -(y * log_p + (1.0 - y) * log_q)
    pred = p > 0.5
    truth = y == 1.0
    return {"pixels": int(len(p)), "pred_pos": int(pred.sum()), "true_pos": int(truth.sum()),
            "inter": int((pred & truth).sum()), "bce": float(bce.mean())}


@F.pandas_udf(SCORES)
def standin_scores(image: pd.Series, mask: pd.Series, mask_channels: pd.Series) -> pd.DataFrame:
    """Counts and pixel cross-entropy of the stand-in probability p = 1 - G/255."""
    rows = []
    for img, msk, ch in zip(image, mask, mask_channels):
        green = np.frombuffer(img, dtype=np.uint8).reshape(-1, 3)[:, 1].astype(np.float64)
        y = (gray_bytes(np.frombuffer(msk, dtype=np.uint8), int(ch)) >= 128).astype(np.float64)
        rows.append(segmentation_counts(1.0 - green / 255.0, y))
    return pd.DataFrame(rows, columns=["pixels", "pred_pos", "true_pos", "inter", "bce"])
