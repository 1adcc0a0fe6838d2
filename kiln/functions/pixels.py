"""Pixel decoding and image arithmetic as Arrow-batched Pandas UDFs.

Images arrive as raw bytes. Turning them into numbers, resizing and
channel conversion are whole-array NumPy operations on each Arrow batch:
Spark partitions and schedules the images, NumPy does the per-image maths.
Numbers take many times the room of the bytes, so what makes much of them
works through a batch in pieces of about ``PIECE_VALUES`` numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE_VALUES = 1 << 20


def pieces(rows: int, values_each: int) -> Iterator[slice]:
    """Slices that cover ``rows`` rows, each of about ``PIECE_VALUES`` values and one row at least."""
    step = max(1, PIECE_VALUES // max(1, values_each))
    return (slice(at, min(rows, at + step)) for at in range(0, rows, step))


def byte_values(data: pa.Array) -> pa.Array:
    """Lists of the unsigned byte values of binary values, made from the column's buffer in one step."""
    sizes = pc.fill_null(pc.binary_length(data), 0).to_numpy(zero_copy_only=False)
    values = np.frombuffer(b"".join(v.as_buffer() for v in data if v.is_valid), dtype=np.uint8).astype(np.int32)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values), mask=pc.is_null(data))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def bytes_to_ints(data: pa.Array) -> pa.Array:
    """Binary column to a list of unsigned byte values."""
    return byte_values(data)


def interpolation_matrix(size_in: int, size_out: int) -> np.ndarray:
    """Bilinear weights (size_out x size_in) with half-pixel centres, clamped at edges."""
    pos = (np.arange(size_out) + 0.5) * size_in / size_out - 0.5
    pos = np.clip(pos, 0.0, size_in - 1)
    lo = np.floor(pos).astype(int)
    hi = np.minimum(lo + 1, size_in - 1)
    frac = pos - lo
    m = np.zeros((size_out, size_in))
    m[np.arange(size_out), lo] += 1.0 - frac
    m[np.arange(size_out), hi] += frac
    return m


def resized(data: pd.Series, height: pd.Series, width: pd.Series, size: int) -> pd.Series:
    """Images of any size, as bytes, scaled bilinearly to size x size floats; None for an image without pixels."""
    out = pd.Series([None] * len(data), dtype=object)
    for (h, w), rows in data.groupby([height.to_numpy(), width.to_numpy()]).indices.items():
        if h * w == 0:
            continue
        imgs = np.stack([np.frombuffer(data.iloc[i], dtype=np.uint8) for i in rows]).astype(np.float64)
        scaled = np.einsum("yh,nhw,xw->nyx", interpolation_matrix(h, size), imgs.reshape(-1, h, w),
                           interpolation_matrix(w, size), optimize=True)
        scaled = np.clip(scaled, 0.0, 255.0).astype(np.float32).reshape(len(rows), -1)
        for i, pixels in zip(rows, scaled):
            out.iat[i] = pixels
    return out


def resize_udf(size: int):
    """A Pandas UDF of (bytes, height, width) that scales images of any size to size x size floats.

    An image without pixels gives NULL. A batch is returned whole; :func:`resize_images` returns it in pieces.
    """
    @F.pandas_udf(T.ArrayType(T.FloatType()))
    def resize(data: pd.Series, height: pd.Series, width: pd.Series) -> pd.Series:
        return resized(data, height, width, size)

    return resize


def resized_pieces(batches: Iterator[pd.DataFrame], key: str, size: int) -> Iterator[pd.DataFrame]:
    """``key, size, pixels`` of batches of ``key, pixels, height, width``, in small pieces of each batch."""
    for batch in batches:
        largest = int(max((batch["height"] * batch["width"]).max(), size * size)) if len(batch) else 1
        for piece in pieces(len(batch), largest):
            part = batch.iloc[piece].reset_index(drop=True)
            yield pd.DataFrame({key: part[key], "size": size,
                                "pixels": resized(part["pixels"], part["height"], part["width"], size)})


def resize_images(images: DataFrame, key: str, size: int) -> DataFrame:
    """``key, size, pixels`` of images (``key, pixels, height, width``) scaled as by :func:`resize_udf`."""
    kind = images.schema[key].dataType.simpleString()
    return images.select(key, "pixels", "height", "width").mapInPandas(
        lambda batches: resized_pieces(batches, key, size), f"{key} {kind}, size int, pixels array<float>")


def gray_bytes(pixels: np.ndarray, channels: int) -> np.ndarray:
    """One channel from 1 or 3 interleaved channels: round(0.299R + 0.587G + 0.114B)."""
    if channels == 1:
        return pixels.astype(np.int64)
    px = pixels.reshape(-1, channels).astype(np.int64)
    return (299 * px[:, 0] + 587 * px[:, 1] + 114 * px[:, 2] + 500) // 1000
