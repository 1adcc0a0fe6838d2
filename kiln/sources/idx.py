"""A data source for digit images in the IDX format, read by many tasks however large a file is.

An IDX file is a header (a magic number, then one size for each dimension, as big-endian 32-bit integers) and
the records, all of one length. So a range of records is a range of bytes: each task reads its own range of
the image file and the same range of the label file, and images meet their labels without a join.
Files ending in ``.gz`` can't be entered in the middle and are read by one task each, as a stream.
"""

from __future__ import annotations

import gzip
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from kiln.functions.pixels import byte_values
from kiln.session import ship_package

IDX_IMAGES = 0x00000803  # unsigned bytes, three dimensions
IDX_LABELS = 0x00000801  # unsigned bytes, one dimension
TASK_BYTES = 32 << 20
BATCH_RECORDS = 4096
SCHEMA = "shard string, ordinal long, height int, width int, pixels binary, label int"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path else os.path.abspath(path.removeprefix("file:")))


class Records:
    """The header and any range of records of one IDX file."""

    def __init__(self, path: str, magic: int):
        self.path, self.packed = path, path.endswith(".gz")
        self.system, self.inner = file_system(path)
        head = self._stream(0)
        start = head.read(4 + 4 * (magic & 0xFF))
        if len(start) < 4 + 4 * (magic & 0xFF) or struct.unpack(">I", start[:4])[0] != magic:
            raise ValueError(f"{path}: the header is not that of an IDX file of {'images' if magic == IDX_IMAGES else 'labels'}")
        self.count, *self.shape = struct.unpack(f">{magic & 0xFF}I", start[4:])
        self.header, self.size = len(start), int(np.prod(self.shape, dtype=np.int64)) if self.shape else 1
        length = self.header + self.count * self.size
        if not self.packed and self.system.get_file_info(self.inner).size != length:
            raise ValueError(f"{path}: {self.system.get_file_info(self.inner).size} bytes, but the header announces {length}")

    def _stream(self, skip: int):
        if self.packed:
            stream = gzip.GzipFile(fileobj=self.system.open_input_file(self.inner))
            while skip:
                skip -= len(stream.read(min(skip, 1 << 20))) or skip
            return stream
        stream = self.system.open_input_file(self.inner)
        stream.seek(skip)
        return stream

    def read(self, start: int, stop: int) -> Iterator[bytes]:
        """The bytes of records ``start`` to ``stop``, some thousand records at a time."""
        stream = self._stream(self.header + start * self.size)
        for at in range(start, stop, BATCH_RECORDS):
            wanted = (min(stop, at + BATCH_RECORDS) - at) * self.size
            data = stream.read(wanted)
            if len(data) != wanted:
                raise ValueError(f"{self.path}: ends before the {self.count} records that its header announces")
            yield data
        if self.packed and stop == self.count and stream.read(1):
            raise ValueError(f"{self.path}: goes on after the {self.count} records that its header announces")


@dataclass
class Range(InputPartition):
    images: str
    labels: str | None
    start: int
    stop: int


class IdxReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.labels = options["path"], options.get("labels")
        self.numbers = options.get("numbers") == "true"

    def _pairs(self) -> list[tuple[str, str | None]]:
        """Image files and their label files; in a folder they are told by name, and labels may be missing."""
        system, inner = file_system(self.path)
        if system.get_file_info(inner).type != fs.FileType.Directory:
            return [(self.path, self.labels)]
        base = self.path.rstrip("/")
        names = {os.path.basename(f.path) for f in system.get_file_info(fs.FileSelector(inner)) if f.is_file}
        out = []
        for name in sorted(n for n in names if "images-idx3" in n):
            label = name.removesuffix(".gz").replace("images-idx3", "labels-idx1")
            found = next((n for n in (label, f"{label}.gz") if n in names), None)
            out.append((f"{base}/{name}", found and f"{base}/{found}"))
        return out

    def partitions(self) -> list[InputPartition]:
        out = []
        for path, label_path in self._pairs():
            images = Records(path, IDX_IMAGES)
            if label_path:
                count = Records(label_path, IDX_LABELS).count
                if count != images.count:
                    raise ValueError(f"{path} has {images.count} images, but {label_path} has {count} labels")
            step = images.count if images.packed else max(1, TASK_BYTES // max(1, images.size))
            out += [Range(path, label_path, a, min(images.count, a + step)) for a in range(0, images.count, max(1, step))]
        return out or [Range("", None, 0, 0)]

    def read(self, partition: Range) -> Iterator[pa.RecordBatch]:
        if partition.start == partition.stop:
            return
        images = Records(partition.images, IDX_IMAGES)
        pixels = images.read(partition.start, partition.stop)
        labels = Records(partition.labels, IDX_LABELS).read(partition.start, partition.stop) if partition.labels else None
        shard = os.path.basename(partition.images).removesuffix(".gz")
        for at, data in zip(range(partition.start, partition.stop, BATCH_RECORDS), pixels):
            n = len(data) // images.size
            offsets = pa.py_buffer(np.arange(n + 1, dtype=np.int32) * images.size)
            pixel = pa.Array.from_buffers(pa.binary(), n, [None, offsets, pa.py_buffer(data)])
            label = pa.array(np.frombuffer(next(labels), np.uint8).astype(np.int32)) if labels else pa.nulls(n, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * n, pa.string()), pa.array(np.arange(at, at + n)), *(pa.array([s] * n, pa.int32()) for s in images.shape),
                 byte_values(pixel) if self.numbers else pixel, label],
                ["shard", "ordinal", "height", "width", "pixels", "label"])
        if labels:
            next(labels, None)  # a packed file is checked at its end


class IdxSource(DataSource):
    """``spark.read.format("idx").option("labels", label_file).load(image_file)``, or ``load(folder)``.

    With the option ``numbers`` set to true, pixels are lists of integers instead of bytes."""

    @classmethod
    def name(cls) -> str:
        return "idx"

    def schema(self) -> str:
        return SCHEMA.replace("binary", "array<int>") if self.options.get("numbers") == "true" else SCHEMA

    def reader(self, schema) -> IdxReader:
        return IdxReader(self.options)


def read_idx(spark: SparkSession, path: str, labels: str | None = None, numbers: bool = False) -> DataFrame:
    """``shard, ordinal, height, width, pixels, label`` of every image at ``path``, a file or a folder.

    ``ordinal`` is the 0-based place in the file. Labels come from the file ``labels``, or in a folder from the file
    named alike. A wrong header or length and counts that differ fail the job, naming the file.
    With ``numbers`` the reading task itself turns pixels into lists of integers, which saves a second Python process a task.
    """
    ship_package(spark)
    spark.dataSource.register(IdxSource)
    reader = spark.read.format("idx").option("numbers", numbers)
    return (reader.option("labels", labels) if labels else reader).load(path)
