"""File readers: every test writes small files in the original formats (made
up for the test) and checks an exact round trip."""

import gzip
import os
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.sources import files, idx


def test_csv_keeps_quoted_commas_latin1_text_and_empty_cells(spark, out_dir):
    path = os.path.join(out_dir, "county.csv")
    text = ('record_id,geography,binned_inc,med_income\n'
            '1,"Marlowe County, Westland","(42300, 44900]",51000\n'
            '2,"Élan Parish, Westland",,\n')
    with open(path, "wb") as f:
        f.write(text.encode("latin-1"))
    rows = files.read_csv_table(spark, path).orderBy("record_id").collect()
    assert rows[0]["geography"] == "Marlowe County, Westland"
    assert rows[0]["binned_inc"] == "(42300, 44900]"
    assert rows[1]["geography"] == "Élan Parish, Westland"
    assert rows[1]["binned_inc"] is None and rows[1]["med_income"] is None
    assert rows[0]["med_income"] == 51000


def test_line_numbers_are_exact_across_many_file_splits(spark, out_dir):
    path = os.path.join(out_dir, "lines.txt")
    with open(path, "w") as f:
        f.write("".join(f"{i}\n" for i in range(1, 20001)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")      # about a dozen splits
    try:
        assert spark.read.text(path).rdd.getNumPartitions() > 1
        numbered = files.numbered_lines(spark, path)
        bad = numbered.where(F.col("line") != F.col("value").cast("long")).count()
        assert bad == 0 and numbered.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_graph_text_files_become_node_edge_and_label_tables(spark, out_dir):
    def write(part, lines):
        with open(os.path.join(out_dir, f"TOY_{part}.txt"), "w") as f:
            f.write("\n".join(lines) + "\n")

    write("A", ["1, 2", "2, 1", "2, 3", "3, 2", "4, 5", "5, 4"])
    write("graph_indicator", ["1", "1", "1", "2", "2"])
    write("graph_labels", ["3", "6"])
    write("node_attributes", ["1.5, 2.0", "0.0, -1.0", "3.25, 4.0", "5.0, 6.0", "7.0, 8.5"])
    write("node_labels", ["1", "2", "3", "1", "1"])
    tables = files.read_graph_dataset(spark, out_dir, "TOY")
    nodes = {r["node_id"]: r for r in tables["graph_nodes"].collect()}
    assert sorted(nodes) == [1, 2, 3, 4, 5]
    assert nodes[3]["graph_id"] == 1 and nodes[3]["node_label"] == 3 and nodes[3]["attrs"] == [3.25, 4.0]
    assert nodes[5]["graph_id"] == 2 and nodes[5]["attrs"] == [7.0, 8.5]
    edges = sorted((r["src"], r["dst"]) for r in tables["graph_edges"].collect())
    assert edges == [(1, 2), (2, 1), (2, 3), (3, 2), (4, 5), (5, 4)]
    assert sorted((r["graph_id"], r["label"]) for r in tables["graph_labels"].collect()) == [(1, 3), (2, 6)]


def _idx(magic: int, array: np.ndarray) -> bytes:
    return struct.pack(">I", magic) + struct.pack(f">{array.ndim}I", *array.shape) + array.tobytes()


def test_idx_images_and_labels_pair_by_position(spark, out_dir):
    folder = os.path.join(out_dir, "idx")
    os.makedirs(folder)
    rng = np.random.default_rng(0)
    train = rng.integers(0, 256, (7, 3, 4), dtype=np.uint8)
    train_labels = np.array([5, 0, 4, 1, 9, 2, 1], dtype=np.uint8)
    test = rng.integers(0, 256, (2, 3, 4), dtype=np.uint8)
    with open(os.path.join(folder, "train-images-idx3-ubyte"), "wb") as f:
        f.write(_idx(idx.IDX_IMAGES, train))
    with open(os.path.join(folder, "train-labels-idx1-ubyte.gz"), "wb") as f:
        f.write(gzip.compress(_idx(idx.IDX_LABELS, train_labels)))
    with open(os.path.join(folder, "t10k-images-idx3-ubyte"), "wb") as f:
        f.write(_idx(idx.IDX_IMAGES, test))           # no label file: labels stay missing
    rows = files.read_idx_digits(spark, folder).collect()
    assert len(rows) == 9 and len({r["image_id"] for r in rows}) == 9
    for r in rows:
        assert (r["height"], r["width"]) == (3, 4)
        source = train if r["shard"] == "train-images-idx3-ubyte" else test
        assert bytes(r["pixels"]) == source[r["ordinal"]].tobytes()
        if r["shard"] == "train-images-idx3-ubyte":
            assert r["label"] == train_labels[r["ordinal"]]
        else:
            assert r["label"] is None


def _png(path: str, pixels: np.ndarray) -> None:
    """A minimal 8-bit PNG (gray or RGB) written with zlib."""
    h, w, c = pixels.shape
    raw = b"".join(b"\x00" + pixels[y].tobytes() for y in range(h))

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", w, h, 8, {1: 0, 3: 2}[c], 0, 0, 0)
    with open(path, "wb") as f:
        f.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_scan_folders_decode_to_rgb_rows(spark, out_dir):
    root = os.path.join(out_dir, "scans")
    rng = np.random.default_rng(1)
    image = rng.integers(0, 256, (4, 5, 3), dtype=np.uint8)
    mask = (rng.random((4, 5, 1)) > 0.5).astype(np.uint8) * 255
    for split in ("train", "test"):
        for kind in ("image", "mask"):
            os.makedirs(os.path.join(root, split, kind))
    _png(os.path.join(root, "train", "image", "p1_scan.png"), image)
    _png(os.path.join(root, "train", "mask", "p1_vessel.png"), mask)
    _png(os.path.join(root, "test", "image", "p2_scan.png"), image[::-1].copy())
    rows = {r["path"]: r for r in files.read_scan_folder(spark, root).collect()}
    assert sorted(rows) == ["test/image/p2_scan.png", "train/image/p1_scan.png", "train/mask/p1_vessel.png"]
    img = rows["train/image/p1_scan.png"]
    assert (img["split"], img["kind"], img["height"], img["width"], img["channels"]) == ("train", "image", 4, 5, 3)
    assert bytes(img["data"]) == image.tobytes()
    msk = rows["train/mask/p1_vessel.png"]
    assert msk["channels"] == 1 and bytes(msk["data"]) == mask.tobytes()
    assert bytes(rows["test/image/p2_scan.png"]["data"]) == image[::-1].tobytes()


def test_camel_case_headers_become_the_county_column_names(spark, out_dir):
    path = os.path.join(out_dir, "cancer.csv")
    with open(path, "w") as f:                            # an invented county row
        f.write("avgAnnCount,TARGET_deathRate,PctNoHS18_24,popEst2015,Geography,binnedInc,PctBachDeg25_Over\n"
                "120.0,164.9,11.5,50000,\"Marlowe County, Westland\",\"(42300, 44900]\",19.6\n")
    df = files.read_csv_table(spark, path, snake_case_names=True)
    assert df.columns == ["avg_ann_count", "target_death_rate", "pct_no_hs18_24", "pop_est2015", "geography",
                          "binned_inc", "pct_bach_deg25_over"]
    assert df.first()["target_death_rate"] == 164.9


def test_idx_digits_feed_the_digit_jobs(spark, out_dir):
    from kiln.plans import digits

    folder, root = os.path.join(out_dir, "raw"), os.path.join(out_dir, "tables")
    os.makedirs(folder)
    rng = np.random.default_rng(2)
    for prefix, n in (("train", 10), ("t10k", 3)):
        with open(os.path.join(folder, f"{prefix}-images-idx3-ubyte"), "wb") as f:
            f.write(_idx(idx.IDX_IMAGES, rng.integers(0, 256, (n, 28, 28), dtype=np.uint8)))
        with open(os.path.join(folder, f"{prefix}-labels-idx1-ubyte"), "wb") as f:
            f.write(_idx(idx.IDX_LABELS, rng.integers(0, 10, n, dtype=np.uint8)))
    files.read_idx_digits(spark, folder).write.parquet(os.path.join(root, "digit_images.parquet"))
    counts = {r["split"]: r["count"] for r in digits.digit_split(spark, root).groupBy("split").count().collect()}
    assert counts == {"train": 9, "val": 1, "test": 3}


def test_files_that_are_no_images_are_listed(spark, out_dir):
    os.makedirs(os.path.join(out_dir, "train", "image"))
    with open(os.path.join(out_dir, "train", "image", "broken.png"), "wb") as f:
        f.write(b"made up for the test, not an image")
    assert files.read_scan_folder(spark, out_dir).count() == 0
    assert [r["path"].rsplit("/", 1)[1] for r in files.unreadable_scans(spark, out_dir).collect()] == ["broken.png"]


def _write(path, magic, array, cut=None):
    with open(path, "wb") as f:
        f.write(_idx(magic, array)[:cut])
    return str(path)


def test_one_idx_file_is_read_by_many_tasks(spark, tmp_path):
    rng = np.random.default_rng(3)
    n = 3 * (idx.TASK_BYTES // 784) + 17
    pixels, labels = rng.integers(0, 256, (n, 28, 28), dtype=np.uint8), rng.integers(0, 10, n, dtype=np.uint8)
    found = idx.read_idx(spark, _write(tmp_path / "a", idx.IDX_IMAGES, pixels), _write(tmp_path / "b", idx.IDX_LABELS, labels))
    assert found.rdd.getNumPartitions() == 4
    rows = found.selectExpr("ordinal", "label", "crc32(pixels) as crc").toPandas().sort_values("ordinal")
    assert rows.ordinal.tolist() == list(range(n)) and rows.label.tolist() == labels.tolist()
    assert rows.crc.tolist() == [zlib.crc32(p.tobytes()) for p in pixels]


def test_idx_pixels_become_numbers_where_they_are_read(spark, tmp_path):
    pixels = np.random.default_rng(4).integers(0, 256, (5, 2, 3), dtype=np.uint8)
    found = idx.read_idx(spark, _write(tmp_path / "a", idx.IDX_IMAGES, pixels), numbers=True)
    assert dict(found.dtypes)["pixels"] == "array<int>"
    assert [r["pixels"] for r in found.orderBy("ordinal").collect()] == pixels.reshape(5, 6).tolist()


def test_idx_files_that_are_wrong_are_named(spark, tmp_path):
    pixels, labels = np.zeros((5, 2, 2), np.uint8), np.zeros(4, np.uint8)
    images = _write(tmp_path / "images", idx.IDX_IMAGES, pixels)
    short, wrong = _write(tmp_path / "short", idx.IDX_IMAGES, pixels, -1), _write(tmp_path / "wrong", idx.IDX_LABELS, labels)
    for args, message in (((short,), "short: 35 bytes"), ((wrong,), "wrong: the header"), ((images, wrong), "5 images.*4 labels")):
        with pytest.raises(Exception, match=message):
            idx.read_idx(spark, *args).collect()
