"""URL filtering against a sorted array of 64-bit digests.

The block list is one file: a sorted array of xxhash keys, then the full entries. Every task
memory-maps it, probes all candidate keys of a batch of URLs with one binary search, and compares
the stored entry in full, so two strings with the same key are never confused.

Entries have three forms:

* ``example.com/de/``: the host and its subdomains, where the path starts with ``/de/``;
* ``example.com/``: the host and its subdomains, any path;
* ``casino.``: hosts with this label at any place.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from importlib import resources

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.session import read_table, ship_package

BLOCK, ALLOW = "block", "allow"
#: The number stored with a blocked label; site rules have 1 (block) or 0 (allow).
LISTED = 2
SITE_RULES = {"net/": BLOCK, "example.net/en/": ALLOW, "example.com/de/": BLOCK, "org/fr/": ALLOW}


def read_labels(lines: Iterable[str | None]) -> list[str]:
    """The host labels of a block list: one a line, in any case; ``#`` starts a comment."""
    labels = ((line or "").partition("#")[0].strip().strip(".").lower() for line in lines)
    return list(dict.fromkeys(label for label in labels if label))


def default_labels() -> list[str]:
    """The labels of ``blocked_labels.txt``: advertising, adult, betting, pill and link-farm hosts."""
    return read_labels(resources.files(__package__).joinpath("blocked_labels.txt").read_text("utf-8").splitlines())


class DigestArray:
    """A memory-mapped set of strings, each with a small number."""

    def __init__(self, path: str):
        header = np.memmap(path, np.int64, "r", shape=2)
        n, self.path_lengths = int(header[0]), np.memmap(path, np.int64, "r", 16, (int(header[1]),))
        at = 16 + 8 * len(self.path_lengths)
        self.keys = np.memmap(path, np.uint64, "r", at, (n,))
        self.offsets = np.memmap(path, np.int64, "r", at + 8 * n, (n + 1,))
        self.values = np.memmap(path, np.int64, "r", at + 16 * n + 8, (n,))
        self.text = np.memmap(path, np.uint8, "r", at + 24 * n + 8)

    @staticmethod
    def write(path: str, entries: Mapping[str, int]) -> None:
        raw = sorted((xxhash.xxh64_intdigest(e.encode()), e.encode(), v) for e, v in entries.items())
        lengths = sorted({len(e.partition("/")[2]) + 1 for e in entries if "/" in e})
        with open(path, "wb") as f:
            f.write(np.array([len(raw), len(lengths), *lengths], np.int64).tobytes())
            f.write(np.array([k for k, _, _ in raw], np.uint64).tobytes())
            f.write(np.cumsum([0, *(len(e) for _, e, _ in raw)]).astype(np.int64).tobytes())
            f.write(np.array([v for _, _, v in raw], np.int64).tobytes())
            f.write(b"".join(e for _, e, _ in raw) + b"\0")

    def find(self, wanted: list[bytes]) -> np.ndarray:
        """The number stored with each string, -1 where it is not in the set."""
        out = np.full(len(wanted), -1, np.int64)
        keys = np.fromiter((xxhash.xxh64_intdigest(w) for w in wanted), np.uint64, len(wanted))
        at = np.searchsorted(self.keys, keys)
        for i in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == keys) if len(self.keys) else ():
            j = at[i]
            while j < len(self.keys) and self.keys[j] == keys[i]:
                if self.text[self.offsets[j]:self.offsets[j + 1]].tobytes() == wanted[i]:
                    out[i] = self.values[j]
                    break
                j += 1
        return out


def _candidates(host: str, path: str, lengths: np.ndarray) -> list[str]:
    """Every entry that would fit this URL, longest first."""
    labels = host.split(".") if host else []
    sites = [".".join(labels[i:]) for i in range(len(labels))]
    out = [s + path[:n] for s in sites for n in lengths if n <= len(path) and path]
    return sorted((c for c in out if "/" in c), key=len, reverse=True) + [label + "." for label in labels]


def judge_urls(pages: DataFrame, rules: Mapping[str, str], blocked_labels: Iterable[str] = (),
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col, host, path, rule, verdict, listed`` of every row.

    The host is what follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z
    lower-cased; the path follows it up to ``?``, ``#`` or the end. Both are empty for a null url or
    one without ``://``. Of the site rules that fit, the longest gives the verdict. Where none fits,
    a host with a blocked label is blocked (``listed`` names the label) and all else is allowed.
    Repeated rows are judged alike, an empty table gives an empty result, and further columns of
    ``pages`` are not read. ``rules`` and ``blocked_labels`` are sent to every executor as one file.
    """
    spark = pages.sparkSession
    ship_package(spark)
    kinds = {label + ".": LISTED for label in blocked_labels}
    kinds |= {site: int(verdict == BLOCK) for site, verdict in rules.items()}
    name = f"url-digests-{uuid.uuid4().hex}"
    local = os.path.join(tempfile.mkdtemp(prefix="kiln-digests-"), name)
    DigestArray.write(local, kinds)
    spark.sparkContext.addFile(local)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = DigestArray(SparkFiles.get(name))
        for batch in batches:
            hosts, paths = batch.column("host").to_pylist(), batch.column("path").to_pylist()
            tried = [_candidates(h, p, known.path_lengths) for h, p in zip(hosts, paths)]
            hits = iter(known.find([c.encode() for cs in tried for c in cs]).tolist())
            rule, verdict, listed = [], [], []
            for cs in tried:
                entry, kind = next(((c, h) for c, h in [(c, next(hits)) for c in cs] if h >= 0), (None, 0))
                rule.append(None if kind == LISTED else entry)
                listed.append(entry if kind == LISTED else None)
                verdict.append(BLOCK if kind else ALLOW)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("host"), batch.column("path"),
                 *(pa.array(c, pa.string()) for c in (rule, verdict, listed))],
                [id_col, "host", "path", "rule", "verdict", "listed"])

    url = F.coalesce(F.col(url_col), F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    upper, lower = (bytes(range(a, a + 26)).decode() for a in (65, 97))
    parts = pages.select(F.col(id_col).alias("id"), F.translate(host, upper, lower).alias("host"),
                         path.alias("path"))
    id_type = pages.schema[id_col].dataType.simpleString()
    return parts.mapInArrow(judge, f"`{id_col}` {id_type}, host string, path string, rule string, "
                                   "verdict string, listed string")


def page_verdicts(spark: SparkSession, root: str, block_list: str | None = None) -> DataFrame:
    """Whether each crawled page may be used, by the site rules and the blocked labels.

    ``block_list`` is a text file of host labels that Spark can read, see ``read_labels``; without
    one, the list that comes with the library holds.
    """
    labels = default_labels() if block_list is None else read_labels(
        row.value for row in spark.read.text(block_list).toLocalIterator())
    return judge_urls(read_table(spark, root, "pages"), SITE_RULES, labels)
