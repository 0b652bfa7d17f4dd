"""Filter urls by a large rule list, looked up in a memory-mapped array of sorted digests.

A rule is a host and the beginning of a path, written together
(``example.org/en/``).  It fits its host, all subdomains, and every path that
begins like it; the longest fitting rule decides.  All workers of a machine
share one copy of the list, in pages that the system loads as they are needed.
"""

from __future__ import annotations

import functools
import os
import re
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Rules of the registered job.
RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK, "com/fr/": ALLOW, "com/de/": BLOCK}

_URL = re.compile(r"://([^/?#]*)([^?#]*)")
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_BLOCK_URLS = 2000


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    found = _URL.search(url or "")
    return (found[1].translate(_LOWER), found[2]) if found else ("", "")


class RuleIndex:
    """Rules by the xxhash of their text, in one file: digests, text offsets, verdicts, lengths of paths, texts."""

    def __init__(self, path: str) -> None:
        n, lengths = np.fromfile(path, np.int64, 2)
        at = 16
        self.digests = np.memmap(path, np.uint64, "r", at, (n,)) if n else np.zeros(0, np.uint64)
        self.offsets = np.memmap(path, np.int64, "r", at := at + 8 * n, (n + 1,))
        self.path_lengths = np.fromfile(path, np.int64, lengths, offset=(at := at + 8 * (n + 1))).tolist()
        self.blocks = np.memmap(path, np.uint8, "r", at := at + 8 * lengths, (n + 1,))
        self.texts = np.memmap(path, np.uint8, "r", at + n + 1) if self.offsets[-1] else np.zeros(0, np.uint8)

    @staticmethod
    def write(rules: dict[str, str], path: str) -> None:
        texts = sorted((xxhash.xxh64_intdigest(rule), rule.encode(), verdict == BLOCK) for rule, verdict in rules.items())
        lengths = sorted({len(rule) - rule.index("/") for rule in rules})
        with open(path, "wb") as file:
            file.write(np.array([len(texts), len(lengths)], np.int64).tobytes())
            file.write(np.array([t[0] for t in texts], np.uint64).tobytes())
            file.write(np.cumsum([0, *(len(t[1]) for t in texts)], dtype=np.int64).tobytes())
            file.write(np.array(lengths, np.int64).tobytes())
            file.write(np.array([*(t[2] for t in texts), 0], np.uint8).tobytes())
            file.write(b"".join(t[1] for t in texts))

    def _is(self, place: int, rule: bytes) -> bool:
        return self.texts[self.offsets[place]:self.offsets[place + 1]].tobytes() == rule

    def longest(self, urls: list[tuple[str, str]]) -> list[tuple[str | None, str]]:
        """Per host and path the longest fitting rule and its verdict; no rule: null and allow.

        Of rules of equal length the one with the longer host wins.
        """
        owner, rules = [], []
        for i, (host, path) in enumerate(urls):
            starts = [0, *(m.end() for m in re.finditer(r"\.", host))] if host else []
            for length in self.path_lengths:
                if length <= len(path):
                    rules += [host[s:] + path[:length] for s in starts]
                    owner += [(i, -s) for s in starts]
        found: list[tuple[str | None, str]] = [(None, ALLOW)] * len(urls)
        best: dict[int, tuple[int, int]] = {}
        digests = np.array([xxhash.xxh64_intdigest(r) for r in rules], np.uint64)
        places = np.searchsorted(self.digests, digests)
        hits = np.flatnonzero(self.digests[np.minimum(places, len(self.digests) - 1)] == digests) if len(self.digests) else ()
        for k in hits:
            place, data = int(places[k]), rules[k].encode()
            while place < len(self.digests) and self.digests[place] == digests[k]:  # equal digests stand in a row
                if self._is(place, data):
                    (i, host_rank), size = owner[k], len(rules[k])
                    if (size, host_rank) > best.get(i, (0, 0)):
                        best[i], found[i] = (size, host_rank), (rules[k], BLOCK if self.blocks[place] else ALLOW)
                    break
                place += 1
        return found


@functools.lru_cache(4)
def _index(name: str) -> RuleIndex:
    return RuleIndex(SparkFiles.get(name))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages``.

    ``rules`` maps each rule's text to ``allow`` or ``block``. Its file is
    handed to the executors by Spark. A url without a fitting rule, also a null
    one, is allowed and has a null rule. An empty table stays empty.
    """
    name = f"url-rules-{uuid.uuid4().hex}"
    path = os.path.join(tempfile.mkdtemp(prefix="roadsight-rules-"), name)
    RuleIndex.write(rules, path)
    pages.sparkSession.sparkContext.addFile(path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BLOCK_URLS):
                part = batch.slice(at, _BLOCK_URLS)
                urls = [split_url(u) for u in part.column(1).to_pylist()]
                judged = _index(name).longest(urls)
                columns = [*zip(*urls, strict=True), *zip(*judged, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, pa.string()) for c in columns)],
                                                 names=["page_id", "host", "path", "rule", "verdict"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string")).mapInArrow(
        run, "page_id long, host string, path string, rule string, verdict string")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on the url of every row of ``pages``."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), RULES)
