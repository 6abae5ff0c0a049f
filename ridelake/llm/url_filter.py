"""Allow or block page addresses: host and path rules first, then a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host and path. It
learns from a small table of labelled addresses, so it carries the rules' decisions over to
hosts and paths that resemble the labelled ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import picked
from .words import Places, mix

SIZES = (3, 4, 5)
"""Lengths in bytes of the character n-grams."""

BITS = 18
LABELLED = 2000
"""Most labelled addresses that are used for training."""


class Rule(NamedTuple):
    """A decision for a host with all its subdomains, where the path starts with ``path``."""
    verdict: str
    host: str
    path: str = "/"


def host_of(url: str) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def ruled(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path`` and the longest fitting ``rule`` with its ``verdict``, or nulls."""
    urls = urls.withColumn("host", host_of("url")).withColumn("path", path_of("url"))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((F.col("host") == r.host) | F.endswith("host", F.lit(f".{r.host}"))) & F.startswith("path", F.lit(r.path))
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return urls.withColumn("rule", rule).withColumn("verdict", verdict)


def _features(addresses: list[str]) -> list[np.ndarray]:
    """Distinct n-gram buckets of every address."""
    texts = [f"^{a}$".encode() for a in addresses]
    at = Places(texts)
    grams = [(mix(at.grams(n) + np.uint64(n)) >> np.uint64(64 - BITS)).astype(np.int64) for n in SIZES]
    return [np.unique(np.concatenate([g[b:max(b, b + len(t) - n + 1)] for n, g in zip(SIZES, grams)]))
            for b, t in zip(at.begins, texts)]


class UrlModel:
    """``weights`` of the n-gram buckets, the last one a constant."""

    def __init__(self, addresses: list[str], blocked: list[bool], rounds: int = 30, rate: float = 0.5):
        self.weights = np.zeros((1 << BITS) + 1)
        features, order = _features(addresses), np.random.default_rng(1)
        for _ in range(rounds if addresses else 0):
            for i in order.permutation(len(features)):
                x = features[i]
                step = rate * (blocked[i] - self._chance(x)) / np.sqrt(len(x) + 1)
                self.weights[x] += step / np.sqrt(len(x) + 1)
                self.weights[-1] += step

    def _chance(self, x: np.ndarray) -> float:
        return 1 / (1 + np.exp(-np.clip(self.weights[x].sum() + self.weights[-1], -30, 30)))

    def chances(self, addresses: list[str]) -> np.ndarray:
        """Chance of every address to be one to block."""
        return np.array([self._chance(x) for x in _features(addresses)])


def train(labelled: DataFrame) -> UrlModel:
    """Fit a model to ``host, path, verdict``, about ``LABELLED`` different addresses (all, if fewer)."""
    labelled = labelled.select("host", "path", "verdict").where("verdict is not null")
    count = labelled.agg(F.approx_count_distinct(F.xxhash64("host", "path"))).first()[0]
    rows = sorted(labelled.where(picked(LABELLED, count, "host", "path")).distinct().collect())
    return UrlModel([r.host + r.path for r in rows], [r.verdict == "block" for r in rows])


def judge(urls: DataFrame, rules: Sequence[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """Judge every address of ``urls`` (columns ``page_id`` and ``url``; others are ignored).

    Returns ``page_id, host, path, rule, verdict, block_score``. ``verdict`` is ``allow`` or
    ``block``: that of the longest fitting rule, else the classifier's, which blocks from a
    score of 0.5 on. Without ``labelled`` addresses (``host, path, verdict``) it learns from
    those that the rules decide; with none at all every score is 0.5 or less and allows.
    Null addresses and those without ``://`` have an empty host and path.
    """
    found = ruled(urls.select("page_id", "url"), rules)
    model = train(found if labelled is None else labelled)
    shared = urls.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            addresses = [h + p for h, p in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared.value.chances(addresses), pa.float64())],
                                             names=[*batch.schema.names, "block_score"])

    return (found.select(F.col("page_id").cast("long").alias("page_id"), "host", "path", "rule", "verdict")
            .mapInArrow(score, "page_id long, host string, path string, rule string, verdict string, block_score double")
            .withColumn("verdict", F.coalesce("verdict", F.when(F.col("block_score") > 0.5, "block").otherwise("allow"))))


PAGE_RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"),
              Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def judged_pages(spark, data_dir: str) -> DataFrame:
    """Every page's address, judged by the page rules and what they teach about the others."""
    return judge(spark.read.parquet(f"{data_dir}/pages.parquet"), PAGE_RULES)
