"""Severity of toxic texts by cumulative-link ordinal regression on sparse text features.

Grades are ordered: 0 is harmless, higher ones are worse. The chance that a text is worse
than grade ``k`` is ``sigmoid(x . w - t[k])``: all thresholds ``t`` share the weights ``w``.
The expected severity is the sum of these chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import picked
from .saved import saved
from .words import Places, scan, slices

GRAMS = (5, 6, 8)
"""Besides whole words, all runs of so many bytes are features. They find stems within compounds
and in texts without spaces: six bytes are two Chinese or Thai characters or three Cyrillic letters."""

PER_SIDE = 3000
"""Harmless labelled texts, and others, that are used for training."""

SUPPORT = 4
"""Labelled texts above grade 0 in which a feature must occur."""

LEVEL = 1e-3
"""Chance, at most, that a feature without meaning is as unevenly spread over the labelled texts."""

RATIO = 8.0
"""How much more often than in harmless texts."""

PULL = 3e-5
"""Pull of the weights to zero."""


_PLAIN = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
_SLOT = np.uint64(0x9E3779B97F4A7C15)


def _features(texts: list[bytes | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of each sort as numbers, with the place of each text's first one; 0 is none.

    Case and ASCII punctuation do not count.
    """
    texts = [(t or b"").translate(_PLAIN) for t in texts]
    yield scan(texts)
    at = Places(texts)
    for size in GRAMS:
        grams = at.grams(size)
        for k in range(size - 1):  # these would reach into the next text
            grams[np.maximum(at.begins[1:] - 1 - k, 0)] = 0
        yield grams, at.begins


def _sets(texts: list[bytes], sort: int) -> Iterator[np.ndarray]:
    """Per text its distinct features of one sort."""
    for begin in range(0, len(texts), 100):
        found, first = next(islice(_features(texts[begin:begin + 100]), sort, None))
        for a, b in zip(first, first[1:]):
            own = np.sort(found[a:b])
            yield own[np.append(True, own[1:] != own[:-1])[:len(own)] & (own != 0)]


def _by_chance(often: np.ndarray, also: np.ndarray, share: float) -> np.ndarray:
    """Upper bound of the chance that ``often`` or more of ``often + also`` texts are from a ``share`` of all."""
    part = often / (often + also)
    apart = often * np.log(part / share) + also * np.log(np.maximum(1 - part, 1e-300) / (1 - share))
    return np.where(part > share, np.exp(-np.maximum(apart, 0)), 1.0)


class SeverityModel:
    """``known`` features with their ``weights``, and ``cuts``, one threshold between two grades.

    If the labels only tell harmless (0) from toxic (1), the half of the toxic texts that
    holds more of the telling features is given grade 2.
    """

    def __init__(self, texts: list[bytes], grades: list[int], steps: int = 1500):
        grades = np.array(grades, dtype=int)
        self.known, self.weights = np.empty(0, np.uint64), np.empty(0)
        self.cuts = np.full(max(1, int(grades.max(initial=0))), np.inf)
        bad = [t for t, g in zip(texts, grades) if g > 0]
        fine = [t for t, g in zip(texts, grades) if g == 0]
        if not bad or not fine:
            return
        self.known = np.unique(np.concatenate([self._telling(bad, fine, sort) for sort in range(1 + len(GRAMS))]))
        self.slots = np.zeros(1 << 20, dtype=bool)
        self.slots[self.known * _SLOT >> np.uint64(44)] = True
        text, feature = [], []
        for begin in range(0, len(texts), 100):
            where, which = self._held(texts[begin:begin + 100])
            text.append(where + begin)
            feature.append(which)
        text, feature = np.concatenate(text), np.concatenate(feature)
        if grades.max() == 1:
            often = np.bincount(text, minlength=len(texts))
            grades = grades + ((grades == 1) & (often > np.median(often[grades == 1])))
            self.cuts = np.full(2, np.inf)
        self._fit(text, feature, grades, steps)

    @staticmethod
    def _telling(bad: list[bytes], fine: list[bytes], sort: int) -> np.ndarray:
        """Features of one sort that are much more frequent in the texts above grade 0, and not by chance."""
        crowd = np.zeros(1 << 22, dtype=np.uint16)  # texts per slot: most rare features are dropped without being listed
        for own in _sets(bad, sort):
            crowd[own * _SLOT >> np.uint64(42)] += 1
        found, often, new = np.empty(0, np.uint64), np.empty(0, int), []
        for i, own in enumerate(_sets(bad, sort), start=1):
            new.append(own[crowd[own * _SLOT >> np.uint64(42)] >= SUPPORT])
            if i % 200 == 0 or i == len(bad):
                counts = np.concatenate([often, np.ones(sum(map(len, new)), int)])
                found, place = np.unique(np.concatenate([found, *new]), return_inverse=True)
                often, new = np.bincount(place, counts, len(found)).astype(int), []
        found, often = found[often >= SUPPORT], often[often >= SUPPORT]
        also = np.zeros(len(found), dtype=int)
        if len(found):
            for own in _sets(fine, sort):
                place = np.minimum(np.searchsorted(found, own), len(found) - 1)
                also[place[found[place] == own]] += 1
        return found[(often / len(bad) >= RATIO * (also + 0.5) / (len(fine) + 1))
                     & (_by_chance(often, also, len(bad) / (len(bad) + len(fine))) <= LEVEL)]

    def _held(self, texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a text and a known feature in it, as numbers. Most others are told by their empty slot."""
        pairs = [np.empty(0, dtype=np.int64)]
        for found, first in _features(texts) if len(self.known) else ():
            hits = np.flatnonzero(self.slots[found * _SLOT >> np.uint64(44)])
            place = np.minimum(np.searchsorted(self.known, found[hits]), len(self.known) - 1)
            same = self.known[place] == found[hits]
            text = np.searchsorted(first, hits[same], side="right") - 1
            pairs.append(text * len(self.known) + place[same])
        return np.divmod(np.unique(np.concatenate(pairs)), max(1, len(self.known)))

    def _fit(self, text: np.ndarray, feature: np.ndarray, y: np.ndarray, steps: int) -> None:
        """Learn from texts of grades ``y``; the pairs of ``text`` and ``feature`` say which holds what.

        Climb the likelihood of the grades, with steps scaled per parameter and a small pull to zero.
        """
        levels = len(self.cuts)
        self.weights, self.cuts = np.zeros(len(self.known)), np.arange(1.0, levels + 1)
        mean, square = np.zeros(len(self.known) + levels), np.zeros(len(self.known) + levels)
        rows = np.arange(len(y))
        for step in range(1, steps + 1):
            above = np.ones((len(y), levels + 2))
            above[:, 1:-1] = 1 / (1 + np.exp(self.cuts - np.bincount(text, self.weights[feature], len(y))[:, None]))
            above[:, -1] = 0
            low, high = above[rows, y], above[rows, y + 1]  # chances to be at least, and above, the true grade
            chance = np.maximum(low - high, 1e-9)
            cuts = np.zeros((len(y), levels + 2))
            cuts[rows, y] -= low * (1 - low) / chance
            cuts[rows, y + 1] += high * (1 - high) / chance
            rise = np.concatenate([np.bincount(feature, (1 - low - high)[text], len(self.known)) / len(y) - PULL * self.weights, cuts[:, 1:-1].mean(axis=0)])
            mean, square = 0.9 * mean + 0.1 * rise, 0.99 * square + 0.01 * rise ** 2
            move = 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            self.weights = self.weights + move[:-levels]
            self.cuts = np.sort(self.cuts + move[-levels:])

    def chances(self, texts: list[bytes | None]) -> np.ndarray:
        """Per text the chances to be worse than grade 0, 1 and so on."""
        text, feature = self._held(texts)
        scores = np.bincount(text, self.weights[feature], minlength=len(texts))
        return 1 / (1 + np.exp(np.minimum(self.cuts - scores[:, None], 500)))


def train(docs: DataFrame, grades: DataFrame) -> SeverityModel:
    """Fit a model to the texts of ``docs`` that have a ``grade`` in ``grades`` (``doc_id, grade``).

    About ``PER_SIDE`` harmless and as many other texts are taken (all, if fewer).
    """
    known = saved(grades.where("doc_id is not null and grade >= 0").groupBy("doc_id")
                  .agg(F.max("grade").cast("int").alias("grade")), "known-grades")
    harmless, others = known.agg(F.count_if(F.col("grade") == 0), F.count_if(F.col("grade") > 0)).first()
    sample = known.where(picked(PER_SIDE, F.when(F.col("grade") == 0, harmless).otherwise(others), "doc_id"))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id").collect()
    rows.sort(key=lambda r: (r.doc_id, r.text))
    texts, grades = [r.text.encode() for r in rows], [r.grade for r in rows]
    del rows  # the driver holds the texts once while it learns
    return SeverityModel(texts, grades)


def rate(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Rate every whole text: ``doc_id, severity, grade, toxic``.

    ``severity`` is the expected grade, ``grade`` the highest one reached with a chance over
    one half, ``toxic`` whether that is above 0. ``docs`` needs ``doc_id`` and ``text``; other
    columns are ignored. Null and empty texts hold no known word and come out harmless.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch, texts in slices(batches, "text"):
            chances = shared.value.chances(texts)
            grade = (chances > 0.5).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(chances.sum(axis=1)), pa.array(grade.astype(np.int32)),
                 pa.array(grade > 0)], names=["doc_id", "severity", "grade", "toxic"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(score, "doc_id long, severity double, grade int, toxic boolean"))


def harmless(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """The rows of ``docs`` whose text is not toxic, with all columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch, texts in slices(batches, "text"):
            yield batch.filter(pa.array(shared.value.chances(texts)[:, 0] <= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_severity(spark, data_dir: str) -> DataFrame:
    """Severity of every document, learned from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return rate(docs, train(docs, labels.select("doc_id", F.col("toxic").alias("grade"))))
