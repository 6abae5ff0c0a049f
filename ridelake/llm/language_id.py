"""Language of a text: averaged hashed subword embeddings, a linear softmax, and a rejection level."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import picked
from .saved import saved
from .words import Places, mix, slices

SIZES = (2, 4)
"""Lengths in bytes of the subwords."""

BITS = 16
WIDTH = 16
PER_LANGUAGE = 300
"""Training texts of one language."""

PRECISION = 0.99
"""Share of right answers that accepted predictions shall have."""

UNKNOWN = "und"


def _subwords(texts: list[bytes | None]) -> list[np.ndarray]:
    """Bucket numbers of all subwords of every text, white space counted as such."""
    at = Places(texts, lower=True)
    grams = [(mix(at.grams(n) + np.uint64(n)) >> np.uint64(64 - BITS)).astype(np.int32) for n in SIZES]
    return [np.concatenate([g[b:max(b + 1, b + len(t or b"") - n + 1)] for n, g in zip(SIZES, grams)])
            for b, t in zip(at.begins, texts)]


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


class LanguageModel:
    """A table of class scores per bucket: the product of embeddings and output weights.

    Averaging is linear, so a text's scores are the mean of its subwords' rows of that table.
    A fifth of the texts is held back to set ``heat``, which makes scores agree with the
    share of right answers, and ``least``, the score from which answers are accepted.
    """

    def __init__(self, texts: list[bytes], languages: list[str], rounds: int = 8, rate: float = 2.0):
        self.names = sorted(set(languages))
        truth, order = np.array([self.names.index(x) for x in languages], dtype=int), np.random.default_rng(2)
        found = [np.unique(s, return_counts=True) for begin in range(0, len(texts), 100)
                 for s in _subwords(texts[begin:begin + 100])]
        emb = order.normal(0, 0.1, (1 << BITS, WIDTH))
        out = order.normal(0, 0.1, (WIDTH, len(self.names)))
        shuffled = order.permutation(len(found))
        held, used = shuffled[:len(found) // 5], shuffled[len(found) // 5:]
        for step in range(rounds):
            for i in order.permutation(used):
                buckets, counts = found[i]
                share = counts / counts.sum()
                mean = share @ emb[buckets]
                error = _softmax(mean @ out)
                error[truth[i]] -= 1
                slow = rate / (1 + step)
                emb[buckets] -= slow * np.sqrt(len(buckets)) * np.outer(share, out @ error)
                out -= slow * 0.1 * np.outer(mean, error)
        self.table = (emb @ out).astype(np.float32)
        self.heat, self.least = 1.0, 0.0
        if len(held):
            scores = np.array([c / c.sum() @ self.table[b] for b, c in (found[i] for i in held)])
            loss = lambda h: -np.log(_softmax(scores * h)[np.arange(len(held)), truth[held]] + 1e-12).mean()
            self.heat = min((0.25, 0.5, 1, 2, 4, 8, 16), key=loss)
            chance = _softmax(scores * self.heat)
            top, right = chance.max(axis=1), chance.argmax(axis=1) == truth[held]
            self.least = min((t for t in [0.0, *top] if right[top >= t].mean() >= PRECISION), default=1.0)

    def predict(self, texts: list[bytes | None]) -> list[tuple[str, float]]:
        rows = []
        for text, found in zip(texts, _subwords(texts)):
            if not text or not self.names or not any(map(str.isalpha, text.decode())):
                rows.append((UNKNOWN, 0.0))
                continue
            chance = _softmax(self.table[found].mean(axis=0) * self.heat)
            rows.append((self.names[chance.argmax()], float(chance.max())))
        return rows


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model to ``doc_id, text, lang``; about ``PER_LANGUAGE`` texts of each (all, if fewer)."""
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null")
    counts = saved(labelled.groupBy("lang").agg(F.count("*").alias("texts")), "texts-per-language")
    rows = (labelled.join(counts, "lang").where(picked(PER_LANGUAGE, F.col("texts"), "doc_id")).where("text is not null")
            .select("doc_id", "text", "lang").collect())
    rows.sort(key=lambda r: (r.doc_id is None, r.doc_id, r.text))
    return LanguageModel([r.text.encode() for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; nothing else is looked at. Returns ``doc_id,
    lang_pred, score`` (the chance that it is right)`` , accepted`` (the score reaches the
    model's level). Texts that are null or have no letter get ``und``, 0 and false.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch, texts in slices(batches, "text"):
            names, scores = zip(*shared.value.predict(texts))
            accepted = [n != UNKNOWN and s >= shared.value.least for n, s in zip(names, scores)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(accepted, pa.bool_())], names=["doc_id", "lang_pred", "score", "accepted"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean"))


def document_languages(spark, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; the others are marked as held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
