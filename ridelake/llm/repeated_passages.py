"""Remove passages that already stand in an earlier document, by relative Lempel-Ziv parsing.

The corpus itself is the reference. Every document is cut into blocks at anchors, word
groups chosen by their content alone, so equal passages are cut at the same places in all
documents. The blocks of all documents form the index. A document is parsed against it:

* A block that an earlier document holds in full can be copied from there. Neighbouring
  blocks that follow each other in the same source, too, make one longer match.
* Where a block holds the anchor of an indexed one but differs in some words, a match ends
  inside it. There the windows are looked up one by one, which extends the matches on both
  sides to the exact word.
* The document is then factored greedily from left to right: of all matches that reach the
  next word, the one that goes furthest gives the next factor, a copy of consecutive words of
  one earlier document. Words that no match reaches stand for themselves.

Every match is at least ``window`` words long, so short coincidences make no factors. The
factors cover the same words as a look-up of every window of every document would, but only
blocks are moved through the cluster, about one for 22 words, and the windows at the ends of
matches. The source of a match is the earliest document that holds the block or window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .saved import saved
from .words import mix, scan, shingles, slices

GROUP = 8
"""Words of an anchor."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_PLACE = np.uint64((1 << 28) - 1)


class _Spans:
    """Hashes of any span of consecutive words, from sums over the words before it."""

    def __init__(self, words: np.ndarray):
        count = len(words) + 1
        self._scale = np.cumprod(np.concatenate([[np.uint64(1)], np.full(count - 1, _INVERSE)]))
        powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(count - 1, _BASE)]))
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(words * powers[:-1])])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        span = (self._sums[end] - self._sums[start]) * self._scale[start]
        return mix(span + (end - start).astype(np.uint64)).view(np.int64)


def _least_of(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    rows = -(-len(values) // width)
    table = np.full(rows * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    table[:len(values)] = values
    table = table.reshape(rows, width)
    ahead = np.minimum.accumulate(table, axis=1).ravel()
    back = np.minimum.accumulate(table[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], ahead[width - 1:width - 1 + count])


def index_blocks(docs: DataFrame, window: int) -> DataFrame:
    """Blocks of all documents: first window, number of windows, anchor and hash of all their words."""
    def cut(batches):
        for batch, texts in slices(batches, "text"):
            words, first = scan(texts)
            sizes = np.diff(first)
            if not (sizes >= window).any():
                continue
            groups = shingles(words, GROUP)
            keys = (groups & ~_PLACE) | np.arange(len(groups), dtype=np.uint64)
            anchor = (_least_of(keys, window - GROUP + 1) & _PLACE).astype(np.int64)
            doc = np.repeat(np.arange(len(texts)), sizes)[:len(anchor)]
            whole = np.arange(len(anchor)) + window <= first[doc + 1]
            begins = whole.copy()
            begins[1:] &= (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
            start = np.flatnonzero(begins)
            last = np.concatenate([start[1:], [len(anchor)]])
            end = np.minimum(last, first[doc[start] + 1] - window + 1)
            ids = batch.column("doc_id").take(pa.array(doc[start]))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array((start - first[doc[start]]).astype(np.int32)),
                 pa.array((end - start).astype(np.int32)), pa.array(groups[anchor[start]].view(np.int64)),
                 pa.array(_Spans(words).of(start, end + window - 1))],
                names=["doc_id", "start", "windows", "anchor", "content"])

    return docs.mapInArrow(cut, "doc_id long, start int, windows int, anchor long, content long")


def _windows(docs: DataFrame, ends: DataFrame, window: int) -> DataFrame:
    """Hash and place of every window of the blocks at the ends of factors."""
    wanted = ends.groupBy("doc_id").agg(F.collect_list("start").alias("starts"),
                                        F.collect_list("windows").alias("counts"))

    def read(batches):
        for batch, texts in slices(batches, "text"):
            words, first = scan(texts)
            spans = _Spans(words)
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                places = np.concatenate([np.arange(s, s + n) for s, n in
                                         zip(batch.column("starts")[i].as_py(), batch.column("counts")[i].as_py())])
                at = places + first[i]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(places), doc_id)), pa.array(places.astype(np.int32)),
                     pa.array(spans.of(at, at + window))], names=["doc_id", "start", "content"])

    return docs.join(wanted, "doc_id").mapInArrow(read, "doc_id long, start int, content long")


def matches(docs: DataFrame, window: int = 50) -> DataFrame:
    """Runs of windows whose words also start in a document with a smaller id.

    Returns ``doc_id, start, windows, source, source_start``: from word ``start`` on, so many
    windows in a row stand in document ``source`` from word ``source_start`` on.
    """
    blocks = saved(index_blocks(docs, window), "blocks")
    shared = saved(blocks.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    blocks = saved(blocks.join(shared, "anchor"), "shared-blocks")
    first = F.min(F.struct("doc_id", "start"))
    owners = saved(blocks.groupBy("content", "anchor").agg(first.alias("first"))
                   .select("content", "anchor", F.col("first.doc_id").alias("source"), F.col("first.start").alias("source_start")),
                   "block-owners")
    contested = saved(owners.groupBy("anchor").count().where("count > 1").select("anchor"), "contested-anchors")
    owned = blocks.join(owners.drop("anchor"), "content")
    found = ["doc_id", "start", "windows", "source", "source_start"]
    copied = saved(owned.where("source < doc_id").select(*found), "copied-blocks")
    ends = saved(owned.where("source = doc_id").join(contested, "anchor", "left_semi")
                 .select("doc_id", "start", "windows"), "factor-ends")
    windows = saved(_windows(docs, ends, window), "end-windows")
    earliest = saved(windows.groupBy("content").agg(first.alias("first"), F.max("doc_id").alias("last"))
                     .where("first.doc_id < last").select("content", F.col("first.doc_id").alias("source"),
                                                          F.col("first.start").alias("source_start")), "window-owners")
    return copied.union(windows.join(earliest, "content").where("source < doc_id")
                        .withColumn("windows", F.lit(1)).select(*found))


def factors(start: np.ndarray, windows: np.ndarray, source: np.ndarray, source_start: np.ndarray, window: int
            ) -> list[tuple[int, int, int, int]]:
    """Factor one document greedily, given its matches: (start, words, source, start in the source) by place."""
    order = np.lexsort((start, source_start - start, source))
    start, windows, source, shift = start[order], windows[order], source[order], (source_start - start)[order]
    apart = np.ones(len(start), dtype=bool)  # matches that do not go on from the one before
    apart[1:] = (source[1:] != source[:-1]) | (shift[1:] != shift[:-1]) | (start[1:] > (start + windows)[:-1])
    at = np.flatnonzero(apart)
    ends = np.append(at[1:], len(start)) - 1
    runs = sorted(zip(start[at].tolist(), (start + windows)[ends].tolist(), source[at].tolist(), shift[at].tolist()))
    out, done, i = [], 0, 0
    while i < len(runs):
        done = max(done, runs[i][0])
        best = runs[i]
        while i < len(runs) and runs[i][0] <= done:
            best = max(best, runs[i], key=lambda r: r[1])
            i += 1
        end = best[1] + window - 1
        if end > done:
            out.append((done, end - done, best[2], done + best[3]))
            done = end
    return out


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop every word that is covered by a window which also starts in an earlier document.

    ``docs`` needs ``doc_id`` (whole number, unique) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``kept``, the
    words left, joined by one space, and ``factors``, the removed passages as ``start, n_words,
    source, source_start``: what was copied from where. Words are split at white space and compared as they
    are. All windows are judged on the given texts, not on what is left of them. Texts of
    fewer than ``window`` words keep all; a null text has no words and an empty ``kept``.
    Rows with a null id are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    fields = ("start", "windows", "source", "source_start")
    marks = matches(docs, window).groupBy("doc_id").agg(*(F.collect_list(c).alias(c) for c in fields))
    factor = pa.list_(pa.struct([("start", pa.int64()), ("n_words", pa.int64()), ("source", pa.int64()), ("source_start", pa.int64())]))

    def cut(batches):
        for batch, texts in slices(batches, "text"):
            rows = []
            for i, text in enumerate(texts):
                words = (text or b"").split()
                parsed, kept, done = [], [], 0
                if batch.column("start")[i].is_valid:
                    parsed = factors(*(np.array(batch.column(c)[i].values, dtype=np.int64) for c in fields), window)
                for start, size, *_ in parsed:
                    kept += words[done:start]
                    done = start + size
                kept += words[done:]
                rows.append((len(words), len(words) - len(kept), b" ".join(kept),
                             [dict(zip(("start", "n_words", "source", "source_start"), f)) for f in parsed]))
            n, removed, kept, parsed = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.binary()).cast(pa.string()), pa.array(parsed, factor)],
                names=["doc_id", "n_words", "n_removed", "kept", "factors"])

    return (docs.join(saved(marks, "document-matches"), "doc_id", "left")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string, factors "
                             "array<struct<start: long, n_words: long, source: long, source_start: long>>"))


def repeated_passages(spark, data_dir: str) -> DataFrame:
    """All documents without passages of 50 or more words that an earlier one holds; texts as digests."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return without_repeats(docs, window=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
