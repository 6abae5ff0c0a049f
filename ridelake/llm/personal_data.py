"""Find e-mail addresses, IP addresses, card and phone numbers in whole texts.

Fixed patterns find what is written plainly. They read from left to right and do not try
again, so a number that touches another one is lost: ``+1 (555) 010-0199 192.0.2.7`` is no
phone number of 15 digits. Other spellings, as a phone number without the plus, fit no pattern.
A semi-Markov conditional random field therefore reads all neighbouring tokens with digits as
a whole. It scores spans of up to ``LONGEST`` of them by features of the whole span, and
dynamic programming chooses boundaries and kinds jointly. It learns from plain findings in a
bounded sample of the texts, as written and in other spellings, and only ever adds spans to
those of the patterns.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable
from itertools import accumulate
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sampling import picked
from .words import slices

KINDS = ("email", "ip", "card", "phone")
LONGEST = 6
"""Tokens of a span at most."""

SAMPLE = 4000
"""Texts with digits or ``@`` from which the model learns."""

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@" + _DOMAIN.pattern)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"(?<![!#-&(-+\--9?-{}~])[!#-&(-+\--/?A-{}~]*+[0-9@][!#-&(-+\--9?-{}~]*+")
"""Printable ASCII without quotes and separators, so a number next to a Chinese character stands alone."""

_EDGE = ".!?*#$%&)_-"

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    double = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in double)) % 10 == 0


def _octets(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _valid(kind: str, text: str) -> bool:
    """Whether a match of the kind's pattern counts."""
    digits = _digits(text) if kind in ("card", "phone") else ""
    return (kind == "email" or kind == "ip" and _octets(text)
            or kind == "card" and 13 <= len(digits) <= 19 and _luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15)


def _matches(text: str) -> list[Span]:
    """All matches of the four patterns, valid or not, by kind and place.

    An e-mail address is looked for around each ``@``, which gives what its pattern would
    find from the left, without a second look at any long run of letters.
    """
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text)]
    return found


def plain_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns as (kind, start, end), by kind and place."""
    return [s for s in _matches(text) if _valid(s[0], text[s[1]:s[2]])] if _ANY.search(text) else []


def _islands(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring tokens with a digit or ``@``; no span reaches beyond one.

    Tokens are given without punctuation at their ends, which does not part neighbours.
    """
    runs: list[list[tuple[int, int]]] = []
    before = -1
    for m in _TOKEN.finditer(text):
        token = (m.start(), m.start() + len(m[0].rstrip(_EDGE)))
        if runs and m.start() - before == 1 and text[before] == " ":
            runs[-1].append(token)
        else:
            runs.append([token])
        before = m.end()
    return runs


def _touching(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test whether any of ``spans`` overlaps the characters from one place to another."""
    spans = sorted(spans)
    starts, ends = [a for a, _ in spans], list(accumulate((b for _, b in spans), max))
    return lambda a, b: (k := bisect_left(starts, b)) > 0 and ends[k - 1] > a


def _lost(text: str) -> list[tuple[int, int]]:
    """Longer matches of the patterns that do not count."""
    return [(a, b) for kind, a, b in _matches(text) if b - a > 8 and not _valid(kind, text[a:b])]


def _possible(text: str) -> list[str]:
    """The kinds whose digits or form a span has, however it is spelled."""
    digits = _digits(text)
    return [kind for kind, fits in (("email", "@" in text and _EMAIL.fullmatch(text)), ("ip", _IP.fullmatch(text)),
                                    ("card", True), ("phone", True)) if fits and _valid(kind, text if kind == "ip" else digits)]


def _respelled(kind: str, text: str) -> list[str]:
    """Other ways to write a card or phone number; bare digits are no sign of a phone and left out."""
    if kind == "card":
        digits = _digits(text)
        ends = (4, 10, 15) if len(digits) == 15 else (*range(4, len(digits), 4), len(digits))
        return [" ".join(digits[a:b] for a, b in zip((0, *ends), ends))]
    if kind == "phone":
        return [t for t in (text[1:], re.sub(r"^\+[0-9]+[^0-9(]*", "", text)) if not t.isdigit() and _valid(kind, t)]
    return []


def _groups(text: str) -> str:
    """How long the groups of digits are, whatever stands between them."""
    return " ".join(["groups", *(str(len(g)) for g in re.findall(r"[0-9]+", text))])


def _features(text: str) -> tuple[str, ...]:
    """What a span looks like as a whole."""
    digits = _digits(text)
    shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", "0", text))
    return ("any", f"digits {min(len(digits), 20)}", f"shape {shape[:24]}", _groups(text),
            f"email {bool(_EMAIL.fullmatch(text))}",
            f"ip {bool(_IP.fullmatch(text)) and _octets(text)}",
            f"card {bool(_CARD.fullmatch(text)) and _valid('card', text)}",
            f"phone {bool(_PHONE.fullmatch(text)) and _valid('phone', text)}")


def _add(a: float, b: float) -> float:
    """log(exp(a) + exp(b))"""
    return max(a, b) + log(1 + exp(-abs(a - b))) if min(a, b) > float("-inf") else max(a, b)


class SpanModel:
    """Weights of (kind, feature); tokens outside of all spans score 0."""

    def __init__(self, islands: list[tuple[list[str], set]], rounds: int = 6, rate: float = 0.5):
        """``islands``: per island its text by (first, last) token, and the true (first, last, kind)."""
        self.weights: dict[tuple[str, str], float] = {}
        for step in range(rounds):
            for texts, truth in islands:
                self._learn(texts, truth, rate / (1 + step))

    def _score(self, kind: str, features: tuple[str, ...]) -> float:
        return sum(self.weights.get((kind, f), 0.0) for f in features)

    def _segments(self, texts: dict[tuple[int, int], str]) -> dict[tuple[int, int, str], tuple[float, tuple[str, ...]]]:
        return {(i, j, kind): (self._score(kind, f), f)
                for (i, j), text in texts.items() for f in [_features(text)] for kind in KINDS}

    def _learn(self, texts, truth, rate: float) -> None:
        """One gradient step on the likelihood of the true segmentation: true minus expected features."""
        n, segments = max(j for _, j in texts) + 1, self._segments(texts)
        ahead, back = [0.0] + [float("-inf")] * n, [float("-inf")] * n + [0.0]
        for j in range(n):
            ahead[j + 1] = ahead[j]
            for (i, last, _), (score, _) in segments.items():
                if last == j:
                    ahead[j + 1] = _add(ahead[j + 1], ahead[i] + score)
        for i in range(n - 1, -1, -1):
            back[i] = back[i + 1]
            for (first, j, _), (score, _) in segments.items():
                if first == i:
                    back[i] = _add(back[i], back[j + 1] + score)
        for (i, j, kind), (score, features) in segments.items():
            step = rate * (((i, j, kind) in truth) - exp(ahead[i] + score + back[j + 1] - ahead[n]))
            if abs(step) > 1e-4:
                for f in features:
                    self.weights[kind, f] = self.weights.get((kind, f), 0.0) + step

    def decode(self, text: str, run: list[tuple[int, int]]) -> list[Span]:
        """The most likely segmentation of an island into possible spans, in time linear in its length.

        Many other numbers have as many digits as a phone number. One without a plus must
        therefore have its digits grouped as known ones have.
        """
        best, came = [0.0], []
        for j, (_, end) in enumerate(run):
            found = (best[j], j, "")
            for i in range(max(0, j + 1 - LONGEST), j + 1):
                part = text[run[i][0]:end]
                kinds = _possible(part)
                if "phone" in kinds and part[0] != "+" and self.weights.get(("phone", _groups(part)), 0.0) <= 0:
                    kinds.remove("phone")
                if kinds:
                    features = _features(part)
                    found = max(found, *((best[i] + self._score(kind, features), i, kind) for kind in kinds), key=lambda f: f[0])
            best.append(found[0])
            came.append(found[1:])
        spans, j = [], len(run) - 1
        while j >= 0:
            i, kind = came[j]
            if kind:
                spans.append((kind, run[i][0], run[j][1]))
            j = i - 1
        return spans[::-1]


def _texts(text: str, run: list[tuple[int, int]]) -> dict[tuple[int, int], str]:
    return {(i, j): text[run[i][0]:run[j][1]] for i in range(len(run)) for j in range(i, min(len(run), i + LONGEST))
            if run[i][0] < run[j][1]}


def train(docs: DataFrame) -> SpanModel:
    """Learn from places where every match of a pattern is valid, in about ``SAMPLE`` texts with digits or ``@``."""
    telling = F.col("text").rlike(r"@|[0-9]{3}")
    docs = docs.select("doc_id", "text")
    rows = docs.where(picked(SAMPLE, docs.where(telling).count(), "doc_id")).where(telling).collect()
    islands = []
    for _, text in sorted(rows, key=lambda r: (r.doc_id is None, r.doc_id, r.text)):
        found = _matches(text)
        wrong = _touching(_lost(text))
        true = {(a, b): kind for kind, a, b in found if _valid(kind, text[a:b])}
        for run in _islands(text):
            if len(run) <= 3 * LONGEST and not wrong(run[0][0], run[-1][1]):
                texts = _texts(text, run)
                if texts:
                    truth = {(i, j, true[run[i][0], run[j][1]]) for i, j in texts if (run[i][0], run[j][1]) in true}
                    islands.append((texts, truth))
                    for i, j, kind in sorted(truth):
                        for other in _respelled(kind, texts[i, j]):
                            again = _islands(other)[0]
                            if len(again) <= LONGEST:
                                islands.append((_texts(other, again), {(0, len(again) - 1, kind)}))
    return SpanModel(islands[:2 * SAMPLE])


def added_spans(text: str, plain: list[Span], model: SpanModel) -> list[Span]:
    """Spans that the model finds apart from ``plain``."""
    if not _ANY.search(text):
        return []
    at_plain = _touching([s[1:] for s in plain])
    return [s for run in _islands(text) for s in model.decode(text, run) if not at_plain(s[1], s[2])]


def find_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Personal data of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id,
    plain, added``: arrays of ``kind, start, end`` in code points, end exclusive, by kind and
    place. Null and empty texts have none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    record = lambda spans: [dict(zip(("kind", "start", "end"), s)) for s in spans]

    def find(batches):
        for batch, texts in slices(batches, "text"):
            plain, added = [], []
            for text in texts:
                text = (text or b"").decode()
                plain.append(plain_spans(text))
                added.append(sorted(added_spans(text, plain[-1], shared.value), key=lambda s: (KINDS.index(s[0]), s[1])))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(record, plain), kind),
                                              pa.array(map(record, added), kind)], names=["doc_id", "plain", "added"])

    spans = "array<struct<kind: string, start: int, end: int>>"
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(find, f"doc_id long, plain {spans}, added {spans}"))


def _merged(spans: list[Span]) -> list[Span]:
    """Overlapping spans joined to one, of the longer one's kind, by place."""
    out: list[Span] = []
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if out and start < out[-1][2]:
            before, first, last = out.pop()
            kind, start, end = before if last - first >= end - start else kind, first, max(last, end)
        out.append((kind, start, end))
    return out


def masked(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with each found span of ``text`` replaced by its kind in angle brackets, all columns kept.

    Spans that overlap are replaced as one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def mask(batches):
        for batch, texts in slices(batches, "text"):
            out = []
            for text in texts:
                if text is not None:
                    text = text.decode()
                    plain = plain_spans(text)
                    for kind, start, end in reversed(_merged(plain + added_spans(text, plain, shared.value))):
                        text = f"{text[:start]}<{kind}>{text[end:]}"
                out.append(text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(out, pa.string()))

    return docs.mapInArrow(mask, docs.schema)


def document_spans(spark, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts and check sum of the plain findings, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = find_spans(docs, train(docs))
    count = lambda kind: F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    rank = lambda s: F.struct(F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s["start"].alias("start"),
                              s["end"].alias("end"), s["kind"].alias("kind"))
    every = F.array_sort(F.transform(F.concat("plain", "added"), rank))
    return found.select("doc_id", *map(count, KINDS), F.sha2(joined("plain"), 256).alias("base_sha256"), joined(every).alias("spans"))
