"""Turn chat records of any known layout into one training format with a loss mask.

A record is a JSON object. The set of its nested field paths is hashed to a fingerprint,
and the fingerprint selects a mapping that says where roles and texts are found, so one
table may mix layouts. A new layout needs one more line in ``LAYOUTS`` and no code.

The format marks each turn as ``<|turn|>role<|text|>text<|end|>``. Strings that could be
taken for a mark, of this or another common chat format, get a backslash after their first
character when they occur inside a role or text. Reading back takes it away again.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LAYOUTS = [
    # a list of messages: (list, role field, text field)
    ("messages", "role", "content"),
    ("messages", "role", "text"),
    ("conversations", "from", "value"),
    # single fields: (role, field) in the order of the turns
    (("user", "prompt"), ("assistant", "response")),
    (("user", "prompt"), ("assistant", "completion")),
    (("user", "question"), ("assistant", "answer")),
    (("user", "instruction"), ("assistant", "output")),
    (("user", "instruction"), ("user", "input"), ("assistant", "output")),
    (("system", "system"), ("user", "prompt"), ("assistant", "response")),
]

ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
"""Other names of roles."""

_CONTROL = re.compile(r"(<)(\\*)(\||/?s>|<SYS>>|</SYS>>)|(\[)(\\*)(/?INST\])")
_ESCAPED = re.compile(r"(<\\*)\\(\||/?s>|<SYS>>|</SYS>>)|(\[\\*)\\(/?INST\])")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: "".join(x or "" for x in (m[1], m[2], m[4], m[5], "\\", m[3], m[6])), text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "".join(x or "" for x in m.groups()), text)


def paths(value, at: str = "") -> set[str]:
    """Paths of all fields below ``value``; the items of a list share one path."""
    if isinstance(value, dict):
        return {p for k, v in value.items() for p in paths(v, f"{at}.{k}")} | ({at} if not value else set())
    if isinstance(value, list):
        return {p for v in value for p in paths(v, f"{at}[]")} or {f"{at}[]"}
    return {at}


def fingerprint(found: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


def _by_fingerprint() -> dict[str, tuple]:
    known = {}
    for layout in LAYOUTS:
        if isinstance(layout[0], str):
            known[fingerprint({f".{layout[0]}[].{layout[1]}", f".{layout[0]}[].{layout[2]}"})] = layout
            known[fingerprint({f".{layout[0]}[]"})] = layout  # a conversation without turns
        else:
            known[fingerprint(f".{field}" for _, field in layout)] = layout
    return known


def turns(record: dict, layout: tuple) -> list[tuple[str, str]]:
    """The record's turns as (role, text); null roles and texts are empty."""
    text = lambda x: x if isinstance(x, str) else "" if x is None else json.dumps(x, ensure_ascii=False)
    if isinstance(layout[0], str):
        found = [(text(m[layout[1]]), text(m[layout[2]])) for m in record[layout[0]]]
    else:
        found = [(role, text(record[field])) for role, field in layout]
    return [(ROLES.get(role, role), t) for role, t in found]


def formatted(found: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The formatted conversation, and where the assistant's texts start and end in it."""
    out, length, starts, ends = [], 0, [], []
    for role, text in found:
        head, body = f"<|turn|>{escape(role)}<|text|>", escape(text)
        if role == "assistant":
            starts.append(length + len(head))
            ends.append(length + len(head) + len(body))
        out += [head, body, "<|end|>"]
        length += len(head) + len(body) + len("<|end|>")
    return "".join(out), starts, ends


def format_chats(records: DataFrame) -> DataFrame:
    """Format every chat record.

    ``records`` needs ``conv_id`` and ``record``, a JSON object as text; other columns are
    ignored. Returns ``conv_id``, ``layout`` (the fingerprint), ``formatted``, and in
    ``loss_starts`` and ``loss_ends`` the code points between which the model is trained,
    one span per assistant text. For a null, broken or unknown record ``formatted`` and the
    spans are null; ``layout`` then tells which mapping to add, or is null without an object.
    """
    def convert(batches):
        known = _by_fingerprint()
        for batch in batches:
            rows = []
            for raw in batch.column("record").to_pylist():
                try:
                    record = json.loads(raw or "null")
                except ValueError:
                    record = None
                layout = fingerprint(paths(record)) if isinstance(record, dict) else None
                rows.append((layout, *(formatted(turns(record, known[layout])) if layout in known else (None,) * 3)))
            kinds = (pa.string(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32()))
            columns = zip(*rows) if rows else ([],) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array(list(c), t) for c, t in zip(columns, kinds))],
                names=["conv_id", "layout", "formatted", "loss_starts", "loss_ends"])

    return (records.select(F.col("conv_id").cast("long").alias("conv_id"), "record")
            .mapInArrow(convert, "conv_id long, layout string, formatted string, "
                                 "loss_starts array<int>, loss_ends array<int>"))


def turn_records(rows: DataFrame) -> DataFrame:
    """One record per conversation from a table with a row per turn (``conv_id, turn, role, text``).

    Turns are put in the order of ``turn``, nulls first; rows with the same ``turn`` by role, then text.
    """
    turn = F.struct("turn", "role", "text")
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("rows"))
            .select("conv_id", F.to_json(F.struct(F.transform("rows", lambda r: F.struct(
                r["role"].alias("role"), r["text"].alias("text"))).alias("messages")),
                {"ignoreNullFields": "false"}).alias("record")))


def read_back(chats: DataFrame) -> DataFrame:
    """Check sums of what formatted conversations say, read from the format alone.

    Returns ``conv_id, n_turns, turns_sha256`` (role and text of every turn, each followed by
    a line break)``, loss_chars, loss_sha256`` (the unescaped text under the loss mask) and
    ``formatted_chars``. Conversations that could not be formatted are left out.
    """
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def read(batches):
        for batch in batches:
            rows = []
            for conv_id, text, starts, ends in zip(*(batch.column(c).to_pylist() for c in batch.schema.names)):
                found = [(unescape(a), unescape(b)) for a, b in _TURN.findall(text)]
                loss = "".join(unescape(text[a:b]) for a, b in zip(starts, ends))
                rows.append({"conv_id": conv_id, "n_turns": len(found),
                             "turns_sha256": sha("".join(f"{a}\n{b}\n" for a, b in found)),
                             "loss_chars": len(loss), "loss_sha256": sha(loss), "formatted_chars": len(text)})
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    return (chats.where("formatted is not null").select("conv_id", "formatted", "loss_starts", "loss_ends")
            .mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                              "loss_sha256 string, formatted_chars long"))
