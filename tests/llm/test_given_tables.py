"""Address rules and chat formatting over whole tables, against plain recomputations."""

import hashlib
import os
from collections import defaultdict

import pytest

from ridelake.llm import chat_format, url_filter

SCALES = ["sf0.001", "odd"]


def _table(spark, scale, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], scale, f"{name}.parquet"))


def _host_and_path(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([i for i in map(rest.find, "/?#") if i >= 0], default=len(rest))
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    return host, rest[end:].split("?")[0].split("#")[0]


def _rule(host, path):
    """The longest of the page rules that fits, and its verdict."""
    fitting = [(len(rule), rule, verdict) for rule, verdict in
               [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
               for domain, start in [rule.split("/", 1)]
               if f".{host}".endswith(f".{domain}") and path.startswith(f"/{start}")]
    return max(fitting)[1:] if fitting else (None, None)


@pytest.mark.parametrize("scale", SCALES)
def test_every_page_has_its_host_path_and_rule(spark, scale):
    pages = _table(spark, scale, "pages").collect()
    got = url_filter.judged_pages(spark, os.path.join(os.environ["TEST_DATA_DIR"], scale)).collect()
    want = []
    for p in pages:
        host, path = _host_and_path(p.url)
        want.append((p.page_id, host, path, *_rule(host, path)))
    assert sorted(map(repr, want)) == sorted(repr((r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None))
                                             for r in got)
    assert {r.verdict for r in got} <= {"allow", "block"}


@pytest.mark.parametrize("scale", SCALES)
def test_every_conversation_is_read_back(spark, scale):
    rows = _table(spark, scale, "conversations").select("conv_id", "turn", "role", "text")
    turns = defaultdict(list)
    for r in rows.collect():
        turns[r.conv_id].append(r)

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    want = set()
    for conv_id, said in turns.items():
        said.sort(key=lambda r: [(v is not None, v) for v in (r.turn, r.role, r.text)])
        loss = "".join(r.text or "" for r in said if r.role == "assistant")
        want.add((conv_id, len(said), sha("".join(f"{r.role or ''}\n{r.text or ''}\n" for r in said)), len(loss), sha(loss)))
    got = chat_format.read_back(chat_format.format_chats(chat_format.turn_records(rows))).collect()
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)
