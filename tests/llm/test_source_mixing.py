"""Mixing of made-up documents: targets worked out by hand, quotas met to the word, no block drawn too often."""

import collections
import random

import numpy as np

from ridelake.llm import source_mixing
from ridelake.llm.source_mixing import mix, sized, source_targets, targets


def test_targets_share_the_excess_by_weight():
    # 300 words to share: 5/8, 2/8, 1/8. "a" stops at 40; the other 260 go 2:1, and "b" stops at 160.
    found = targets({"a": 20, "b": 80, None: 100})
    assert [(s.name, s.size, s.target) for s in found] == [("a", 20, 40.0), ("b", 80, 160.0), (None, 100, 100.0)]
    assert targets({}) == [] and targets({"a": 0})[0].target == 0


def test_an_order_holds_every_number_once():
    for count in (1, 2, 3, 10, 1000):
        found = source_mixing._order(np.arange(count), count, 7)
        assert sorted(found) == list(range(count))
    assert list(source_mixing._order(np.arange(1000), 1000, 7)) != list(source_mixing._order(np.arange(1000), 1000, 8))


def test_shards_use_the_quotas_exactly_and_are_equally_large():
    quotas = np.array([1000, 0, 3, 517])
    dealt = [source_mixing._dealt(quotas, 7, shard, 1) for shard in range(7)]
    assert (sum(count for _, count in dealt) == quotas).all()
    assert {int(count.sum()) for _, count in dealt} <= {217, 218}
    for s in range(4):
        numbers = [n for first, count in dealt for n in range(first[s], first[s] + count[s])]
        assert numbers == list(range(quotas[s]))


def _documents(spark):
    pick = random.Random(4)
    rows = [(i, pick.choice(["a", "a", "a", "b", "c", None]), " ".join(f"d{i}w{k}" for k in range(pick.randrange(1, 90))), "x", 1)
            for i in range(400)]
    rows += [(500, "b", " ".join(f"d500w{k}" for k in range(5000)), "x", 1), (501, "b", None, "x", 1), (502, "empty", "", "x", 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, source string, text string, turn string, size int")


def test_mix_meets_every_target_to_the_word(spark):
    rows, docs = _documents(spark)
    table = sized(docs.repartition(5))
    sources = source_targets(table)
    passages = mix(table, sources, block=64, shard=16).collect()
    sizes = {i: len((t or "").split()) for i, _, t, *_ in rows}
    used = collections.Counter()
    for p in passages:
        used.update((p.doc_id, w) for w in range(p.first_word, p.first_word + p.n_words))
        assert p.first_word + p.n_words <= sizes[p.doc_id]
    taken = collections.Counter()
    for (doc_id, _), times in used.items():
        taken[next(r[1] for r in rows if r[0] == doc_id)] += times
    assert {s.name: round(s.target) for s in sources if s.size} == dict(taken)
    assert max(used.values()) <= 2
    for s in sources:  # no word is used twice before all are used once
        times = {used[i, w] for i, source, *_ in rows if source == s.name for w in range(sizes[i])}
        assert not times or max(times) - min(times) <= 1
    per_shard = collections.Counter(p.shard for p in passages)
    assert len(per_shard) > 10
    again = mix(sized(docs.repartition(3)), sources, block=64, shard=16).collect()
    where = lambda found: {(p.shard, p.doc_id, p.turn, p.first_word, p.n_words) for p in found}
    assert where(again) == where(passages)


def test_taken_words_of_every_document(spark):
    rows, docs = _documents(spark)
    found = source_mixing.taken_words(docs.union(docs.where("doc_id = 7"))).collect()
    assert len(found) == len(rows) + 1 and all(r.taken <= 2 * r.size for r in found)
    assert {r.doc_id: (r.size, r.taken) for r in found if r.doc_id > 500} == {501: (0, 0), 502: (0, 0)}
    assert source_mixing.taken_words(docs.limit(0)).collect() == []


def test_written_shards_hold_the_drawn_texts(spark, tmp_path):
    rows, docs = _documents(spark)
    written = source_mixing.write_shards(docs, str(tmp_path / "mix")).collect()
    texts = {r[0]: " ".join((r[2] or "").split()) for r in rows}
    assert all(r.text and r.text in texts[r.doc_id] for r in written)
    total = sum(len(t.split()) for t in texts.values())
    assert abs(sum(len(r.text.split()) for r in written) - 1.5 * total) <= 5
