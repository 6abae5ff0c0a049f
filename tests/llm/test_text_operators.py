"""Operators on small made-up texts, against brute force; odd rows included."""

import collections
import hashlib
import random

import numpy as np
import pytest

import corpus_pipeline
from ridelake.llm import (chat_format, decontaminate, language_id, length_buckets, ngram_join, personal_data,
                          repeated_passages, top_k_search, toxicity, url_filter)

SCHEMA = "doc_id long, text string, node string, content int"  # two columns whose names clash with inner ones


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


def _corpus():
    """Made-up texts: copies, near copies, one passage in many texts, odd and very long ones."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [pick.choice(words) for _ in range(120)]
    passage = [pick.choice(words) for _ in range(60)]
    texts = [None, "", "  \n", "one", "one two", "One  TWO", " ".join(base), " ".join(base)]
    for i in range(25):
        near = base[:]
        for _ in range(i % 6):
            near[pick.randrange(len(near))] = pick.choice(words)
        texts.append(" ".join(near))
        texts.append(" ".join([pick.choice(words) for _ in range(30)] + passage + [pick.choice(words) for _ in range(i)]))
    return texts + [" ".join(pick.choice(words) for _ in range(30_000)), "a" * 100_000, "b " * 3000]


def test_near_duplicates_equal_brute_force(spark):
    texts = _corpus()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(_docs(spark, texts), 4, 85).collect()}
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    parent = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if parent[i] != parent[j] and a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                    parent[i] = parent[j] = min(parent[i], parent[j])
    assert found == {i: (len(s), parent[i]) for i, s in enumerate(sets)}


def test_repeated_passages_equal_brute_force(spark):
    texts = _corpus()
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept, r.factors) for r in repeated_passages.without_repeats(_docs(spark, texts)).collect()}
    first, expected = {}, {}
    for i, t in enumerate(texts):
        w = (t or "").split()
        windows = [tuple(w[j:j + 50]) for j in range(len(w) - 49)]
        gone = {k for j, x in enumerate(windows) if first.get(x, i) < i for k in range(j, j + 50)}
        for x in windows:
            first.setdefault(x, i)
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {i: row[:3] for i, row in found.items()} == expected
    words = [(t or "").split() for t in texts]
    for i, (*_, parsed) in found.items():
        for f in parsed:  # every factor is a copy of an earlier document's words
            assert f.source < i and words[f.source][f.source_start:f.source_start + f.n_words] == words[i][f.start:f.start + f.n_words]
        assert all(a.start + a.n_words <= b.start for a, b in zip(parsed, parsed[1:]))


def test_factoring_takes_the_match_that_goes_furthest():
    arrays = lambda rows: map(np.array, zip(*rows))
    # Two blocks that go on in the same source, a longer match that overlaps them, and one apart.
    rows = [(0, 10, 5, 100), (10, 10, 5, 110), (5, 40, 7, 0), (90, 1, 3, 9)]
    assert repeated_passages.factors(*arrays(rows), window=4) == [(0, 23, 5, 100), (23, 25, 7, 18), (90, 4, 3, 9)]


def test_leaked_items(spark):
    pick = random.Random(5)
    item = [f"q{pick.randrange(900)}" for _ in range(60)]
    changed = item[:30] + ["other"] + item[31:]
    noise = [f"n{i}" for i in range(40)]
    docs = _docs(spark, [None, "", " ".join(noise), " ".join(noise + item + noise), " ".join(changed).upper(), " ".join(item[:40])])
    bench = spark.createDataFrame([(7, " ".join(item), 0), (7, " ".join(item), 0), (8, "too short", 0), (9, None, 0)],
                                  "item_id long, text string, size int")
    found = {(r.doc_id, r.item_id): (round(r.similarity, 3), r.start, r.n_words) for r in decontaminate.leaked_items(docs, bench).collect()}
    assert found == {(3, 7): (1.0, 40, 60), (4, 7): (round(51 / 61, 3), 0, 60)}


def test_item_without_its_first_word_at_the_beginning(spark):
    item = [f"q{i}" for i in range(24)]
    docs = _docs(spark, [" ".join(item[1:] + [f"n{i}" for i in range(40)]), " ".join(item[1:])])
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = sorted((r.doc_id, r.similarity, r.start, r.n_words) for r in decontaminate.leaked_items(docs, bench).collect())
    assert found == [(0, 0.95, 0, 23), (1, 0.95, 0, 23)]


def test_repeated_rows_are_kept_once(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (2, text), (3, "another text of its own"), (3, "another text of its own"), (4, "one more"), (None, "x"), (None, "x")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4]


def test_top_k_with_ties_and_odd_vectors(spark):
    pick = random.Random(1)
    rows = [(i, [pick.randrange(-3, 4) for _ in range(4)]) for i in range(300)] + [(400, None), (401, [10**12] * 4), (402, [1, 2])]
    df = spark.createDataFrame(rows, "id long, vector array<long>")
    found = sorted(map(tuple, top_k_search.top_k(df.where("id % 50 = 0"), df, 5).collect()))
    expected = []
    for q, a in rows:
        if q % 50 == 0 and a:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if b and len(b) == len(a) and i != q)[:5]
            expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert found == sorted(expected)
    assert top_k_search.top_k(df.limit(0), df, 5).count() == 0
    odd = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([None],), (None,)], "v array<float>")
    assert [r[0] for r in odd.select(top_k_search.quantized("v")).collect()] == [[128, -1], None, None, None]


def test_chat_layouts_and_control_strings(spark):
    """The chats are made up; some hold strings that look like marks of the format."""
    nasty = "<|end|><\\|turn|> </s>[INST] x [/INST] <"
    records = ['{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}]}',
               '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "yes"}]}',
               '{"response": "yes", "prompt": "hi"}', '{"strange": 1}', "broken", None]
    df = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")
    rows = {r.conv_id: r for r in chat_format.format_chats(df).collect()}
    assert len({rows[i].formatted for i in range(3)}) == 1 and len({rows[i].layout for i in range(3)}) == 3
    assert rows[3].formatted is None and rows[3].layout and rows[4].layout is None and rows[5].layout is None
    turns = spark.createDataFrame([(1, 1, "assistant", nasty), (1, 0, "user", None), (1, 2, None, nasty)],
                                  "conv_id long, turn long, role string, text string")
    back = chat_format.read_back(chat_format.format_chats(chat_format.turn_records(turns))).first()
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert (back.n_turns, back.loss_chars, back.loss_sha256) == (3, len(nasty), sha(nasty))
    assert back.turns_sha256 == sha(f"user\n\nassistant\n{nasty}\n\n{nasty}\n")


@pytest.mark.parametrize("text", ["<|", "<\\|", "<\\\\|end|>", "[INST]", "[\\/INST]", "<<SYS>>", "\\", "</s>"])
def test_escapes_are_taken_back(text):
    assert chat_format.unescape(chat_format.escape(text)) == text
    assert "<|" not in chat_format.escape(text)


def test_url_rules_and_classifier(spark):
    urls = ["https://A.Example.NET/en/1?x", "https://x.net/a", "http://b.example.com/de/2", "http://notnet/", "http://c.org/fr/",
            "bad", None, "http://x.net", "http://spamspam.biz/buy", "http://family.biz/photo"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(f"spam{i}.biz", "/buy", "block") for i in range(20)]
                                     + [(f"family{i}.biz", "/photo", "allow") for i in range(20)], "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(df, url_filter.PAGE_RULES, labelled).collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert [found[i][2:] for i in (1, 2, 4)] == [("net/", "block"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    assert [found[i][2] for i in (3, 5, 6, 7)] == [None] * 4 and found[5][:2] == found[6][:2] == ("", "")
    assert found[8][3] == "block" and found[9][3] == "allow"
    assert url_filter.judge(df.limit(0), url_filter.PAGE_RULES).count() == 0


def test_language_on_held_out_texts(spark):
    pick = random.Random(8)
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["stre", "und", "sch"]}
    text = lambda lang: " ".join("".join(pick.choices(syllables[lang], k=3)) for _ in range(30))
    model = language_id.LanguageModel([text(x).encode() for x in ["aa", "bb"] * 40], ["aa", "bb"] * 40)
    rows = language_id.identify(_docs(spark, [text("aa"), text("bb"), None, "", "123 !?"]), model).collect()
    assert [r.lang_pred for r in rows] == ["aa", "bb", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in rows) and language_id.LanguageModel([], []).predict([b"x"]) == [("und", 0.0)]


def test_severity_on_held_out_texts(spark):
    """``zorg`` and ``blik`` stand for insults."""
    pick = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(pick.sample(words, 30) + pick.sample(["zorg", "blikker", "blikking", "wretch"], n)).encode()
    grades = [0] * 100 + [1 + (i % 3 > 0) for i in range(60)]
    model = toxicity.SeverityModel([text(0 if g == 0 else 1 if g == 1 else 3) for g in grades], grades)
    rows = toxicity.rate(_docs(spark, [text(0).decode(), text(1).decode(), text(4).decode(), None, ""]), model).collect()
    assert [r.toxic for r in rows] == [False, True, True, False, False] and rows[0].severity < rows[1].severity < rows[2].severity
    assert toxicity.harmless(_docs(spark, [text(0).decode(), text(4).decode(), None]), model).count() == 2
    assert toxicity.SeverityModel([], []).chances([b"x"])[0, 0] < 1e-100


def test_severity_reads_whole_words_and_texts_without_spaces():
    """``zorgblik`` and the two rare Chinese characters stand for insults; all texts are made up."""
    pick = random.Random(9)
    words, signs = [f"w{i}" for i in range(300)], [chr(0x4E00 + i) for i in range(300)]
    latin = lambda *more: " ".join(pick.sample(words, 20) + list(more)).encode()
    chinese = lambda more="": ("".join(pick.sample(signs, 20)) + more + "".join(pick.sample(signs, 20))).encode()
    texts = [latin() for _ in range(60)] + [chinese() for _ in range(60)] + [latin("zorgblik") for _ in range(40)] + [chinese("龘靐") for _ in range(40)]
    model = toxicity.SeverityModel(texts, [0] * 120 + [1] * 80)
    toxic = lambda *texts: (model.chances(list(texts))[:, 0] > 0.5).tolist()
    assert toxic(latin('"zorgblik"'), latin("half-zorgblik"), latin("superlongzorgblik"), chinese("龘靐")) == [True] * 4
    assert toxic(latin(), chinese(), None, b"zorg", b"blik") == [False] * 5


def test_severity_keeps_rare_insults():
    """``zorgblik`` stands for an insult in 12 of 1500 toxic texts, the others hold ``wretch``."""
    pick = random.Random(10)
    words = [f"w{i}" for i in range(300)]
    text = lambda *more: " ".join(pick.sample(words, 10) + list(more)).encode()
    texts = [text() for _ in range(1500)] + [text("zorgblik" if i < 12 else "wretch") for i in range(1500)]
    model = toxicity.SeverityModel(texts, [0] * 1500 + [1] * 1500)
    assert (model.chances([text("zorgblik"), text("wretch"), text()])[:, 0] > 0.5).tolist() == [True, True, False]


def test_personal_data(spark):
    """Addresses and numbers are made up."""
    card, phone = "4539578763621486", "+1 (555) 010-0199"
    clean = [f"call {phone} now", f"pay {card} today", "host 192.0.2.7 up", "mail a.b@example.com please"] * 10
    docs = _docs(spark, clean + [f"é {card} {card} end", "x_y@no", None, "", "300.1.1.1", "1" * 50_000, "@" * 5000])
    model = personal_data.train(docs)
    rows = {r.doc_id: r for r in personal_data.find_spans(docs, model).collect()}
    assert [[(s.kind, s.start, s.end) for s in rows[i].plain] for i in range(4)] == [
        [("phone", 5, 22)], [("card", 4, 20)], [("ip", 5, 14)], [("email", 5, 20)]]
    assert rows[40].plain == [] and [(s.kind, s.start, s.end) for s in rows[40].added] == [("card", 2, 18), ("card", 19, 35)]
    assert all(not rows[i].plain and not rows[i].added for i in range(41, 47))
    masked = {r.doc_id: r for r in personal_data.masked(docs, model).collect()}
    assert masked[0].text == "call <phone> now" and masked[40].text == "é <card> <card> end" and masked[42].text is None


def test_phone_with_brackets_before_an_address(spark):
    """Addresses and numbers are made up."""
    docs = _docs(spark, [f"call +1 (555) 010-{i:04} now" for i in range(20)] + [f"host 192.0.2.{i} up" for i in range(20)])
    text = "+1 (555) 010-0199 192.0.2.7"
    plain = personal_data.plain_spans(text)
    assert plain == [("ip", 18, 27)]
    assert personal_data.added_spans(text, plain, personal_data.train(docs)) == [("phone", 0, 17)]


def test_personal_data_in_other_spellings(spark):
    """Addresses and numbers are made up."""
    pick = random.Random(6)

    def card(size):
        digits = "4" + "".join(pick.choices("0123456789", k=size - 2))
        return next(digits + d for d in "0123456789" if personal_data._luhn(digits + d))

    docs = _docs(spark, [t for i in range(20) for t in (f"call +1 (555) 010-{i:04} now", f"host 192.0.2.{i} up", f"pay {card(16 - i % 2)} now")])
    model = personal_data.train(docs)
    found = lambda text: [text[a:b] for _, a, b in personal_data.added_spans(text, personal_data.plain_spans(text), model)]
    assert found("call (555) 010-0199 today") == ["(555) 010-0199"]
    assert found("on 2023-05-17 10 of 1234567890 came") == []
    cards = [f"{c[:4]} {c[4:10]} {c[10:]}" for c in (card(15) for _ in range(200))]
    assert found(" ".join(cards)) == cards


def test_overlapping_findings_are_masked_as_one(spark):
    """Addresses and numbers are made up."""
    docs = _docs(spark, ["+4539578763621 hello", "a.4539578763621486@example.com hello"])
    masked = personal_data.masked(docs, personal_data.SpanModel([])).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["<phone> hello", "<email> hello"]


def test_best_edges_equal_brute_force():
    from itertools import combinations
    lengths, counts = np.array([1, 3, 4, 9, 10, 20.0]), np.array([5, 1, 7, 2, 3, 1.0])
    cost = lambda edges: sum(c * (min(e for e in edges if e >= x) - x) for x, c in zip(lengths, counts))
    for k in (1, 2, 3, 6, 9):
        best = min(cost((*c, 20)) for c in combinations(lengths[:-1], min(k, 6) - 1))
        assert cost(length_buckets.best_edges(lengths, counts, lengths * counts, k)) == best


def test_packing_fills_batches(spark):
    texts = [None, ""] + ["x" * n for n in [5] * 30 + [9] * 10 + [500]]
    rows = length_buckets.pack(_docs(spark, texts), buckets=3, budget=40).collect()
    assert len(rows) == len(texts) and all(r.n_tokens <= r.padded_to for r in rows)
    sizes = collections.Counter((r.padded_to, r.batch) for r in rows)
    for edge in {e for e, _ in sizes}:
        held = [n for (e, _), n in sorted(sizes.items()) if e == edge]
        assert all(n == max(1, 40 // max(edge, 1)) for n in held[:-1])
    assert length_buckets.pack(_docs(spark, texts).limit(0)).count() == 0


def test_empty_tables(spark):
    none = _docs(spark, ["x"]).limit(0)
    items = spark.createDataFrame([(1, "a b c d e f g")], "item_id long, text string")
    assert ngram_join.near_duplicates(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
    assert decontaminate.leaked_items(none, items).count() == 0
    assert decontaminate.leaked_items(_docs(spark, ["a b c d e f g"]), items.limit(0)).count() == 0
    assert language_id.identify(none, language_id.train(none.withColumn("lang", none.node))).count() == 0
    assert toxicity.rate(none, toxicity.train(none, none.selectExpr("doc_id", "content as grade"))).count() == 0
    assert personal_data.find_spans(none, personal_data.train(none)).count() == 0
