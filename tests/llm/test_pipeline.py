"""The whole pipeline on small made-up tables with odd rows, and leak search against brute force."""

import collections
import random

import corpus_pipeline
from ridelake.llm import decontaminate


def _write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_pipeline_from_documents_to_batches(spark, tmp_path):
    """All texts, the insult "zorkface" and the phone number are made up."""
    pick = random.Random(8)
    words = lambda n: " ".join(f"w{pick.randrange(3000)}" for _ in range(n))
    plain, rude = [words(40) for _ in range(60)], [words(30) + " zorkface " + words(5) for _ in range(30)]
    item = " ".join(f"q{i}" for i in range(30))
    long = words(80)
    texts = [*enumerate(plain), *enumerate(rude, start=100),
             (200, "you zorkface " + words(20)),                  # toxic without a label
             (300, long), (301, long), (301, words(50)),          # a copy that shares its id with a unique text
             (302, long), (302, long), (303, long + " more"),     # a repeated row and a near copy
             (400, words(20) + " " + item),                       # holds the benchmark's item
             (500, words(20) + " call +1 555 010 0199 now"), (600, None), (601, ""), (None, words(10))]
    folder = str(tmp_path)
    _write(spark, folder, "documents", [(i, t, "en", None, len(t or ""), 7, 8) for i, t in texts],
           "doc_id long, text string, lang string, source string, n_chars long, grade int, batch int")
    _write(spark, folder, "labels", [(i, 1, int(i >= 100)) for i, _ in texts[:90]], "doc_id long, quality int, toxic int")
    _write(spark, folder, "benchmark", [(1, item)], "item_id long, text string")
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = collections.Counter(r.doc_id for r in rows)
    assert kept == collections.Counter([*range(60), 300, 301, 500, 600, 601, None])
    text = {r.doc_id: r.text for r in rows}
    assert text[301] == next(t for i, t in texts if i == 301 and t != long)
    assert text[500].endswith(" call <phone> now") and text[600] is None and text[601] == ""
    assert all(r.n_tokens == len((r.text or "").encode()) <= r.padded_to and r.grade == 7 for r in rows)
    assert {r.lang for r in rows} == {"en"} and all(r.batch is not None for r in rows)


def _shingles(text):
    w = text.lower().split()
    return [tuple(w[i:i + 5]) for i in range(len(w) - 4)]


def _most_similar(text, item):
    """Highest weighted similarity of the item and the windows that its shingles place in the text."""
    own, whole, best = _shingles(item), _shingles(text), 0.0
    for at, shingle in enumerate(own):
        for pos in (p for p, s in enumerate(whole) if s == shingle):
            start = pos - at
            window = collections.Counter(whole[max(0, start):start + len(own)])
            common = sum((window & collections.Counter(own)).values())
            best = max(best, common / (len(own) + sum(window.values()) - common))
    return best


def test_leaks_equal_brute_force_inside_texts_and_at_their_edges(spark):
    pick = random.Random(6)
    word = lambda: f"v{pick.randrange(500)}"
    phrase = [word() for _ in range(8)]  # stands in several items
    items = [[word() for _ in range(pick.randrange(20, 60))] + phrase * (i % 3 == 0) for i in range(12)]
    texts = []
    for i in range(240):
        part = list(items[i % 12])
        for _ in range(i // 12 % 4):
            at, kind = pick.randrange(len(part)), pick.randrange(3)
            part[at:at + (kind > 0)] = [] if kind == 1 else [word()]
        before, after = (pick.choice([0, 0, 30]) for _ in range(2))
        cut = pick.choice([0, 0, 1, 3])
        part = part[cut:] if before == 0 else part
        texts.append(" ".join([word() for _ in range(before)] + part + [word() for _ in range(after)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    expected = {(d, i): round(s, 6) for d, t in enumerate(texts) for i, w in enumerate(items)
                if (s := _most_similar(t, " ".join(w))) >= 0.8}
    found = {(r.doc_id, r.item_id): round(r.similarity, 6) for r in decontaminate.leaked_items(docs, bench).collect()}
    assert len(expected) > 80 and found == expected
