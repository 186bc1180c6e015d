"""Removal of repeated text against a brute-force version; all texts are made up for the tests."""

import random
import tracemalloc

import numpy as np
import pytest

from tidemark.llm import repeated_text


def brute_force(rows, length=50):
    first = {}
    for doc_id, text in rows:
        raw = (text or "").encode()
        for i in range(len(raw) - length + 1):
            s = raw[i:i + length]
            first[s] = min(first.get(s, doc_id), doc_id)
    found = []
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for i in range(len(raw) - length + 1):
            if first[raw[i:i + length]] < doc_id:
                gone[i:i + length] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        found.append((doc_id, len(raw), int(gone.sum()), int((gone[:-1] & ~np.append(False, gone[:-2])).sum()) if raw else 0, kept))
    return sorted(found)


def left_of(docs):
    return sorted((r[0], r[1], r[2], r[3], bytes(r[4])) for r in repeated_text.remove_repeated_text(docs).collect())


def made_up_texts():
    r = random.Random(11)
    words = ["lorem", "ipsum", "dolor", "sit", "amet", "ñandú", "über", "a", "of", "\n"]
    texts = [" ".join(r.choice(words) for _ in range(r.randrange(60))) for _ in range(120)]
    shared = " ".join(r.choice(words) for _ in range(60))
    for k in range(0, 120, 3):  # one passage in a third of all texts, and parts of it
        i = r.randrange(40)
        texts[k] = texts[k][:r.randrange(30)] + shared[i:i + r.randrange(45, 300)] + texts[k]
    texts += ["x" * 49, "x" * 50, "x" * 400, "ab" * 90, "y" + "ab" * 80, texts[0], texts[0], texts[5][3:], None, "", "\x00" * 60, "\x00" * 70]
    r.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("sizes", [{}, {"SHARD_BYTES": 300, "FLUSH_RUNS": 50, "BUCKET_RUNS": 200}, {"HOT_SHARE": 0}])
def test_equals_brute_force(spark, monkeypatch, sizes):
    """With the sizes used for large tables, with many small shards and blocks, and with frequent keys cut up."""
    for name, value in sizes.items():
        monkeypatch.setattr(repeated_text, name, value)
    if "HOT_SHARE" in sizes:
        monkeypatch.setattr(repeated_text, "HOT_RUNS", 3)
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, bucket string").repartition(3)
    assert left_of(docs) == brute_force(rows)


def test_equal_ids_are_not_earlier(spark):
    text = " ".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text)], "doc_id long, text string")
    assert [r["n_removed"] for r in repeated_text.remove_repeated_text(docs).orderBy("doc_id").collect()] == [0, 0, 0, len(text)]


def test_no_documents(spark):
    assert left_of(spark.createDataFrame([], "doc_id long, text string")) == []


def test_merged_order_is_sorted():
    r = np.random.RandomState(4)
    texts = [np.append(r.randint(97, 99, n), 255).astype(np.uint8) for n in (300, 1, 40, 200)]
    parts = [repeated_text.transform(t) for t in texts]
    order, fresh = repeated_text.merge_transforms([t for _, t in parts], 12)
    rotations = [bytes(np.tile(np.roll(t, -p), 12)[:12]) for t, (places, _) in zip(texts, parts) for p in places]
    merged = [rotations[i] for i in order]
    assert merged == sorted(rotations)
    assert fresh.tolist() == [i == 0 or merged[i] != merged[i - 1] for i in range(len(merged))]


def test_a_bucket_is_merged_in_bounded_memory():
    """Several tasks share an executor, so each may take 1 GB for the runs of an average bucket."""
    r, runs = random.Random(5), 5_000
    text = np.frombuffer(b"".join(bytes(r.choices(b"abcdefgh ", k=66)) + b"\xff" for _ in range(runs)), np.uint8)
    tracemalloc.start()
    try:
        repeated_text.earlier_strings(text, np.arange(runs), 50)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak / runs * repeated_text.BUCKET_RUNS < 1e9
