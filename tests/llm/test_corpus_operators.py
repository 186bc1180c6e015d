"""Corpus operators on small tables built here; all texts, pages and labels are made up for the tests."""

import collections
import hashlib
import io
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest

from tidemark.llm import (
    archives, decontaminate, language_model, main_text, maxscore, packing, quality, sequence_files, similarity_join,
    toxicity,
)
from tidemark.llm.components import connected_components

WORDS = [a + b for a in "bcdfgklmnprst" for b in ("a", "en", "ira", "ost", "ul", "eka")]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, repeated, nearly equal, blank, null and very long texts, with a column named like an internal one."""
    texts = [prose(k, 40 + k) for k in range(60)]
    for k in range(12):
        words = texts[k].split()
        words[20] = f"changed{k}"
        texts += [texts[k], " ".join(words), " ".join(words[:30])]
    texts += [None, "", "  \n ", "one", "One two", "one two three four", "ONE two three four", "naïve É é", prose(9, 30_000)]
    rows = [(k * 7, text, "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string")


def collected(docs):
    return {r["doc_id"]: r["text"] for r in docs.collect()}


def brute_force_groups(texts):
    sets, parent = {}, {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        parent[i] = i

    def find(x):
        return x if parent[x] == x else find(parent[x])

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def test_similar_groups_equal_brute_force(docs):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_join.similar_groups(docs).collect()}
    assert got == brute_force_groups(collected(docs))


@pytest.mark.parametrize("with_original", [True, False])
def test_similar_groups_of_many_altered_copies(spark, with_original):
    """Copies around the threshold to each other: some link through the original, some through other copies, some not."""
    r, original = random.Random(3), prose(1, 150).split()
    texts = [" ".join(original)] * 3 if with_original else []
    for k in range(240):
        words = original[r.choice([0, 0, 5, 20]):]
        for edit in range(r.randint(1, 7)):
            words[r.randrange(len(words))] = f"new{k % 200}x{edit}"
        texts.append(" ".join(words))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similarity_join.similar_groups(rows).collect()}
    expected = brute_force_groups(dict(enumerate(texts)))
    assert len({c for _, c in expected.values()}) > 5
    assert got == expected


def test_similar_groups_of_no_documents(docs):
    assert similarity_join.similar_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 101)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(links).collect()} == {
        **{k: 0 for k in range(41)}, 100: 100, 101: 100}


def test_contamination_equals_brute_force(spark, docs):
    texts = collected(docs)
    items = [(1, " ".join(texts[70].upper().split()[3:30])), (2, texts[77]), (3, "one"), (4, None), (5, ".."), (6, "two three"),
             (7, texts[77])]
    split = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for item, text in items:
        w = split.findall((text or "").encode().lower())
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(item))
    expected = {}
    for i, text in texts.items():
        w, hit, found = split.findall((text or "").encode().lower()), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if names := windows.get(tuple(w[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= names
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[i] = (len(w), len(hit), len(found), digest, bool(hit))
    table = spark.createDataFrame(items, "item_id int, text string")
    assert {r[0]: tuple(r[1:]) for r in decontaminate.contamination_report(docs, table).collect()} == expected


def test_contamination_of_a_repeated_row(spark):
    rows = [(1, prose(1, 40)), (1, prose(1, 40)), (2, prose(2, 40))]
    items = spark.createDataFrame([(5, " ".join(prose(1, 40).split()[4:20]))], "item_id int, text string")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    report = decontaminate.contamination_report(docs, items).collect()
    assert sorted((r["doc_id"], r["n_hit"], r["contaminated"]) for r in report) == [(1, 16, True), (1, 16, True), (2, 0, False)]


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], np.uint32)
           for i, t in collected(docs).items()}
    rows = packing.pack_documents(docs).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        own = ids[r["doc_id"]]
        assert r["ids_crc32"] == zlib.crc32(own[r["start"]:r["start"] + r["length"]].tobytes())
        pieces[r["doc_id"]].append((r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in [*pieces.values(), *sequences.values()]:
        at = 0
        for start, length in sorted(places):
            assert start == at
            at += length
    assert all(sum(n for _, n in pieces[i]) == len(own) for i, own in ids.items())
    assert all(sum(n for _, n in s) <= 2048 for s in sequences.values())
    written = sequence_files.write_packed_sequences(docs).collect()
    back = collections.defaultdict(dict)
    for r in written:
        matrix, positions = np.frombuffer(r["ids"], "<u4"), np.frombuffer(r["positions"], "<u4")
        for i, start, a, b in zip(r["doc_ids"], r["starts"], r["cu_lengths"], r["cu_lengths"][1:]):
            back[i][start] = matrix[a:b]
            assert (positions[a:b] == np.arange(b - a)).all()
    assert all((np.concatenate([back[i][k] for k in sorted(back[i])]) == own).all() for i, own in ids.items())


def test_patterns_hold_exactly_the_demand():
    demand = {200: 7, 130: 31, 126: 30, 60: 11, 5: 90, 256: 3}
    patterns = packing.solve_patterns(demand, 256)
    held = collections.Counter()
    for uses, pattern in patterns:
        assert sum(size * n for size, n in pattern.items()) <= 256
        held.update({size: uses * n for size, n in pattern.items()})
    assert held == demand
    assert sum(uses for uses, _ in patterns) <= 1.1 * sum(s * n for s, n in demand.items()) / 256 + 2


def test_language_model_beats_word_frequencies(spark, docs):
    from pyspark.sql import functions as F
    scores = language_model.score_texts(docs, F.col("doc_id") % 5 != 0).toPandas()
    assert len(scores) == docs.count()
    texts = collected(docs)
    assert all(n == len((texts[i] or "").encode().split()) + 1 for i, n in zip(scores.doc_id, scores.n_tokens))
    assert scores.score.sum() > scores.base_score.sum()


def test_language_model_odds_sum_to_one(spark):
    random = np.random.RandomState(3)
    counts = random.randint(0, 90, (50, 4)) * (random.rand(50, 4) < 0.6)
    counts[:, 0] += 1
    counts = np.pad(counts, ((0, 1), (0, 1)))  # an unknown word, and a preceding word without followers
    rows = [(w * 5 + u, w, u, int(counts[w, u]), 1) for w in range(51) for u in range(5)]
    pairs = spark.createDataFrame(rows, "pair long, word long, before long, n long, seen long")
    odds, tokens = language_model.pair_odds(pairs)
    total = np.zeros(5)
    for r in odds.collect():
        total[r["pair"] % 5] += 10 ** r["score"]
    assert tokens == counts.sum() and total == pytest.approx(np.ones(5), abs=1e-9)


def test_language_model_tells_preceding_words_apart(spark):
    """Each of 6,000 words has one follower, so a model that knows the very word before foresees it more often than not."""
    from pyspark.sql import functions as F
    rows = [(k, " ".join(f"w{n}" for n in range(k % 30 * 200, k % 30 * 200 + 200))) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = language_model.score_texts(docs, F.col("doc_id") >= 30).filter("doc_id < 30").toPandas()
    assert (scores.score / scores.n_tokens).min() > np.log10(0.5)


def test_vector_search_equals_full_products(spark):
    random = np.random.RandomState(1)
    rows = [(int(k), [float(x) for x in random.randn(12).round(1)]) for k in range(300)]
    rows += [(300, None), (301, [None] * 12), (302, [float("nan")] * 12), (303, rows[0][1]), (304, rows[0][1])]
    vectors = maxscore.whole_terms(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 64)
    got = [tuple(r) for r in maxscore.top_products(vectors, vectors.filter("id % 20 = 0"), 7).collect()]
    usable = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows if i not in (300, 301, 302)}
    expected = []
    for i in (i for i in usable if i % 20 == 0):
        best = sorted((-int(usable[i] @ v), j) for j, v in usable.items() if j != i)[:7]
        expected += [(i, rank + 1, j, -score) for rank, (score, j) in enumerate(best)]
    assert sorted(got) == sorted(expected)


def test_maximal_segments_equal_brute_force():
    for seed in range(60):
        r = random.Random(seed)
        scores = [r.choice([3.0, 1.5, -1.0, -1.0, -1.0]) for _ in range(18)]

        def split(a, b):  # the best segment, then the same on either side of it
            best = max(((sum(scores[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
            if best[0] <= 0:
                return []
            return [*split(a, best[2]), (best[2], best[3] - 1, best[0]), *split(best[3], b)]

        places = np.array([k for k, s in enumerate(scores) if s > 0], int)
        got = toxicity.maximal_segments(places, np.array([scores[k] for k in places]), -1.0)
        assert sum(s for *_, s in got) == pytest.approx(sum(s for *_, s in split(0, len(scores))))


def test_toxicity_and_quality_follow_their_labels(spark):
    rows, labels = [], []
    for k in range(600):
        text = prose(k, 80)
        toxic, good = k % 5 == 0, k % 7 != 0
        if toxic:
            text = text.replace(text.split()[9], "vileword", 1) + " vileword, foulword!"
        if not good:
            text = " ".join(w.upper() + "!!" for w in text.split())
        rows.append((k, text))
        if k % 2:
            labels.append((k, int(good), int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxic_passages(docs, marks).collect()}
    assert scores[900] == scores[901] == 0
    assert all((scores[k] >= 0.7) == (k % 5 == 0) for k in range(600))
    kept = {r["doc_id"] for r in quality.select_quality(docs, marks).collect()}
    assert kept & set(range(600)) == {k for k in range(600) if k % 7}
    assert quality.select_quality(docs, marks, keep=10).count() == 10


def test_toxicity_of_rare_and_inflected_words(spark):
    """Made-up insults: each inflected form is in few labelled texts or in none."""
    rows, labels = [], []
    for k in range(600):
        text = prose(k, 80)
        if k % 10 == 0:
            text += f" grobian{WORDS[k // 10]} grobian{WORDS[k // 10 + 1]}"
        rows.append((k, text))
        if k % 3:
            labels.append((k, int(k % 10 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = toxicity.toxic_passages(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert {r["doc_id"] for r in scores if r["score"] >= 0.7} == set(range(0, 600, 10))


def test_quality_drops_a_kind_of_text_without_labels(spark):
    """Made-up junk of digits and marks, in a large source that no label covers."""
    rows = [(k, prose(k, 80)) for k in range(200)]
    rows += [(k, " ".join(w.upper() + "!!" for w in prose(k, 80).split())) for k in range(200, 240)]
    rows += [(k, " ".join(f"{w}#{n}=$" for n, w in enumerate(prose(k, 80).split()))) for k in range(300, 500)]
    marks = spark.createDataFrame([(k, int(k < 200)) for k in range(0, 240, 2)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in quality.select_quality(docs, marks).collect()} == set(range(200))


def test_arc_conversion_keeps_payloads(spark, tmp_path):
    pages = ["<p>a</p>", "<p>a</p>", "", "é\r\n\r\nWARC/1.0\r\n"]
    for version, extra in ((1, ""), (2, " 200 - - 0 x.arc")):
        names = " ".join(archives.ARC_FIELDS[str(version).encode()])
        block = f"{version} 0 test\n{names}\n"
        data = f"filedesc://x.arc 0.0.0.0 20000101000000 text/plain {len(block)}\n{block}".encode()
        for k, page in enumerate(pages):
            body = b"HTTP/1.1 200 OK\r\n\r\n" + page.encode()
            data += f"http://x/{version} {k} 1.2.3.4 2000010{version}00000{k} text/html{extra} {len(body)}\n".encode() + body + b"\n"
        assert [body.partition(b"\r\n\r\n")[2].decode() for _, body in archives.read_arc(io.BytesIO(data))] == pages
        (tmp_path / "arc").mkdir(exist_ok=True)
        (tmp_path / "arc" / f"{version}.arc").write_bytes(data)
    archives.convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    records = archives.read_warc(spark, str(tmp_path / "warc")).collect()
    first = {r["payload_digest"]: r for r in records if r["type"] == "response"}
    assert len(records) == 8 and len(first) == 3
    assert {bytes(r["payload"]).decode() for r in first.values()} == set(pages)
    for r in records:
        if r["type"] == "revisit":
            assert r["refers_to"] == first[r["payload_digest"]]["record_id"] and r["date"] > first[r["payload_digest"]]["date"]


def test_main_text_of_a_page(spark):
    page = ('<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><ul><li><a href="/a">Home</a></ul></nav>'
            '<article><h1>Cats &amp; dogs</h1><p>They <b>live</b>\n  together<br>here.<div class="ad">Buy this.</div>'
            '<p>It works well for most of them.</p></article><footer>&copy; site</footer><p')
    rows = [(1, "u", page), (2, None, None), (3, "v", "")]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(tuple(r) for r in got if r["url"]) == [
        (1, "u", "Cats & dogs They live together here. It works well for most of them."), (3, "v", "")]


def test_tags_inside_words_leave_them_whole():
    blocks = main_text.page_blocks('<p>super<wbr>cali icon<img src="a.png">ography one<br>two</p>')
    assert [text for _, text in blocks] == ["supercali iconography one two"]
