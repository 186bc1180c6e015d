"""Token alignment against a brute-force version that encodes whole texts; all texts are made up for the tests."""

import collections
import hashlib
import itertools
import os
import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidemark.llm import alignment

WORDS = ["the", "naïve", "Über-straße", "x1234", "don't", "鱼", "🙂", "<|endoftext|>", "<s>", "<0x41>", "\n", "\n\n", "", "", "\t", "\x00", "a.b,c"]


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(5)
    texts = [" ".join(r.choice(WORDS) for _ in range(r.randrange(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "  \n ", "has▁mark", texts[0], "word " * 30_000, "same" * 5_000]
    return spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)] + [(3, texts[3], 1)], "doc_id long, text string, row int")


def brute_force(rows):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    found, held = [], collections.Counter()
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, second.id_to_piece(i)) for i in b)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append((doc_id, 0, 0, "", []))
            continue
        ends_a, ends_b = (list(itertools.accumulate(map(len, x))) for x in (bytes_a, bytes_b))
        links, j = [], 0
        for i, end in enumerate(ends_a):
            start = end - len(bytes_a[i])
            while ends_b[j] <= start:
                j += 1
            k = j
            while k < len(b) and ends_b[k] - len(bytes_b[k]) < end:
                links.append((a[i], b[k]))
                k += 1
        cuts, groups, x, y = sorted(set(ends_a) & set(ends_b)), [], 0, 0
        for cut in cuts:
            i, k = ends_a.index(cut, x) + 1, ends_b.index(cut, y) + 1
            groups.append(",".join(map(str, a[x:i])) + "|" + ",".join(map(str, b[y:k])))
            x, y = i, k
        held.update(set(links))
        found.append((doc_id, len(a), len(b), ";".join(groups), links))
    highest = collections.defaultdict(int)
    for (i, _), n in held.items():
        highest[i] = max(highest[i], n)
    return sorted((doc_id, n_a, n_b, groups.count(";") + bool(groups), len(links), sum(held[x] == highest[x[0]] for x in links),
                   sum(held[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                  for doc_id, n_a, n_b, groups, links in found)


def aligned(docs):
    return sorted(map(tuple, alignment.align_tokens(docs).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()))


@pytest.mark.parametrize("known", [alignment.KNOWN_LINKS, 20])  # with few known links the others are joined
def test_equals_brute_force(docs, known, monkeypatch):
    monkeypatch.setattr(alignment, "KNOWN_LINKS", known)
    short = docs.filter("length(text) < 10000 or text is null")
    assert aligned(short) == brute_force([(r["doc_id"], r["text"]) for r in short.collect()])


def test_long_texts(docs):
    rows = {r[0]: r for r in aligned(docs)}
    assert rows[156][1] == 30_001 and rows[157][1] > 4_000


def test_no_documents(docs):
    assert aligned(docs.limit(0)) == []
