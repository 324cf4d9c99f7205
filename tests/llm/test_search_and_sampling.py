"""Ranked search, resampling and token counts against plain versions, on small tables made up for the tests."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
import tokenizers

from starforge.llm import ranked, resampling, token_counts

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, item long, rank string, bucket int, place int, below int"
# Odd texts made up for the test: null, empty, blank, long, other scripts, special strings, repeated rows.
ODD = [None, "", " \n\t ", "a" * 5000, "It's 漢字 🙂 İΣς x\u0085y ź 42", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
       "word " * 3000, "the and of the", "the and of the"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_texts(seed, rows):
    """Texts of few and many words, some frequent, with ties and repeats."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Ñandú", "42", "the"]
    return [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(len(words))], k=rng.randint(0, 40)))
            for _ in range(rows)]


def table(spark, texts, schema=DOCS):
    """A table with the texts and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, 1, "x", 2, 3, 4) for i, text in enumerate(texts)], schema)


def searched(texts, items, k):
    """Every item's best documents by scoring all of them."""
    terms = [Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(t))) for t in texts]
    held = Counter(t for c in terms for t in c)
    n, total = sum(map(bool, terms)), sum(c.total() for c in terms)
    out = []
    for item, text in enumerate(items):
        scores = []
        for doc_id, c in enumerate(terms):
            norm = 100 - 90 + (90 * c.total() * n) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 8 * norm))
                                for t in set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))) if c[t]), doc_id))
        out += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return out


@pytest.mark.parametrize("segment", [1, 700, 1_000_000])
def test_search_finds_what_scoring_every_document_finds(spark, monkeypatch, segment):
    monkeypatch.setattr(ranked, "SEGMENT", segment)
    monkeypatch.setattr(ranked, "BLOCK_BYTES", 400)
    texts = ODD + made_up_texts(1, 60 if segment == 1 else 400)
    items = made_up_texts(2, 12) + [None, "", "unheard", texts[40]]
    found = ranked.ranked_search(table(spark, texts), table(spark, items, DOCS.replace("doc_id", "item_id").replace("item long", "n long")))
    assert sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect())) == searched(texts, items, 10)


def test_search_splits_many_ranges_at_once_and_one_by_one_alike(spark, monkeypatch):
    texts, items = made_up_texts(3, 300), made_up_texts(4, 5)
    expected = searched(texts, items, 3)
    for at_once in (1, 7):
        monkeypatch.setattr(ranked, "AT_ONCE", at_once)
        docs, asked = table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
        found = ranked.ranked_search(docs, asked, 3).select("item_id", "rank", "doc_id", "score").collect()
        assert sorted(map(tuple, found)) == expected


def test_search_over_empty_tables(spark):
    docs, items = table(spark, ["a b"]), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked.ranked_search(docs.limit(0), items).count() == 0
    assert ranked.ranked_search(docs, items.limit(0)).count() == 0


def resampled(texts, target, percent):
    """Every document's weight, score and rank by sorting all of them."""
    def features(text):
        return [zlib.crc32(w.encode()) % 10_000 for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))]

    s, t = (Counter(b for text in side for b in features(text)) for side in (texts, target))
    rows = []
    for doc_id, text in enumerate(texts):
        found = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
                 for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    order = sorted((-score, doc_id) for doc_id, n, _, score in rows if n >= 20)
    ranks = {doc_id: rank for rank, (_, doc_id) in enumerate(order[:percent * len(order) // 100], 1)}
    return [(*row, ranks.get(row[0])) for row in rows]


@pytest.mark.parametrize("percent", [0, 10, 55, 100])
def test_drawn_documents_are_the_highest_of_all(spark, monkeypatch, percent):
    # A coarse sketch makes the first bracket miss now and then.
    monkeypatch.setattr(resampling, "ACCURACY", 25)
    texts, target = ODD + made_up_texts(5, 500), made_up_texts(6, 30)[10:] + [None]
    found = resampling.resample(table(spark, texts), table(spark, target), percent)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == resampled(texts, target, percent)


def test_repeated_rows_and_missing_ids_are_drawn_no_more_than_wanted(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(7, text)] * 10 + [(None, text)] * 5, "doc_id long, text string")
    rows = resampling.resample(docs, docs, 50).collect()
    assert len(rows) == 15 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4, 5]
    assert resampling.resample(docs.limit(0), docs).count() == 0


def test_runs_of_words_are_features_too():
    words, buckets = resampling.word_features("A b, C".encode(), 2, 100)
    assert words == 3
    assert buckets.tolist() == [zlib.crc32(w) % 100 for w in (b"a", b"b", b"c", b"a b", b"b c")]


def test_token_counts_equal_the_tokenizer_library(spark):
    library, rng = tokenizers.Tokenizer.from_file(WORD_FILE), random.Random(7)
    pieces = [" ", "\n", "a", "The", "ing", "'s", "é", "́", "漢", "1", "--", "<|endoftext|>", "|>", "　", "🙂", "ſ"]
    texts = ODD + ["".join(rng.choices(pieces, k=rng.randint(0, 25))) for _ in range(2000)]
    rows = token_counts.count_tokens(table(spark, texts).withColumnRenamed("place", "n_tokens"), WORD_FILE).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        tokens = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), tokens, tokens > 2048)
        assert (row.item, row["rank"], row.bucket, row.below) == (1, "x", 2, 4)
