"""Tokens, packing, language and quality on small tables made up for the tests."""

import os
import random

import numpy as np
import pytest
import tokenizers

from starforge.llm import bpe, language, packing, quality

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Odd texts made up for the test: null, empty, blank, long runs, other scripts, repeated rows.
ODD = [(1, None), (2, ""), (3, "  \n\t "), (4, "a" * 5000), (5, "It's 漢字 🙂 x y  z\n\n b"), (5, "It's 漢字 🙂 x y  z\n\n b"),
       (None, "no id here"), (7, "word " * 3000)]


@pytest.fixture(scope="module")
def reference():
    t = tokenizers.Tokenizer.from_file(JSON)
    t.encode_special_tokens = True
    return lambda text: t.encode(text or "", add_special_tokens=False).ids


def test_prefix_encoding_equals_the_tokenizer_library(reference):
    encode, rng = bpe.encoder_of(open(RANKS, "rb").read()), random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choice(" \n\t  abcdeThings'sre1239é漢🙂!?.  aaa==") for _ in range(rng.randint(0, 30)))
        assert np.frombuffer(encode(text), np.uint32).tolist() == reference(text)


def test_appends_and_edits_give_the_encoding_of_the_new_string():
    v, rng = bpe.vocabulary_of(open(RANKS, "rb").read()), random.Random(2)
    for _ in range(60):
        data = bytes(rng.choice(b"abcdetion ") for _ in range(rng.randint(1, 600)))
        new, start = b"thing", rng.randrange(len(data))
        end = rng.randint(start, min(len(data), start + 5))
        encoding = bpe.PrefixEncoding(v, data[:5])
        encoding.append(data[5:])
        assert encoding.ids() == bpe.PrefixEncoding(v, data).ids()
        encoding.replace(start, end, new)
        assert encoding.ids() == bpe.PrefixEncoding(v, data[:start] + new + data[end:]).ids()


def test_decoding_returns_every_text(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumnRenamed("doc_id", "ids")
    rows = bpe.decode_ids(bpe.encode_texts(docs, RANKS, ids="tokens"), RANKS, ids="tokens").collect()
    assert len(rows) == len(ODD) and all(bytes(r.decoded).decode() == (r.text or "") for r in rows)


def test_packing_places_every_token_once_without_gaps(spark, reference):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    pieces = packing.pack_documents(docs, JSON, 64).collect()
    assert sum(p.length for p in pieces) == sum(len(reference(t)) + 1 for _, t in ODD)
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_documents(docs.limit(0), JSON).count() == 0


def test_forward_algorithm_sums_all_segmentations():
    pieces = language.Pieces({b"ab", b"ba", b"aba", b"abbaabbaabba", b"\0a"})
    chance = np.append(np.random.default_rng(0).random(len(pieces.keys)), 0)[:, None]
    with np.errstate(divide="ignore"):
        model = language.LanguageModel(["xx"], pieces, np.log(chance))
    of = dict(zip(pieces.tokens, chance[:, 0]))

    def total(word):
        sums = [1.0]
        for end in range(1, len(word) + 1):
            sums.append(sum(of.get(word[start:end], 0) * sums[start] for start in range(end)))
        return sums[-1]

    words = [b"a", b"abab", b"bbaaba", b"\0a\0", b"abbaabbaabba", b"abbaabbaabba" * 8]
    assert np.allclose(np.exp(model.word_scores(words)[:, 0]), [total(w) for w in words], rtol=1e-9, atol=0)
    assert np.isfinite(model.word_scores([b"ab" * 20_000])).all()


def test_languages_of_held_out_documents_are_found(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.predicted_languages(docs, RANKS).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    odd = language.identify_language(spark.createDataFrame(ODD, "doc_id long, text string"), None).collect()
    assert {r.lang_pred for r in odd} == {"und"} and len(odd) == len(ODD)


def test_quality_of_held_out_documents_is_found(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality.quality_scores(docs, labels).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.97 * len(rows)
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    assert {r.score for r in quality.score_quality(odd, labels.limit(0)).collect()} == {0.5}


def test_a_score_does_not_depend_on_the_texts_beside_it():
    texts = [b"One text. ", b"", b"TWO!! TWO!! " * 80]
    ends = np.cumsum([0, *map(len, texts)])
    together, counts = quality.passage_features(np.frombuffer(b"".join(texts), np.uint8), ends)
    alone = [quality.passage_features(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in texts]
    assert np.allclose(together, np.concatenate(alone)) and counts.tolist() == [len(a) for a in alone]
