"""Document quality by attention-based multiple-instance learning.

Only documents carry labels, not their passages. Every passage of a text is
encoded by what its bytes and words look like, a gated attention weighs the
passages, and the weighted sum decides. The attention is learned from the
document labels alone, so one bad passage can decide a long document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from starforge.llm.common import held_out, steps, text_bytes, unused, with_arrow_columns

#: Longest passage in bytes; a text is cut into as few as possible, all about as long.
PASSAGE = 512
#: Labelled documents to learn from, and passages that each of them gives at most. Both
#: bound what reaches the driver; scores always use every passage.
SAMPLE, SAMPLE_PASSAGES = 4000, 24

#: Kinds of bytes: letters, digits, white space, marks that prose has, marks that it
#: rarely has, parts of characters beyond ASCII, control characters.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\t\n\r\v\f",
         ".,;:", "'\"()-?", "!", "|/\\<>[]{}_", "#$%&*+=@^`~"]
BEYOND, CONTROL = len(KINDS), len(KINDS) + 1
N_KINDS, SPACE_KIND = len(KINDS) + 2, 3
KIND_OF = np.full(256, CONTROL, np.uint8)
KIND_OF[128:] = BEYOND
for _kind, _characters in enumerate(KINDS):
    KIND_OF[list(_characters.encode())] = _kind
FEATURES = N_KINDS * N_KINDS + 3
_MIX = np.uint64(0x9E3779B97F4A7C15)


def passage_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage of each text, and the number of passages of each text.

    How often each kind of byte follows each other, how many words repeat
    the word before them, how many there are and how much of the passage is
    filled. An empty text has one empty passage.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE))
    firsts = np.cumsum(counts) - counts
    nth = np.arange(counts.sum()) - np.repeat(firsts, counts)
    size, parts = np.repeat(sizes, counts), np.repeat(counts, counts)
    lengths = size * (nth + 1) // parts - size * nth // parts
    passage = np.repeat(np.arange(len(lengths)), lengths)
    kind = KIND_OF[data]
    opens = offsets[:-1][sizes > 0]
    follows = np.concatenate([[0], kind[:-1]]).astype(np.int64)[:len(data)]
    follows[opens] = SPACE_KIND
    pairs = np.bincount(passage * N_KINDS * N_KINDS + follows * N_KINDS + kind,
                        minlength=len(lengths) * N_KINDS * N_KINDS).reshape(len(lengths), -1)

    gap = (kind == SPACE_KIND) | (kind == SPACE_KIND + 1)
    after_gap = np.concatenate([[True], gap[:-1]])[:len(data)]
    after_gap[opens] = True
    begins = np.flatnonzero(~gap & after_gap)
    out = np.zeros((len(lengths), FEATURES), np.float32)
    if len(begins):
        # A word's hash is the sum of its bytes, each mixed with its place in the word.
        word = np.zeros(len(data), np.int64)
        word[begins] = 1
        word = np.cumsum(word) - 1
        place = (np.arange(len(data)) - begins[np.maximum(word, 0)] + 1).astype(np.uint64)
        mixed = np.where(gap, np.uint64(0), (data.astype(np.uint64) + place * np.uint64(257)) * _MIX)
        mixed ^= mixed >> np.uint64(29)
        hashes = np.add.reduceat(mixed * _MIX, begins)
        again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
        again[np.searchsorted(begins, opens[opens <= begins[-1]])] = False
        words = np.bincount(passage[begins], minlength=len(lengths))
        repeats = np.bincount(passage[begins], weights=again, minlength=len(lengths))
        out[:, -3] = repeats / np.maximum(1, words)
        out[:, -2] = words / np.maximum(1, lengths)
    out[:, :-3] = np.sqrt(pairs / np.maximum(1, lengths)[:, None])
    out[:, -1] = lengths / PASSAGE
    return out, counts


@dataclass
class AttentionModel:
    """A passage encoder, its gated attention and the weights of the decision."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, firsts = self.weights, np.cumsum(counts) - counts
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        v, u = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        e = (v * u) @ w["weigh"]
        e = np.exp(e - np.repeat(np.maximum.reduceat(e, firsts), counts))
        a = e / np.repeat(np.add.reduceat(e, firsts), counts)
        z = np.add.reduceat(a[:, None] * h, firsts)
        p = 1 / (1 + np.exp(-np.clip(z @ w["decide"] + w["decide_bias"], -30, 30)))
        return {"h": h, "v": v, "u": u, "a": a, "z": z, "p": p}

    def score(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each document, given the features of all its passages."""
        return self._forward((features - self.mean) / self.scale, counts)["p"]

    @classmethod
    def fit(cls, features: np.ndarray, counts: np.ndarray, labels: np.ndarray, hidden: int = 12,
            rounds: int = 250, rate: float = 0.02, decay: float = 1e-4, seed: int = 7) -> "AttentionModel":
        """Learn all weights together by gradient descent (Adam) on the log loss of the documents."""
        rng = np.random.default_rng(seed)
        shapes = {"encode": (features.shape[1], hidden), "encode_bias": (hidden,), "attend": (hidden, hidden),
                  "gate": (hidden, hidden), "weigh": (hidden,), "decide": (hidden,), "decide_bias": (1,)}
        model = cls(features.mean(0), features.std(0) + 1e-2,
                    {k: rng.normal(0, 0.3 / np.sqrt(s[0]) if len(s) > 1 else 0.1, s).astype(np.float32)
                     for k, s in shapes.items()})
        x = ((features - model.mean) / model.scale).astype(np.float32)
        firsts = np.cumsum(counts) - counts
        first, second = ({k: np.zeros(s, np.float32) for k, s in shapes.items()} for _ in range(2))
        for t in range(1, rounds + 1):
            w, f = model.weights, model._forward(x, counts)
            d_logit = (f["p"] - labels) / len(labels)
            d_z = np.repeat(d_logit[:, None] * w["decide"], counts, axis=0)
            d_a = (d_z * f["h"]).sum(1)
            d_e = f["a"] * (d_a - np.repeat(np.add.reduceat(f["a"] * d_a, firsts), counts))
            d_vu = d_e[:, None] * w["weigh"]
            d_v = d_vu * f["u"] * (1 - f["v"] ** 2)
            d_u = d_vu * f["v"] * f["u"] * (1 - f["u"])
            d_h = (f["a"][:, None] * d_z + d_v @ w["attend"].T + d_u @ w["gate"].T) * (1 - f["h"] ** 2)
            slopes = {"encode": x.T @ d_h, "encode_bias": d_h.sum(0), "attend": f["h"].T @ d_v,
                      "gate": f["h"].T @ d_u, "weigh": (f["v"] * f["u"]).T @ d_e,
                      "decide": f["z"].T @ d_logit, "decide_bias": d_logit.sum(keepdims=True)}
            for k, slope in slopes.items():
                slope = slope + decay * w[k]
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                w[k] = w[k] - rate * (first[k] / (1 - 0.9 ** t)) / (np.sqrt(second[k] / (1 - 0.999 ** t)) + 1e-8)
        return model


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> AttentionModel | None:
    """Learn from a sample of the labelled documents outside the held-out third.

    The sample is the ``SAMPLE`` documents whose ids hash lowest, with up to
    ``SAMPLE_PASSAGES`` passages spread over each. A document with both
    labels counts as 0. None if the labelled documents don't show both labels.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("quality")))
    sample = (known.join(docs.select("doc_id").distinct(), "doc_id")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "quality")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in steps(batch):
                if not part.num_rows:
                    continue
                features, counts = passage_features(*text_bytes(part.column(0)))
                ends = np.cumsum(counts)
                picked = [features[np.unique(np.linspace(e - n, e - 1, SAMPLE_PASSAGES).astype(int))]
                          for e, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p.astype(np.float16).tobytes() for p in picked], pa.binary()), part.column(1)],
                    names=["features", "quality"])

    found = rows.mapInArrow(run, "features binary, quality int").collect()
    if len({r["quality"] for r in found}) < 2:
        return None
    found.sort(key=lambda r: (r["quality"], bytes(r["features"])))  # the order of sums, and so the model, stays the same
    bags = [np.frombuffer(r["features"], np.float16).reshape(-1, FEATURES).astype(np.float32) for r in found]
    return AttentionModel.fit(np.concatenate(bags), np.array([len(b) for b in bags]),
                              np.array([r["quality"] for r in found], np.float32))


def score_quality(docs: DataFrame, labels: DataFrame, score: str = "score") -> DataFrame:
    """Append the probability that a document's text is of good quality.

    Every row is scored over its whole text, a null text as an empty one.
    Where ``labels`` can't teach anything, all scores are 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_quality_model(docs, labels))

    def compute(rows: pa.RecordBatch) -> list[pa.Array]:
        if model.value is None or not rows.num_rows:
            return [pa.array(np.full(rows.num_rows, 0.5))]
        features, counts = passage_features(*text_bytes(rows.column("text")))
        return [pa.array(model.value.score(features, counts).astype(np.float64))]

    return with_arrow_columns(docs, [StructField(score, DoubleType())], compute)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score and predicted label of every document, and whether it was held out from learning."""
    return (score_quality(docs.select("doc_id", "text"), labels)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def keep_good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that score at least ``least``, with their own columns only."""
    score = unused(docs, "score")
    return score_quality(docs, labels, score).where(F.col(score) >= least).drop(score)
