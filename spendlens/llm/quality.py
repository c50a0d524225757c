"""Score text quality with attention-based multiple-instance learning.

Labels mark whole documents, but a good document may hold a bad passage and the
other way round.  Every passage is encoded on its own; gated attention learns,
from the document labels alone, how much each passage counts; the weighted mean of
the encodings gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.text import mix, plain, portions, word_hashes

PASSAGE_WORDS = 64
#: Bounds of the training sample: labelled documents, and pieces of each with their characters.
SAMPLE_DOCS, PIECES, PIECE_CHARS = 4000, 40, 1000
#: Training takes so many steps, however small the sample.
STEPS, BATCH_DOCS, STEP = 800, 64, 0.004
HIDDEN = 24
FEATURES = 256 + 4


def passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the first passage of each text.

    A passage is described by the square roots of its byte frequencies, the
    shares of distinct words and of words equal to the one before, its mean
    word length and its number of words.  A text without words has one empty passage.
    """
    docs = [plain(t) for t in texts]
    words, first = word_hashes(docs)
    count = np.diff(first)
    parts = np.maximum(1, -(-count // PASSAGE_WORDS))
    start = np.cumsum(parts) - parts
    total = int(parts.sum())
    out = np.zeros((total, FEATURES), np.float32)
    if len(words):
        of = np.repeat(start, count) + (np.arange(len(words)) - np.repeat(first[:-1], count)) // PASSAGE_WORDS
        data = np.frombuffer(b" ".join(d for d in docs if d), np.uint8)
        space = data == 32
        byte_of = of[(np.cumsum(space) - space)]
        bytes_in = np.bincount(byte_of * 256 + data, minlength=total * 256).reshape(total, 256)
        length = np.maximum(1, bytes_in.sum(axis=1))
        size = np.maximum(1, np.bincount(of, minlength=total))
        distinct = np.unique((of.astype(np.uint64) << np.uint64(40)) | (mix(words) >> np.uint64(24)))
        same = of[1:][(words[1:] == words[:-1]) & (of[1:] == of[:-1])]
        out[:, :256] = np.sqrt(bytes_in / length[:, None])
        out[:, 256] = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=total) / size
        out[:, 257] = np.bincount(same, minlength=total) / size
        out[:, 258] = np.minimum(length / size / 20, 2)
        out[:, 259] = size / PASSAGE_WORDS
    return out, start


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Passage encoder, gated attention and a logistic output, trained with Adam."""

    def __init__(self, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, HIDDEN), "value": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "out": (HIDDEN,)}
        self.w = {k: (draw.standard_normal(s) / np.sqrt(s[0])).astype(np.float32) for k, s in shapes.items()}
        self.w |= {"shift": np.zeros(HIDDEN, np.float32), "bias": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, start: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the texts whose passages begin at ``start``, and what led to them."""
        w, of = self.w, np.repeat(np.arange(len(start)), np.diff(np.append(start, len(x))))
        code = np.tanh(x @ w["encode"] + w["shift"])
        value, gate = np.tanh(code @ w["value"]), sigmoid(code @ w["gate"])
        weight = np.exp(np.clip((value * gate) @ w["attend"], -30, 30))
        weight /= np.add.reduceat(weight, start)[of]
        bag = np.add.reduceat(weight[:, None] * code, start)
        score = sigmoid(bag @ w["out"] + w["bias"])
        return {"of": of, "code": code, "value": value, "gate": gate, "weight": weight, "bag": bag, "score": score}

    def gradients(self, x: np.ndarray, start: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean cross-entropy, by parameter."""
        w, s = self.w, self.forward(x, start)
        error = (s["score"] - label) / len(label)
        to_code = (error[:, None] * w["out"])[s["of"]]
        pull = s["weight"] * (to_code * s["code"]).sum(axis=1)
        pull -= s["weight"] * np.add.reduceat(pull, start)[s["of"]]
        joint = pull[:, None] * w["attend"]
        value = joint * s["gate"] * (1 - s["value"] ** 2)
        gate = joint * s["value"] * s["gate"] * (1 - s["gate"])
        code = s["weight"][:, None] * to_code + value @ w["value"].T + gate @ w["gate"].T
        code *= 1 - s["code"] ** 2
        return {
            "encode": x.T @ code,
            "shift": code.sum(axis=0),
            "value": s["code"].T @ value,
            "gate": s["code"].T @ gate,
            "attend": (s["value"] * s["gate"]).T @ pull,
            "out": s["bag"].T @ error,
            "bias": error.sum(keepdims=True),
        }

    def fit(self, x: np.ndarray, start: np.ndarray, label: np.ndarray, seed: int = 7) -> None:
        ends, draw, turn = np.append(start[1:], len(x)), np.random.default_rng(seed), 0
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        while turn < STEPS:
            order = draw.permutation(len(start))
            for at in range(0, len(order), BATCH_DOCS):
                docs = order[at : at + BATCH_DOCS]
                sizes = ends[docs] - start[docs]
                rows = np.concatenate([np.arange(start[d], ends[d]) for d in docs])
                turn += 1
                for k, g in self.gradients(x[rows], np.cumsum(sizes) - sizes, label[docs]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g**2
                    step = mean[k] / (1 - 0.9**turn) / (np.sqrt(square[k] / (1 - 0.999**turn)) + 1e-8)
                    self.w[k] = (self.w[k] - STEP * step).astype(np.float32)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each whole text, null and empty ones included."""
        return self.forward(*passages(texts))["score"].astype(np.float64)


def train(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Fit the model to at most ``SAMPLE_DOCS`` labelled documents, drawn by a hash of their id.

    A text of more than ``PIECES`` pieces is represented by so many, evenly spread from its start to its end.
    ``labels`` needs ``doc_id`` and ``quality`` (0 or 1; rows with null are skipped).
    Without any labelled document the model stays as it began and scores near 0.5.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    step = (F.length("text") - PIECE_CHARS) / (PIECES - 1)
    piece = lambda k: F.substring("text", (1 + F.floor(k * step)).cast("int"), F.lit(PIECE_CHARS))
    spread = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), piece), " ")
    texts = docs.select("doc_id", F.when(F.length("text") > PIECES * PIECE_CHARS, spread).otherwise(F.col("text")).alias("text"))
    rows = sorted(texts.join(F.broadcast(drawn), "doc_id").collect(), key=lambda r: r.doc_id)
    model = AttentionModel()
    if rows:
        # A hundred texts at a time: their bytes take far more memory than their features.
        parts = [passages([r.text for r in rows[i : i + 100]]) for i in range(0, len(rows), 100)]
        before = np.cumsum([0, *(len(x) for x, _ in parts)])
        start = np.concatenate([s + n for (_, s), n in zip(parts, before[:-1], strict=True)])
        model.fit(np.concatenate([x for x, _ in parts]), start, np.array([r.quality for r in rows], np.float32))
    return model


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of each row of ``docs``, from its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            scores = pa.array(model.score(batch["text"].to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], scores], ["doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, model: AttentionModel, least: float) -> DataFrame:
    """The rows of ``docs``, unchanged, whose text scores at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield batch.filter(pa.array(model.score(batch["text"].to_pylist()) >= least))

    return docs.mapInArrow(run, docs.schema)
