"""Document quality from passages, by attention-based multiple-instance learning.

Only whole documents are labelled, though often a few passages decide.  Every
passage of a text is described by its style, encoded, and weighted by gated
attention; the weighted mean of the encodings is scored.  Encoder, attention
and score are learnt together from the document labels."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import window_hashes, word_hashes

PASSAGE_WORDS = 100
#: Labelled documents that the model is fitted to, chosen by a hash of their id.
TRAINING_DOCUMENTS = 3000
ENCODING = 12
STEPS = 150
FEATURES = 11

_KINDS = np.zeros((4, 256), dtype=bool)
_KINDS[0, ord("A") : ord("Z") + 1] = True
_KINDS[1, ord("0") : ord("9") + 1] = True
_KINDS[2, [ord(c) for c in "#*$%&|<>{}[]=_~^\\/@+"]] = True
_KINDS[3, [ord(c) for c in ".,;:!?'\"()-"]] = True


def passage_features(text: bytes) -> np.ndarray:
    """One row of style features per passage, a single row of zeros without words."""
    words = text.split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    hashes = word_hashes(words)
    starts = np.arange(0, len(words), PASSAGE_WORDS)
    if len(starts) > 1 and len(words) - starts[-1] < PASSAGE_WORDS // 2:
        starts = starts[:-1]
    n_words = np.diff(np.append(starts, len(words)))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    first_byte = (ends - lengths)[starts]
    letters = np.frombuffer(b"".join(words), np.uint8)
    n_bytes = np.add.reduceat(lengths, starts)
    kinds = [np.add.reduceat(kind[letters].astype(np.int64), first_byte) / n_bytes for kind in _KINDS]
    distinct = [len(np.unique(hashes[s : s + n])) for s, n in zip(starts, n_words)]
    three = window_hashes(hashes, min(3, len(words)))
    long_range = len(np.unique(three)) / len(three)
    whole = np.ones(len(starts))
    columns = [
        *kinds,
        n_bytes / n_words / 10,
        np.maximum.reduceat(lengths, starts) / 30,
        distinct / n_words,
        np.log1p(n_words) / 5,
        whole * long_range,
        whole * len(np.unique(hashes)) / len(hashes),
        whole * np.log1p(len(words)) / 10,
    ]
    return np.stack(columns, axis=1).astype(np.float32)


class AttentionModel:
    """Gated attention over encoded passages.

    With passage features x: h = tanh(xE), weights = softmax of
    (tanh(hV) * sigmoid(hU))w within a document, z = weighted mean of h, and
    the document's score = sigmoid(zc + b)."""

    def __init__(self, features: np.ndarray, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        shapes = {"E": (FEATURES, ENCODING), "V": (ENCODING, 8), "U": (ENCODING, 8), "w": (8,), "c": (ENCODING,), "b": ()}
        self.parts = {k: rng.normal(0, 0.3, shape) for k, shape in shapes.items()}

    def _forward(self, x: np.ndarray, starts: np.ndarray) -> dict:
        p = self.parts
        sizes = np.diff(np.append(starts, len(x)))
        h = np.tanh(x @ p["E"])
        t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        logits = (t * g) @ p["w"]
        weights = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), sizes))
        weights /= np.repeat(np.add.reduceat(weights, starts), sizes)
        z = np.add.reduceat(weights[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["b"], -30, 30)))
        return {"sizes": sizes, "h": h, "t": t, "g": g, "weights": weights, "z": z, "score": score}

    def _gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.parts, self._forward(x, starts)
        error = (f["score"] - labels) / len(labels)
        d_z = np.repeat(error[:, None] * p["c"], f["sizes"], axis=0)
        pull = (d_z * f["h"]).sum(axis=1)
        centre = np.repeat(np.add.reduceat(f["weights"] * pull, starts), f["sizes"])
        d_logit = f["weights"] * (pull - centre)
        d_gate = d_logit[:, None] * p["w"]
        d_t, d_g = d_gate * f["g"] * (1 - f["t"] ** 2), d_gate * f["t"] * f["g"] * (1 - f["g"])
        d_h = f["weights"][:, None] * d_z + d_t @ p["V"].T + d_g @ p["U"].T
        return {
            "E": x.T @ (d_h * (1 - f["h"] ** 2)),
            "V": f["h"].T @ d_t,
            "U": f["h"].T @ d_g,
            "w": (f["t"] * f["g"]).T @ d_logit,
            "c": f["z"].T @ error,
            "b": error.sum(),
        }

    def fit(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> AttentionModel:
        """Full-batch Adam on the log loss."""
        x = (features - self.mean) / self.scale
        first = {k: np.zeros_like(v) for k, v in self.parts.items()}
        second = {k: np.zeros_like(v) for k, v in self.parts.items()}
        for step in range(1, STEPS + 1):
            for k, gradient in self._gradients(x, starts, labels).items():
                gradient = gradient + 1e-4 * self.parts[k]
                first[k] = 0.9 * first[k] + 0.1 * gradient
                second[k] = 0.99 * second[k] + 0.01 * gradient**2
                move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
                self.parts[k] = self.parts[k] - 0.03 * move
        return self

    def score(self, bags: list[np.ndarray]) -> np.ndarray:
        starts = np.cumsum([0, *[len(b) for b in bags[:-1]]])
        return self._forward((np.concatenate(bags) - self.mean) / self.scale, starts)["score"]


def score_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, score`` per row of ``docs``: how likely its label is 1.

    ``labels`` holds ``id_col`` and ``label_col`` (0 or 1) of the rows to learn
    from; at most ``TRAINING_DOCUMENTS`` of them are used.  NULL and empty texts
    are scored as a passage without words.  Without any label, or with labels
    of one kind only, every score is their mean (0.5 for none)."""
    kind = docs.schema[id_col].dataType.simpleString()
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("known_id"), F.col(label_col).cast("double").alias("label")).dropna()
    sample = known.orderBy(F.xxhash64("known_id"), "known_id").limit(TRAINING_DOCUMENTS)
    labelled = source.join(F.broadcast(sample), F.col("id") == F.col("known_id")).select("id", "label", "text")
    rows = labelled.mapInArrow(_describe, f"id {kind}, label double, features binary").orderBy("id", "features").collect()

    truth = np.array([r["label"] for r in rows])
    model, constant = None, float(truth.mean()) if len(truth) else 0.5
    if len(truth) and 0 < constant < 1:
        bags = [np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES) for r in rows]
        features, starts = np.concatenate(bags), np.cumsum([0, *[len(b) for b in bags[:-1]]])
        model = AttentionModel(features).fit(features, starts, truth)
    return source.mapInArrow(_scorer(model, constant), f"id {kind}, score double").withColumnRenamed("id", id_col)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [passage_features((text or "").encode()).tobytes() for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("label"), pa.array(found, pa.binary())], ["id", "label", "features"]
        )


def _scorer(model: AttentionModel | None, constant: float) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            if model is None:
                scores = np.full(batch.num_rows, constant)
            else:
                scores = model.score([passage_features((t or "").encode()) for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())], ["id", "score"])

    return score
