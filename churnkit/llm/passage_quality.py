"""Document quality by attention over passages, learned from document labels only.

Every text is cut into passages of ``PASSAGE_BYTES``, each described by its mix of
characters and by how little it repeats itself.  A small network encodes the
passages and weighs them by gated attention; the score is a logistic function of
the weighted sum.  So one bad passage can decide about a long document although no
passage was ever labelled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnkit.llm.text import padded_bytes, run_starts, text_slices

PASSAGE_BYTES = 256
MAX_TRAINING = 8000
HIDDEN = 16
EPOCHS = 30
BATCH = 256
LEARNING_RATE = 0.01
GRAM_BUCKETS = 1024
SEED = 11
# Every ASCII mark is a class of its own; letters, digits, blanks and all other bytes share six.
_MARKS = [c for c in range(33, 127) if not chr(c).isalnum()]
_GROUPS = (str.islower, str.isupper, str.isdigit, lambda c: c == " ", lambda c: c == "\n")
CLASSES = len(_GROUPS) + 1 + len(_MARKS)


def _class_of(byte: int) -> int:
    if byte in _MARKS:
        return len(_GROUPS) + 1 + _MARKS.index(byte)
    return next((i for i, test in enumerate(_GROUPS) if byte < 128 and test(chr(byte))), len(_GROUPS))


_CLASS = np.array([_class_of(b) for b in range(256)], np.int64)


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages end to end, and how many each text has; an empty text has one passage of blanks.

    The features are the square roots of the character classes' shares, the share of distinct
    trigrams, and the passage's length relative to a full one.
    """
    data, edges = padded_bytes(texts)
    counts = np.diff(edges)
    starts = run_starts(counts, PASSAGE_BYTES)
    sizes = np.diff(np.append(starts, len(data)))
    passage = np.repeat(np.arange(len(starts)), sizes)
    shares = np.bincount(passage * CLASSES + _CLASS[data], minlength=len(starts) * CLASSES).reshape(-1, CLASSES)
    low = data.astype(np.uint32) | 32
    grams = (low << 16) | (np.roll(low, -1) << 8) | np.roll(low, -2)
    seen = np.zeros((len(starts), GRAM_BUCKETS), bool)
    inside = np.ones(len(data), bool)
    ends = np.append(starts[1:], len(data))
    inside[ends - 1] = inside[ends - 2] = False
    bucket = (grams * np.uint32(2654435761)) >> np.uint32(22)
    seen[passage[inside], bucket[inside]] = True
    distinct = seen.sum(axis=1) / np.maximum(sizes - 2, 1)
    features = np.column_stack([np.sqrt(shares / sizes[:, None]), distinct, sizes / PASSAGE_BYTES])
    return features.astype(np.float32), -(-counts // PASSAGE_BYTES)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and document score; ``fit`` learns all of them together."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def _forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(counts)), counts)
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(hidden @ w["content"]), _sigmoid(hidden @ w["gate"])
        energy = (content * gate) @ w["attend"]
        energy = np.exp(energy - np.maximum.reduceat(energy, starts)[owner])
        attention = energy / np.add.reduceat(energy, starts)[owner]
        document = np.add.reduceat(attention[:, None] * hidden, starts, axis=0)
        return {"x": x, "starts": starts, "owner": owner, "hidden": hidden, "content": content, "gate": gate,
                "attention": attention, "document": document,
                "score": _sigmoid(document @ w["score"] + w["score_bias"])}

    def _gradients(self, f: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        w, hidden, attention, owner = self.weights, f["hidden"], f["attention"], f["owner"]
        error = (f["score"] - labels) / len(labels)
        to_document = (error[:, None] * w["score"])[owner]
        pull = attention * (to_document * hidden).sum(axis=1)
        to_energy = pull - attention * np.add.reduceat(pull, f["starts"])[owner]
        to_content = to_energy[:, None] * w["attend"] * f["gate"] * (1 - f["content"] ** 2)
        to_gate = to_energy[:, None] * w["attend"] * f["content"] * f["gate"] * (1 - f["gate"])
        to_hidden = attention[:, None] * to_document + to_content @ w["content"].T + to_gate @ w["gate"].T
        to_input = to_hidden * (1 - hidden ** 2)
        return {"score": error @ f["document"], "score_bias": error.sum(keepdims=True),
                "attend": to_energy @ (f["content"] * f["gate"]), "content": hidden.T @ to_content,
                "gate": hidden.T @ to_gate, "encode": f["x"].T @ to_input, "encode_bias": to_input.sum(axis=0)}

    def fit(self, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> None:
        """Minimise the log loss of document labels with Adam; the same input gives the same model."""
        random = np.random.default_rng(SEED)
        shapes = {"encode": (x.shape[1], HIDDEN), "content": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN)}
        self.weights = {k: random.standard_normal(s) / np.sqrt(s[0]) for k, s in shapes.items()}
        self.weights |= {"encode_bias": np.zeros(HIDDEN), "attend": np.zeros(HIDDEN), "score": np.zeros(HIDDEN),
                         "score_bias": np.zeros(1)}
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        x, starts, step = (x - self.mean) / self.scale, np.cumsum(counts) - counts, 0
        for epoch in range(EPOCHS):
            order = random.permutation(len(counts))
            for at in range(0, len(order), BATCH):
                docs, step = order[at:at + BATCH], step + 1
                size = counts[docs]
                rows = np.repeat(starts[docs] - np.cumsum(size) + size, size) + np.arange(size.sum())
                slopes = self._gradients(self._forward(x[rows], size), labels[docs])
                rate = LEARNING_RATE * (1 - epoch / EPOCHS)
                for k, slope in slopes.items():
                    slope = slope + 1e-4 * self.weights[k]
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope ** 2
                    self.weights[k] = self.weights[k] - rate * (first[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        out = np.zeros(len(texts))
        for low, high in text_slices(texts, 4 << 20):
            x, counts = passages(texts.slice(low, high - low))
            out[low:high] = self._forward((x - self.mean) / self.scale, counts)["score"]
        return out


def learn_quality(labelled: DataFrame, max_training: int = MAX_TRAINING) -> AttentionModel:
    """Fit the model on rows of (doc_id, text, label), label 0 or 1; rows without a label are left out.

    A larger table is thinned by a hash of doc_id to about ``max_training`` whole
    documents, whose passage features come to the driver.  Null texts count as empty.
    With no labelled rows every text scores 0.5.
    """
    labelled = labelled.where("label IS NOT NULL")
    share = max_training / max(labelled.count(), 1)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(SEED), "doc_id"), 11) / F.lit(float(1 << 53))

    def describe(batches):
        for batch in batches:
            for low, high in text_slices(batch.column("text"), 4 << 20):
                x, counts = passages(batch.column("text").slice(low, high - low))
                offsets = pa.array(np.append(0, np.cumsum(counts)) * x.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(low, high - low), batch.column("label").slice(low, high - low),
                     pa.ListArray.from_arrays(offsets, pa.array(x.ravel()))], names=["doc_id", "label", "features"])

    chosen = labelled.where(draw < share).select("doc_id", F.col("label").cast("double"), "text")
    kind = chosen.schema["doc_id"].dataType.simpleString()
    rows = chosen.mapInArrow(describe, f"doc_id {kind}, label double, features array<float>").toArrow().sort_by("doc_id")
    width = CLASSES + 2
    if not rows.num_rows:
        model = AttentionModel(np.zeros(width), np.ones(width))
        model.fit(np.zeros((1, width)), np.ones(1, np.int64), np.array([0.5]))
        return model
    lists = rows["features"].combine_chunks()
    x = lists.flatten().to_numpy().reshape(-1, width).astype(np.float64)
    counts = np.diff(lists.offsets.to_numpy()).astype(np.int64) // width
    model = AttentionModel(x.mean(axis=0), x.std(axis=0) + 1e-2)
    model.fit(x, counts, rows["label"].to_numpy())
    return model


def quality(text: Column, model: AttentionModel, spark) -> Column:
    """The model's score of a text column, 0 to 1; null texts count as empty."""
    sent = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.scores(texts))

    return score(text)
