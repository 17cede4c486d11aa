"""Document quality by attention over passages.

Each text is cut into passages of 512 bytes. A small network encodes every
passage; gated attention, learned from document labels alone, weighs the
passages; the weighted mean decides the score. A document with a few bad
passages can so be told from one whose passages are all a little odd.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concierge.llm.arrays import Texts, text_slices, word_hashes, word_spans

PASSAGE_BYTES = 512
#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 6_000
THRESHOLD = 0.3
HELD_OUT_FOLDS = 5

_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n",
    b".,;:'\"()-", b"!?", b"#*$%&|<>=+~^_@/\\[]{}`", bytes(range(128, 256)),
]


def _class_weights() -> np.ndarray:
    """Per byte, one count in one of three 21-bit fields of three integers."""
    weights = np.zeros((3, 256), np.int64)
    for i, members in enumerate(_CLASSES):
        weights[i // 3, list(members)] = 1 << 21 * (i % 3)
    return weights


_WEIGHTS = _class_weights()


def passage_features(t: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages, and the index of each text's first one.
    An empty text has one empty passage."""
    sizes = np.diff(t.offsets)
    per_text = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.cumsum(per_text) - per_text
    text_of = np.repeat(np.arange(len(t)), per_text)
    nth = np.arange(len(text_of)) - first[text_of]
    starts = t.offsets[text_of] + nth * PASSAGE_BYTES
    length = np.minimum(PASSAGE_BYTES, sizes[text_of] - nth * PASSAGE_BYTES)
    data = np.append(t.data, np.uint8(0))
    packed = [np.add.reduceat(w[data], starts) * (length > 0) for w in _WEIGHTS]
    counts = np.stack([p >> 21 * i & (1 << 21) - 1 for p in packed for i in range(3)], axis=1)

    word_start, word_end = word_spans(t)
    hashes = word_hashes(t.data, word_start, word_end)
    passage = np.searchsorted(starts, word_start, side="right") - 1
    again = np.zeros((2, len(hashes)))
    again[0, 1:] = hashes[1:] == hashes[:-1]
    again[1, 2:] = hashes[2:] == hashes[:-2]
    n = len(starts)
    words = np.bincount(passage, minlength=n)
    repeats = [np.bincount(passage, weights=a, minlength=n) / np.maximum(words, 1) for a in again]
    mean_length = np.minimum(np.bincount(passage, weights=word_end - word_start, minlength=n) / np.maximum(words, 1), 32)
    features = np.column_stack([
        counts / np.maximum(length, 1)[:, None], *repeats, mean_length / 16, np.sqrt(length / PASSAGE_BYTES),
    ])
    return features, first


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = (x - self.mean) / self.scale
        text_of = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        logit = (content * gate) @ w["attend"]
        share = np.exp(logit - np.maximum.reduceat(logit, first)[text_of])
        share /= np.add.reduceat(share, first)[text_of]
        pooled = np.add.reduceat(h * share[:, None], first)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["out"] + w["out_bias"], -30, 30)))
        return {"x": x, "text_of": text_of, "h": h, "content": content, "gate": gate, "share": share,
                "pooled": pooled, "score": score}

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.forward(x, first)["score"]

    def gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        w, f = self.weights, self.forward(x, first)
        d_out = (f["score"] - label) / len(label)
        d_pooled = d_out[:, None] * w["out"]
        spread = d_pooled[f["text_of"]]
        d_share = (spread * f["h"]).sum(axis=1)
        mean_share = np.add.reduceat(d_share * f["share"], first)[f["text_of"]]
        d_logit = f["share"] * (d_share - mean_share)
        d_gated = d_logit[:, None] * w["attend"]
        d_content = d_gated * f["gate"] * (1 - f["content"] ** 2)
        d_gate = d_gated * f["content"] * f["gate"] * (1 - f["gate"])
        d_h = spread * f["share"][:, None] + d_content @ w["content"].T + d_gate @ w["gate"].T
        d_encode = d_h * (1 - f["h"] ** 2)
        return {
            "encode": f["x"].T @ d_encode, "encode_bias": d_encode.sum(axis=0), "content": f["h"].T @ d_content,
            "gate": f["h"].T @ d_gate, "attend": (f["content"] * f["gate"]).T @ d_logit,
            "out": f["pooled"].T @ d_out, "out_bias": np.array(d_out.sum()),
        }


def fit_attention(
    passages: list[np.ndarray], labels: np.ndarray, hidden: int = 24, epochs: int = 40, batch: int = 128, seed: int = 7
) -> AttentionModel:
    """Fits the model to one passage array per document, by Adam."""
    rng = np.random.default_rng(seed)
    everything = np.concatenate(passages)
    n = everything.shape[1]
    model = AttentionModel(everything.mean(axis=0), everything.std(axis=0) + 0.02)
    shapes = {"encode": (n, hidden), "content": (hidden, 12), "gate": (hidden, 12), "attend": (12,), "out": (hidden,)}
    model.weights = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) for k, s in shapes.items()}
    model.weights |= {"encode_bias": np.zeros(hidden), "out_bias": np.array(0.0)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.weights.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            sizes = np.array([len(passages[i]) for i in chosen])
            gradients = model.gradients(
                np.concatenate([passages[i] for i in chosen]), np.cumsum(sizes) - sizes, labels[chosen]
            )
            step += 1
            rate = 0.01 * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for k, g in gradients.items():
                m, v = moments[k]
                m += 0.1 * (g + 1e-4 * model.weights[k] - m)
                v += 0.001 * (g * g - v)
                model.weights[k] = model.weights[k] - rate * m / (np.sqrt(v) + 1e-8)
    return model


def held_out() -> F.Column:
    """Whether a document is kept out of training, by a hash of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def train_quality_model(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> AttentionModel:
    """Fits on at most ``limit`` labelled documents that are not held out,
    chosen by a hash of their id. Null labels are ignored; without any label,
    every document counts as good."""
    wanted = (
        labels.filter(F.col("quality").isNotNull() & ~held_out())
        .select("doc_id", "quality").dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    )
    # At most `limit` small rows, so the texts need no shuffle to find them.
    sample = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(wanted), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quality: list[int] = []

        def pairs() -> Iterator[pa.RecordBatch]:
            for b in batches:
                quality.extend(b.column("quality").to_pylist())
                yield b.select(["doc_id", "text"])

        for t in text_slices(pairs()):
            x, first = passage_features(t)
            rows = [p.astype("<f4").tobytes() for p in np.split(x, first[1:])]
            own, quality[: len(t)] = quality[: len(t)], []
            yield pa.RecordBatch.from_arrays([t.ids.cast(pa.int64()), pa.array(own, pa.int32()), pa.array(rows, pa.binary())],
                                             names=["doc_id", "quality", "passages"])

    rows = sample.select("doc_id", "text", F.col("quality").cast("int").alias("quality")).mapInArrow(
        features, "doc_id long, quality int, passages binary"
    ).collect()
    rows.sort(key=lambda r: (r["doc_id"], r["quality"], r["passages"]))
    n = passage_features(Texts(pa.array([0]), np.zeros(0, np.uint8), np.zeros(2, np.int64)))[0].shape[1]
    if not rows:
        return fit_attention([np.zeros((1, n))], np.ones(1))
    passages = [np.frombuffer(r["passages"], "<f4").reshape(-1, n).astype(float) for r in rows]
    return fit_attention(passages, np.array([r["quality"] for r in rows], float))


def score_documents(docs: DataFrame, model: AttentionModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 if
    the score reaches ``threshold``) of every row. Only the text is an input; a
    null text is scored as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in text_slices(batches):
            score = model.score(*passage_features(t))
            yield pa.RecordBatch.from_arrays(
                [t.ids.cast(pa.int64()), pa.array(score), pa.array((score >= threshold).astype(np.int32))],
                names=["doc_id", "score", "predicted"],
            )

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double, predicted int")
