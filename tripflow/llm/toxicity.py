"""Score texts for toxicity by how much better a toxic dictionary compresses them than an ordinary one.

Both are zstandard dictionaries. The ordinary one is trained on ordinary texts, the toxic one on what is left of
toxic texts without the words that ordinary texts have too or that few toxic texts share. It follows a copy of the
ordinary one, so that everyday text costs the same with both. Windows that it makes shorter speak for toxicity. A
logistic fit turns the largest savings of a text into a score between 0 and 1; it learns from savings by
dictionaries that were trained on other texts.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.batches import text_udf

WORDS = re.compile(r"\w+")
WINDOW = 6
TOP = 3
# A reference into a dictionary costs more the further back it reaches, so the toxic one is short.
DICTIONARY_BYTES, TOXIC_BYTES = 16_384, 1024


def windows(text: str) -> list[bytes]:
    """The lowered words of a text in windows of six."""
    words = WORDS.findall(text.lower())
    return [f" {' '.join(words[i : i + WINDOW])} ".encode("utf-8", "replace") for i in range(0, len(words), WINDOW)]


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the weights of the logistic fit; without dictionaries every score is 0."""

    ordinary: bytes = b""
    toxic: bytes = b""
    weights: tuple[float, ...] = ()


@lru_cache(maxsize=4)
def _compressors(model: ToxicityModel) -> tuple:
    fixed = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=64, dict_size=DICTIONARY_BYTES, write_content_size=0, write_checksum=0, write_dict_id=0)
    return tuple(zstandard.ZstdCompressor(compression_params=fixed, dict_data=zstandard.ZstdCompressionDict(d)).compress
                 for d in (model.ordinary, model.toxic))


def savings(model: ToxicityModel, text: str) -> list[float]:
    """Constant 1, the largest savings in bytes, and the logarithm of the number of windows."""
    ordinary, toxic = _compressors(model)
    parts = windows(text)
    best = sorted((len(ordinary(w)) - len(toxic(w)) for w in parts), reverse=True)[:TOP]
    return [1.0, *best, *[0] * (TOP - len(best)), float(np.log1p(len(parts)))]


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = np.full(len(w), ridge) * (np.arange(len(w)) > 0)
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull + 1e-6), x.T @ (y - p) - pull * w)
    return w


def _dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, k=32, d=6).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the plain text is a dictionary too
        return b"".join(samples)[-size:].ljust(8)


def _train(toxic: list[str], ordinary: list[str], share: float) -> ToxicityModel:
    everyday = {w for t in ordinary for w in WORDS.findall(t.lower())}
    found = Counter(w for t in toxic for w in set(WORDS.findall(t.lower())) - everyday)
    typical = {w for w, n in found.items() if n >= max(min(2, len(toxic)), share * len(toxic))}
    start = _dictionary([w for t in ordinary[: len(toxic)] for w in windows(t)], DICTIONARY_BYTES)
    marked = [" ".join(w for w in WORDS.findall(t.lower()) if w in typical) for t in toxic]
    trained = _dictionary([w for t in marked for w in windows(t)], TOXIC_BYTES)
    # The trainer leaves some words out. All follow once more, the most frequent last, where references are cheapest.
    words = sorted(typical, key=lambda w: (found[w], w))
    return ToxicityModel(start, start + trained + f" {' '.join(words)} ".encode())


def fit_texts(toxic: list[str], ordinary: list[str], share: float = 0.02, odds: float | None = None) -> ToxicityModel:
    """Train on toxic and ordinary texts. ``share`` of the toxic texts must have a word for it to count as theirs.

    ``odds`` is how many toxic texts there are for each ordinary one where the texts come from, if not as many as here.
    """
    toxic, ordinary = list(dict.fromkeys(toxic)), list(dict.fromkeys(ordinary))
    if not toxic or not ordinary:
        return ToxicityModel()
    x, y = [], []
    for half in (0, 1):
        model = _train(toxic[half::2], ordinary[half::2], share)
        for texts, label in ((toxic[1 - half :: 2], 1.0), (ordinary[1 - half :: 2], 0.0)):
            x += [savings(model, t) for t in texts]
            y += [label] * len(texts)
    weights = _logistic(np.array(x), np.array(y))
    if odds:
        weights[0] += np.log(odds * len(ordinary) / len(toxic))
    model = _train(toxic, ordinary, share)
    return ToxicityModel(model.ordinary, model.toxic, tuple(weights.tolist()))


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = 4000, most_chars: int = 40_000_000) -> ToxicityModel:
    """Train on at most ``most`` labelled documents, chosen by a hash of their id; up to half of them are toxic ones.

    The scores hold for the mixture of all labels. ``docs`` has doc_id and text; ``labels`` has doc_id and toxic
    (0 or 1). Labels without a document or without a value are left out; a document that has both labels counts
    as toxic. Toxic and ordinary texts have at most half of ``most_chars`` characters each, and no text more than
    a twentieth of that.
    """
    half = most_chars // 2
    texts = docs.where(F.length("text") <= half // 20)
    labelled = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
                .join(texts.select("doc_id").distinct(), "doc_id", "left_semi"))
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not counts.get(1) or not counts.get(0):
        return ToxicityModel()
    bad = min(counts[1], max(most // 2, most - counts[0]))
    chosen = [labelled.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
              for label, n in ((1, bad), (0, most - bad))]
    so_far = F.sum(F.length("text")).over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    rows = (texts.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
            .groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
            .withColumn("so_far", so_far).where(F.col("so_far") <= half).collect())
    rows.sort(key=lambda r: r["so_far"])
    return fit_texts([r["text"] for r in rows if r["toxic"] == 1], [r["text"] for r in rows if r["toxic"] == 0],
                     odds=counts[1] / counts[0])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of each text, higher when it is likelier to be toxic; null counts as the empty text."""

    def score(texts: list[str]) -> np.ndarray:
        if not model.weights:
            return np.zeros(len(texts))
        x = np.array([savings(model, t) for t in texts])
        return 1 / (1 + np.exp(-np.clip(x @ np.array(model.weights), -30, 30)))

    return text_udf(score, pa.float64(), "double")(text)
