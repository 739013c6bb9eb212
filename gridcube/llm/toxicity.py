"""Toxic documents and sentences, learned from document labels alone."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcube.llm.samples import sample_per_class
from gridcube.llm.words import hash_spans, slices, spans, utf8

#: The model is fitted to at most so many documents of each label, long ones included, and so many bytes of them in all.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 2_000, 12 << 20
#: Words and their stems are hashed to so many weights.
WEIGHTS = 1 << 17
#: Longer words also count as their first so many bytes, which inflected forms share.
STEM = 5
STEPS, RATE, SHRINK = 150, 1.0, 0.0003

# Bytes that part words: everything in ASCII but letters. Other letters are made of higher bytes.
_NO_LETTER = np.arange(256) < 128
_NO_LETTER[[*range(65, 91), *range(97, 123)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SENTENCE_END = np.zeros(256, bool)
_SENTENCE_END[list(b".!?\n")] = True


class Sentences(NamedTuple):
    """Words of texts by sentence. Offsets give each text's first sentence; spans are bytes of the batch."""

    words: np.ndarray
    owner: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def sentences(texts: pa.Array) -> Sentences:
    """Hashed lower-case words and stems, and the sentences that hold them, each once for a sentence.

    Sentences without words are left out.
    """
    data, offsets = utf8(texts)
    starts, ends = spans(data, offsets, _NO_LETTER)
    stops = np.unique(np.concatenate([np.flatnonzero(_SENTENCE_END[data]) + 1, offsets]))
    sentence = np.searchsorted(stops, starts, side="right") - 1
    long = ends - starts > STEM
    stems = hash_spans(_LOWER[data], starts[long], starts[long] + STEM)
    words = np.concatenate([hash_spans(_LOWER[data], starts, ends), stems]) % np.uint64(WEIGHTS)
    pair = np.unique(np.concatenate([sentence, sentence[long]]) * WEIGHTS + words.astype(np.int64))
    sentence, words = pair // WEIGHTS, pair % WEIGHTS
    full, owner = np.unique(sentence, return_inverse=True)
    return Sentences(words, owner, np.searchsorted(stops[full], offsets), stops[full], stops[np.minimum(full + 1, len(stops) - 1)])


def _sentence_logits(weights: np.ndarray, found: Sentences) -> np.ndarray:
    return np.bincount(found.owner, weights[found.words], len(found.starts)) + weights[-1]


def _chance(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _log_clean(logits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The logarithm of the chance that no sentence of a text is toxic."""
    total = np.concatenate([[0.0], np.cumsum(-np.logaddexp(0, logits))])
    return total[offsets[1:]] - total[offsets[:-1]]


def _likeliest(logits: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of each text's likeliest sentences, -1 without any, and its chance to be toxic.

    A text is judged by this chance: that of any sentence at all being toxic
    would rise with their number, however harmless each is.
    """
    worst = np.array([a + int(logits[a:b].argmax()) if b > a else -1 for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)], np.int64)
    return worst, _chance(np.append(logits, -np.inf)[worst])


def _all_sentences(texts: pa.Array | pa.ChunkedArray) -> Sentences:
    """The sentences of all texts, found slice by slice and held in narrow types; their spans are left out."""
    words, owner, offsets, begun = [], [], [np.zeros(1, np.int64)], 0
    for batch in slices(pa.table({"text": texts}).to_batches(), "text"):
        found = sentences(batch.column("text"))
        words.append(found.words.astype(np.int32))
        owner.append((found.owner + begun).astype(np.int32))
        offsets.append(found.offsets[1:] + begun)
        begun += len(found.starts)
    nowhere = np.zeros(begun, np.int8)
    return Sentences(*(np.concatenate([np.zeros(0, np.int32), *x]) for x in (words, owner)), np.concatenate(offsets), nowhere, nowhere)


def fit_weights(texts: pa.Array | pa.ChunkedArray, toxic: np.ndarray) -> np.ndarray:
    """Word weights and, last, the intercept of the sentence model.

    A text is toxic if any of its sentences is (noisy-or), so the gradient of
    its label falls on the sentences that explain it. Both labels count alike,
    and weights shrink towards zero unless many texts support them.
    """
    found = _all_sentences(texts)
    rows = np.repeat(np.arange(len(toxic)), np.diff(found.offsets))
    share = np.where(toxic == 1, 0.5 / max(1, (toxic == 1).sum()), 0.5 / max(1, (toxic == 0).sum()))
    weights, past = np.zeros(WEIGHTS + 1), np.full(WEIGHTS + 1, 1e-8)
    weights[-1] = -3.0
    for _ in range(STEPS):
        logits = _sentence_logits(weights, found)
        clean = np.exp(_log_clean(logits, found.offsets))
        pull = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-6), 1.0) * share
        slope = pull[rows] * _chance(logits)
        gradient = np.bincount(found.words, slope[found.owner], WEIGHTS + 1)
        gradient[-1] = slope.sum()
        past += gradient**2
        step = RATE / np.sqrt(past)
        weights -= step * gradient
        inner = weights[:-1]
        inner[:] = np.sign(inner) * np.maximum(np.abs(inner) - step[:-1] * SHRINK, 0)
    return weights


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights from a bounded sample of labels (columns id and toxic, 0 or 1) for docs (columns id and text)."""
    known = sample_per_class(labels.where(F.col("toxic").isin(0, 1)), "toxic", SAMPLE_DOCUMENTS, "id")
    # at most SAMPLE_DOCUMENTS rows for each of two labels; only a text larger than a whole sample can't be in one
    rows = docs.where(F.octet_length("text") <= SAMPLE_BYTES).join(F.broadcast(known.select("id", "toxic")), "id")
    so_far = Window.partitionBy("toxic").orderBy(F.xxhash64("id"), "id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("bytes", F.sum(F.octet_length("text")).over(so_far)).where(F.col("bytes") <= SAMPLE_BYTES)
    rows = rows.select("id", "text", F.col("toxic").cast("long").alias("toxic")).toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    weights = fit_weights(rows["text"], rows["toxic"].to_numpy())
    del rows
    pa.default_memory_pool().release_unused()  # the sample is large for a driver
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How likely the likeliest sentence of each whole text is toxic, and which one that is.

    weights come from fit. Returns one row for each row of docs: doc_id, score (0 to 1), predicted (1 from a score of 0.5 on), and the
    likeliest sentence with its own score.

    A null text and one without words score 0 and have no sentence; the first of
    equally likely sentences is named. Without labelled rows of both kinds the
    scores tell nothing. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def predict(batches):
        for batch in slices(batches, "text"):
            texts = batch.column(1)
            found = sentences(texts)
            logits = _sentence_logits(shared.value, found)
            worst, score = _likeliest(logits, found.offsets)
            data = utf8(texts)[0]
            named = [data[found.starts[k] : found.ends[k]].tobytes().decode().strip() if k >= 0 else None for k in worst]
            own = [float(_chance(logits[k])) if k >= 0 else None for k in worst]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score), pa.array((score >= 0.5).astype(np.int32)), pa.array(named, pa.string()), pa.array(own, pa.float64())],
                ["doc_id", "score", "predicted", "sentence", "sentence_score"],
            )

    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return docs.mapInArrow(predict, "doc_id long, score double, predicted int, sentence string, sentence_score double")


def remove_toxic(docs: DataFrame, weights: np.ndarray, text_column: str = "text") -> DataFrame:
    """The rows of docs whose whole text scores below 0.5, with all their columns; see score_toxicity."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def clean(batches):
        for batch in slices(batches, text_column):
            found = sentences(batch.column(text_column))
            _, score = _likeliest(_sentence_logits(shared.value, found), found.offsets)
            yield batch.filter(pa.array(score < 0.5))

    return docs.mapInArrow(clean, docs.schema)
