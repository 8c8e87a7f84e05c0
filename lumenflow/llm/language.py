"""Language identification with string kernels.

The kernel of two texts counts the character sequences of one to four bytes
that both contain (a blended spectrum, presence only), scaled by the number
each contains. A few labelled texts serve as landmarks (Nyström); kernel ridge
regression against them gives one weight per landmark and language, and a
batch of texts is scored with two matrix products.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenflow.llm.text import BLANK, map_batches, random_words, raw_bytes

# Sequences are hashed to this many presence flags.
FLAGS = 1 << 14
ORDERS = (1, 2, 3, 4)
TEXTS_AT_ONCE = 128
UNKNOWN = "und"

# Letters and non-ASCII characters count; everything else is a blank.
_LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else BLANK for b in range(256)], np.uint8)
_SYMBOLS = random_words(5, 256 * len(ORDERS)).reshape(len(ORDERS), 256)


class LanguageModel(NamedTuple):
    labels: list[str]
    landmarks: np.ndarray  # packed presence flags, one row per landmark
    weights: np.ndarray  # landmarks x labels
    offset: np.ndarray  # one per label


def presence(texts: pa.Array) -> np.ndarray:
    """One row of flags per text: which hashed character sequences it contains."""
    data, at = raw_bytes(pc.utf8_lower(texts))
    flags = np.zeros((len(texts), FLAGS), np.uint8)
    flat = flags.reshape(-1)
    shift = np.uint64(64 - FLAGS.bit_length() + 1)
    for text, (low, high) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
        for start in range(low, high, 1 << 20):
            letters = _LETTERS[data[start : min(high, start + (1 << 20) + len(ORDERS) - 1)]]
            code = np.zeros(len(letters), np.uint64)
            for order in ORDERS:
                code = code[: len(letters) - order + 1] + _SYMBOLS[order - 1][letters[order - 1 :]]
                flat[text * FLAGS + (code * np.uint64(0x9E3779B97F4A7C15) >> shift).astype(np.int64)] = 1
    return flags


def kernel(flags: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Shared flags of each text and landmark, over the root of the product of their counts."""
    sizes = np.sqrt(np.maximum(flags.sum(axis=1, dtype=np.int64), 1))[:, None] * np.sqrt(np.maximum(landmarks.sum(axis=1, dtype=np.int64), 1))[None, :]
    return (flags.astype(np.float32) @ landmarks.astype(np.float32).T) / sizes


def fit_language_model(docs: DataFrame, *, per_language: int = 500, sample: int = 100_000, landmarks: int = 200, ridge: float = 1e-3, seed: int = 7) -> LanguageModel:
    """Learn from the `text` and `lang` of `docs`; rows where either is null or the text has no letter teach nothing.

    Every label is learned. At most about `per_language` rows of each are used,
    and down to 20 if they would come to more than `sample` in all; they are
    drawn evenly over all rows, and only their flags (2 KB a text) reach the
    driver. Without a usable row the model has no labels.
    """
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, FLAGS // 8), np.uint8), np.zeros((0, 0)), np.zeros(0))
    each = max(20, min(per_language, sample // len(sizes)))
    share = F.create_map(*[F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, each / n))])
    drawn = labelled.where(F.rand(seed) < share[F.col("lang")]).select("text", "lang")
    rows = map_batches(drawn, _sample_flags, "lang string, flags binary").where(F.col("flags").isNotNull()).collect()
    rows = sorted((r["lang"], r["flags"]) for r in rows)
    labels = sorted({label for label, _ in rows})
    packed = np.frombuffer(b"".join(f for _, f in rows), np.uint8).reshape(-1, FLAGS // 8)
    target = np.array([[label == x for x in labels] for label, _ in rows], float).reshape(-1, len(labels))
    # Landmarks: as many of each label, spread over its rows.
    each = max(1, landmarks // max(1, len(labels)))
    chosen = np.concatenate([own[np.linspace(0, len(own) - 1, min(each, len(own))).astype(int)] for own in (np.flatnonzero(target[:, k]) for k in range(len(labels)))] or [np.zeros(0, int)])
    marks = np.unpackbits(packed[chosen], axis=1)
    to_marks = np.concatenate([kernel(np.unpackbits(packed[i : i + 512], axis=1), marks) for i in range(0, len(packed), 512)])
    between = kernel(marks, marks).astype(float)
    balance = (1 / (target.sum(axis=0) * len(labels)))[target.argmax(axis=1)][:, None]
    offset = np.full(len(labels), 1 / len(labels))
    left = to_marks.T @ (to_marks * balance) + ridge * between + 1e-9 * np.eye(len(marks))
    return LanguageModel(labels, packed[chosen], np.linalg.solve(left, to_marks.T @ ((target - offset) * balance)), offset)


def _sample_flags(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = []
    for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
        texts = batch.column("text").slice(start, TEXTS_AT_ONCE)
        known = has_letter(texts)
        rows += [f.tobytes() if ok else None for f, ok in zip(np.packbits(presence(texts), axis=1), known, strict=True)]
    return pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "flags": pa.array(rows, pa.binary())})


def has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(zero_copy_only=False)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) from the whole `text` of each row.

    A null text, one without any letter, or a model without labels gives `und`
    and 0. Other columns are kept; those with the added names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = docs.withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(None).cast("double")}).schema
    return map_batches(docs, _scorer(model), schema)


def _scorer(model: LanguageModel) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        labels, scores = [], []
        marks = np.unpackbits(model.landmarks, axis=1)
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            texts = batch.column("text").slice(start, TEXTS_AT_ONCE)
            known = has_letter(texts) & bool(model.labels)
            if not known.any():
                labels += [UNKNOWN] * len(texts)
                scores += [0.0] * len(texts)
                continue
            fit = np.clip(kernel(presence(texts), marks) @ model.weights + model.offset, 1e-6, 1)
            best = fit.argmax(axis=1)
            labels += [model.labels[b] if ok else UNKNOWN for b, ok in zip(best, known, strict=True)]
            scores += np.where(known, fit.max(axis=1) / fit.sum(axis=1), 0.0).tolist()
        columns = {name: batch.column(name) for name in batch.schema.names}
        return pa.RecordBatch.from_pydict(columns | {"lang_pred": pa.array(labels, pa.string()), "score": pa.array(scores, pa.float64())})

    return score

