"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text's UTF-8 bytes from both sides, gives every position
probabilities over the languages, and a document's probabilities are the mean
over all its positions. Texts are read in segments of SEGMENT bytes, so that
thousands of them advance together as NumPy matrices, whatever their length.

The network is small and is trained on the driver by backpropagation through
time, on a bounded sample of labelled excerpts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoprec.llm.word_arrays import pieces, text_buffer

#: Bytes that the network reads in one go; its state starts anew after them.
SEGMENT = 48
HIDDEN = 8

#: The training sample: so many documents of each language, and characters of each.
DOCUMENTS_PER_LANGUAGE = 500
EXCERPT_CHARS = 400
TRAINING_STEPS = 240
BATCH_SEGMENTS = 256

#: Segments that advance together when predicting, so that their state stays in the CPU's cache.
_TOGETHER = 2048
_MAYBE_LETTER = re.compile(r"[^\W\d_]")

#: Language of texts without a letter.
UNDETERMINED = "und"


def _has_letter(text: str | None) -> bool:
    """Whether any character is a letter; fractions, superscripts and Roman numeral signs are not."""
    return any(m[0].isalpha() for m in _MAYBE_LETTER.finditer(text or ""))


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts cut into segments: their bytes by position and segment, 0 after a text's end, and each one's text."""
    counts = -(-np.diff(offsets) // SEGMENT)
    owner = np.repeat(np.arange(len(counts)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = offsets[owner] + number * SEGMENT
    lengths = np.minimum(offsets[owner + 1] - starts, SEGMENT)
    at = starts + np.arange(SEGMENT)[:, None]
    table = np.concatenate([data, np.zeros(SEGMENT, np.uint8)])[at]
    table[np.arange(SEGMENT)[:, None] >= lengths] = 0
    return table, owner


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), an S-shaped curve between -1 and 1 that costs less than tanh."""
    y = np.abs(x)
    y += 1
    return np.divide(x, y, out=y)


def _gate(x: np.ndarray) -> np.ndarray:
    y = _squash(x)
    y += 1
    y *= 0.5
    return y


def _slope(y: np.ndarray) -> np.ndarray:
    """The slope of `_squash` where its value is y."""
    return (1 - np.abs(y)) ** 2


def _new_network(n_languages: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    def draw(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    weights = {}
    for side in ("forward", "backward"):
        for part in ("keep", "reset", "new"):
            weights[f"{side}_{part}_bytes"] = draw(256, HIDDEN, scale=0.5)
            weights[f"{side}_{part}_state"] = draw(HIDDEN, HIDDEN, scale=HIDDEN**-0.5)
        weights[f"{side}_out"] = draw(HIDDEN, n_languages, scale=HIDDEN**-0.5)
    weights["bias"] = np.zeros(n_languages, np.float32)
    return weights


def _read(weights: dict[str, np.ndarray], side: str, table: np.ndarray, tape: list | None = None) -> list[np.ndarray]:
    """The state after each position, reading from the left or from the right; `tape` keeps what training needs."""
    keep_b, reset_b, new_b = (weights[f"{side}_{x}_bytes"] for x in ("keep", "reset", "new"))
    keep_s, reset_s, new_s = (weights[f"{side}_{x}_state"] for x in ("keep", "reset", "new"))
    h = np.zeros((table.shape[1], HIDDEN), np.float32)
    states = [h] * len(table)
    for t in range(len(table)) if side == "forward" else reversed(range(len(table))):
        seen = table[t].astype(np.intp)
        keep = _gate(keep_b.take(seen, axis=0, mode="clip") + h @ keep_s)
        reset = _gate(reset_b.take(seen, axis=0, mode="clip") + h @ reset_s)
        inner = h @ new_s
        new = _squash(new_b.take(seen, axis=0, mode="clip") + reset * inner)
        if tape is not None:
            tape.append((t, h, keep, reset, inner, new))
        h = h - new
        h *= keep
        h += new
        if not seen.all():
            h[seen == 0] = 0
        states[t] = h
    return states


def _probabilities(weights: dict[str, np.ndarray], forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """Language probabilities by position; states lie between -1 and 1, so that the exponents stay small."""
    odds = np.exp(forward @ weights["forward_out"] + backward @ weights["backward_out"] + weights["bias"])
    return odds / (odds @ np.ones((odds.shape[-1], 1), np.float32))


def _gradients(weights: dict[str, np.ndarray], table: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
    tapes = {side: [] for side in ("forward", "backward")}
    states = {side: np.stack(_read(weights, side, table, tapes[side])) for side in tapes}
    error = _probabilities(weights, states["forward"], states["backward"])
    error[:, np.arange(table.shape[1]), labels] -= 1
    error *= (table != 0)[:, :, None] / np.float32(max(1, np.count_nonzero(table)))
    found = {"bias": error.sum(axis=(0, 1))}
    for side, tape in tapes.items():
        parts = ("keep", "reset", "new")
        of_state = {x: weights[f"{side}_{x}_state"] for x in parts}
        found[f"{side}_out"] = np.tensordot(states[side], error, axes=((0, 1), (0, 1)))
        on_state = {x: np.zeros_like(of_state[x]) for x in parts}
        on_bytes = {x: np.zeros((*table.shape, HIDDEN), np.float32) for x in parts}
        to_states = error @ weights[f"{side}_out"].T
        from_later = np.zeros((table.shape[1], HIDDEN), np.float32)
        for t, h, keep, reset, inner, new in reversed(tape):
            dh = from_later + to_states[t]
            dh[table[t] == 0] = 0
            d = {"new": dh * (1 - keep) * _slope(new)}
            d["keep"] = dh * (h - new) * _slope(2 * keep - 1) / 2
            d["reset"] = d["new"] * inner * _slope(2 * reset - 1) / 2
            from_later = dh * keep
            for x in parts:
                on_bytes[x][t] = d[x]
                through = d[x] * reset if x == "new" else d[x]
                on_state[x] += h.T @ through
                from_later += through @ of_state[x].T
        order = np.argsort(table, axis=None, kind="stable")
        seen, first = np.unique(table.ravel()[order], return_index=True)
        for x in parts:
            found[f"{side}_{x}_state"] = on_state[x]
            found[f"{side}_{x}_bytes"] = np.zeros((256, HIDDEN), np.float32)
            found[f"{side}_{x}_bytes"][seen] = np.add.reduceat(on_bytes[x].reshape(table.size, HIDDEN)[order], first)
    return found


def train_network(texts: list[str], labels: list[int], n_languages: int, seed: int = 1) -> dict[str, np.ndarray]:
    """Fit the network to labelled texts with Adam; the same input gives the same weights."""
    rng = np.random.default_rng(seed)
    weights = _new_network(n_languages, rng)
    table, owner = _segments(*text_buffer(pa.array(texts, pa.string())))
    targets = np.asarray(labels)[owner]
    by_label = [np.flatnonzero(targets == k) for k in range(n_languages)]
    by_label = [x for x in by_label if len(x)]
    mean = {k: np.zeros_like(w) for k, w in weights.items()}
    square = {k: np.zeros_like(w) for k, w in weights.items()}
    for step in range(1, TRAINING_STEPS + 1 if by_label else 1):
        picked = np.concatenate([rng.choice(x, BATCH_SEGMENTS // len(by_label) + 1) for x in by_label])
        rate = 0.03 * (1 - step / (TRAINING_STEPS + 1))
        for k, g in _gradients(weights, table[:, picked], targets[picked]).items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            scaled = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
            weights[k] = (weights[k] - rate * scaled).astype(np.float32)
    return weights


def document_probabilities(weights: dict[str, np.ndarray], texts: pa.Array) -> np.ndarray:
    """Each text's language probabilities, the mean over all its positions; zeros for an empty text."""
    table, owner = _segments(*text_buffer(texts))
    pooled = np.zeros((len(owner), len(weights["bias"])), np.float32)
    for i in range(0, len(owner), _TOGETHER):
        part = table[:, i : i + _TOGETHER]
        forward = _read(weights, "forward", part)
        backward = _read(weights, "backward", part)
        for t in range(SEGMENT):
            chances = _probabilities(weights, forward[t], backward[t])
            chances[part[t] == 0] = 0
            pooled[i : i + _TOGETHER] += chances
    sums = np.zeros((len(texts), pooled.shape[1]))
    np.add.at(sums, owner, pooled)
    return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)


def learn_languages(labelled: DataFrame) -> tuple[list[str], dict[str, np.ndarray]] | None:
    """The languages of `labelled` (text, lang) and a network that tells them apart; None without any.

    Rows without text or lang teach nothing. From each language the
    DOCUMENTS_PER_LANGUAGE texts with the smallest hash give one excerpt each.
    """
    start = F.pmod("order", F.greatest(F.char_length("text") - EXCERPT_CHARS, F.lit(1))) + 1
    picked = (
        labelled.select("text", "lang")
        .where("lang is not null and trim(text) <> ''")
        .withColumn("order", F.xxhash64("text"))
        .select("lang", "order", F.substring("text", start.cast("int"), F.lit(EXCERPT_CHARS)).alias("excerpt"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("order", "excerpt")))
        .where(F.col("place") <= DOCUMENTS_PER_LANGUAGE)
        .orderBy("lang", "place")
        .collect()
    )
    if not picked:
        return None
    languages = sorted({r["lang"] for r in picked})
    return languages, train_network([r["excerpt"] for r in picked], [languages.index(r["lang"]) for r in picked], len(languages))


def identify_languages(documents: DataFrame, training: Column | None = None) -> DataFrame:
    """Add `lang_pred` and `lang_score` to every document, from its whole text alone.

    The network learns from the rows of `documents` that `training` selects
    (default: all) and that have a lang. A null text and one without a letter
    are UNDETERMINED with score 0. Where no row has a lang there is nothing to
    choose from, and texts with letters get null in both columns. Columns of
    `documents` under the two new names are replaced; all others are kept.
    """
    learned = learn_languages(documents if training is None else documents.where(training))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            blank = [not _has_letter(x) for x in batch["text"].to_pylist()]
            names, scores = [None] * len(blank), [None] * len(blank)
            if learned:
                chances = document_probabilities(learned[1], batch["text"])
                names = [learned[0][k] for k in chances.argmax(axis=1)]
                scores = chances.max(axis=1).clip(0, 1).tolist()
            names = [UNDETERMINED if b else x for b, x in zip(blank, names)]
            scores = [0.0 if b else x for b, x in zip(blank, scores)]
            yield pa.RecordBatch.from_arrays(
                [batch["text"], batch["others"], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                names=["text", "others", "lang_pred", "lang_score"],
            )

    kept = [c for c in documents.columns if c not in ("lang_pred", "lang_score")]
    rows = documents.select("text", F.struct(*[F.col(f"`{c}`") for c in kept if c != "text"]).alias("others"))
    others = rows.schema["others"].dataType.simpleString()
    named = rows.mapInArrow(predict, f"text string, others {others}, lang_pred string, lang_score double")
    return named.select(
        *[F.col(c) if c == "text" else F.col(f"others.`{c}`") for c in kept], "lang_pred", "lang_score"
    )
