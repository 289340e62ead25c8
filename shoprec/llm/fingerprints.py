"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every paragraph is hashed to a wide vector, and a text's fingerprint is the sum
of its paragraphs' vectors modulo powers of two. So the order of paragraphs does
not matter, and a paragraph is inserted or deleted by adding or subtracting its
vector, without the rest of the text.

A vector has two parts. Four numbers modulo 2^64 come from a cryptographic hash
of the paragraph and decide equality. 256 numbers modulo 2^32 count the
paragraph's byte sequences, each with a random sign in a random place; the
difference of two such sums estimates how much two texts have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprec.llm.word_arrays import Words, pieces, stretches

#: Bytes of the sequences that are counted. Longer ones would tell texts of one language apart better, but a
#: change of one letter would touch most sequences of a short text.
SEQUENCE_BYTES = 6
COUNTERS = 256

_PARAGRAPH_BYTES = np.ones(256, bool)
_PARAGRAPH_BYTES[[0x0A, 0x0D]] = False


def _vectors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text: the equality part and the counting part."""
    paragraphs = Words(texts, _PARAGRAPH_BYTES)
    digests = b"".join(
        hashlib.blake2b(paragraphs.data[a:b], digest_size=32).digest()
        for a, b in zip(paragraphs.starts.tolist(), paragraphs.ends.tolist())
    )
    exact = np.zeros((len(texts), 4), np.uint64)
    np.add.at(exact, paragraphs.owners(), np.frombuffer(digests, "<u8").reshape(-1, 4))

    lengths = paragraphs.ends - paragraphs.starts
    sizes = np.maximum(lengths - SEQUENCE_BYTES + 1, 1)
    first = np.repeat(paragraphs.starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    last = np.minimum(first + SEQUENCE_BYTES, np.repeat(paragraphs.ends, sizes))
    hashes = stretches(paragraphs.data, first, last)
    place = np.repeat(paragraphs.owners(), sizes) * COUNTERS + (hashes >> np.uint64(56)).astype(np.int64)
    signs = (hashes & np.uint64(1)).astype(np.float64) * 2 - 1
    counts = np.bincount(place, signs, minlength=len(texts) * COUNTERS)
    return exact, counts.astype(np.int64).astype("<u4").reshape(-1, COUNTERS)


def _packed(exact: np.ndarray, counts: np.ndarray) -> list[bytes]:
    return [a.tobytes() + b.tobytes() for a, b in zip(exact, counts)]


def _unpacked(fingerprints: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    whole = np.frombuffer(b"".join(fingerprints), np.uint8).reshape(len(fingerprints), 32 + 4 * COUNTERS)
    return whole[:, :32].copy().view("<u8"), whole[:, 32:].copy().view("<u4")


def with_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a binary fingerprint column for each text column: `columns` maps text to fingerprint names.

    A null text counts as empty, and an empty text's fingerprint is all zeros.
    The text columns are dropped; all others are kept.
    """
    others = [c for c in rows.columns if c not in columns]
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("others"), *columns)
    kind = packed.schema["others"].dataType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, next(iter(columns))):
            made = [pa.array(_packed(*_vectors(batch[c])), pa.binary()) for c in columns]
            yield pa.RecordBatch.from_arrays([batch["others"], *made], names=["others", *columns.values()])

    made = packed.mapInArrow(add, ", ".join([f"others {kind}", *[f"`{c}` binary" for c in columns.values()]]))
    return made.select(*[F.col(f"others.`{c}`") for c in others], *columns.values())


def combined(left: Column, right: Column, sign: int = 1) -> Column:
    """The fingerprint after inserting (sign 1) or deleting (sign -1) the paragraphs behind `right`."""

    @F.pandas_udf("binary")
    def add(a: pd.Series, b: pd.Series) -> pd.Series:
        (e, c), (f, d) = _unpacked(a), _unpacked(b)
        return pd.Series(_packed(e + f, c + d) if sign > 0 else _packed(e - f, c - d), dtype=object)

    return add(left, right)


def likeness(left: Column, right: Column) -> Column:
    """How much the texts behind two fingerprints have in common, from 0 to 1; equal fingerprints give 1."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        (e, c), (f, d) = _unpacked(a), _unpacked(b)
        ours, theirs = c.view("<i4").astype(np.float64), d.view("<i4").astype(np.float64)
        apart = ((c - d).view("<i4").astype(np.float64) ** 2).sum(axis=1)
        near = 1 - apart / np.maximum((ours**2).sum(axis=1) + (theirs**2).sum(axis=1), 1)
        equal = (e == f).all(axis=1) & (apart == 0)
        # Only equal texts reach 1, and an empty text has nothing in common with others.
        near = np.where((ours == 0).all(axis=1) | (theirs == 0).all(axis=1), 0, near.clip(0, 0.999))
        return pd.Series(np.where(equal, 1.0, near))

    return compare(left, right)


def neighbour_likeness(rows: DataFrame) -> DataFrame:
    """Compare each text with an edited version of itself and with another text, by fingerprint only.

    `rows` has text, edited_text, next_text and any other columns, which stay. Adds the
    fingerprints of the text and the edited text in hexadecimal, and their
    likeness (near_edited) as well as that to next_text (near_next).
    """
    made = with_fingerprints(rows, {"text": "own", "edited_text": "edited", "next_text": "next"})
    return made.select(
        *[F.col(f"`{c}`") for c in made.columns if c not in ("own", "edited", "next")],
        F.lower(F.hex("own")).alias("fingerprint"),
        F.lower(F.hex("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
