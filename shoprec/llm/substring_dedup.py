"""Removal of passages that occur earlier in the corpus.

Windows of `window_words` words that occur earlier are found by their hashes, and
each document's matches are strung together to factors: runs of words that can be
copied from one earlier place, as (source document, source position, length).
Where one factor ends, the next match starts another, so a passage that goes on
elsewhere stays covered across the boundary.

The whole corpus is indexed, in parts that Spark spreads by hash:

1. Every window of words contains an anchor, its 8-word sequence with the
   smallest hash. Equal windows have equal anchors, so only windows whose anchor
   occurs more than once in the corpus can repeat. Anchors are a seventh of all
   positions and are counted with partial sums.
2. The windows around repeated anchors are looked up in the index: the first
   place of each window.
3. Each document's matches come back to it and are strung together.

Frequent passages are only ever counted or reduced to their first place before
a shuffle, never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.llm.word_arrays import Words, pieces, sequences
from shoprec.sources.written import sub, write_and_reload
from shoprec.workspace import new_run_dir

#: Words of an anchor.
ANCHOR_WORDS = 8

_FACTOR_FIELDS = ("start", "length", "source_doc", "source_start")
_FACTORS = f"array<struct<{','.join(f'{x}:bigint' for x in _FACTOR_FIELDS)}>>"


def _anchors(words: Words, window_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text with windows: its index, each window's anchor (first word), and all anchor hashes by word."""
    grams = sequences(words.hashes(), min(ANCHOR_WORDS, window_words))
    span = window_words - min(ANCHOR_WORDS, window_words) + 1
    for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        if b - a >= window_words:
            own = grams[a : b - min(ANCHOR_WORDS, window_words) + 1]
            yield i, sliding_window_view(own, span).argmin(axis=1) + np.arange(b - a - window_words + 1), own


def _anchor_table(documents: DataFrame, window_words: int) -> DataFrame:
    """One row per anchor of each document: its hash and its position among the document's words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            docs, hashes, places = [ids[:0]], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for i, chosen, grams in _anchors(Words(batch["text"]), window_words):
                at = np.unique(chosen)
                docs.append(np.full(len(at), ids[i]))
                hashes.append(grams[at])
                places.append(at)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(hashes).view(np.int64)),
                    pa.array(np.concatenate(docs), pa.int64()),
                    pa.array(np.concatenate(places).astype(np.int32)),
                ],
                names=["anchor", "doc_id", "place"],
            )

    return documents.mapInArrow(find, "anchor bigint, doc_id bigint, place int")


def _first_in_text(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each window of a text, the first start of an equal window in that text."""
    _, first, group = np.unique(hashes, return_index=True, return_inverse=True)
    return starts[first][group]


def _window_table(marked: DataFrame, window_words: int) -> DataFrame:
    """One row per window whose anchor is among `places`.

    It has the window's hash, its document, its first word, and the first word of
    the leftmost equal window in that document.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            places = batch["places"]
            docs, hashes = [ids[:0]], [np.zeros(0, np.uint64)]
            starts, first = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            words = Words(batch["text"])
            windows = sequences(words.hashes(), window_words)
            for i, chosen, grams in _anchors(words, window_words):
                repeated = np.zeros(len(grams), bool)
                repeated[places[i].values.to_numpy()] = True
                at = np.flatnonzero(repeated[chosen])
                docs.append(np.full(len(at), ids[i]))
                hashes.append(windows[words.bounds[i] + at])
                starts.append(at)
                first.append(_first_in_text(hashes[-1], at))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(hashes).view(np.int64)),
                    pa.array(np.concatenate(docs), pa.int64()),
                    pa.array(np.concatenate(starts).astype(np.int32)),
                    pa.array(np.concatenate(first).astype(np.int32)),
                ],
                names=["window", "doc_id", "start", "first_start"],
            )

    return marked.mapInArrow(find, "window bigint, doc_id bigint, start int, first_start int")


def _factors(matches: pa.ListArray, window_words: int) -> pa.ListArray:
    """Greedy parse: each text's matches (start, source document, source start) of single windows into copied runs."""
    texts = np.repeat(np.arange(len(matches)), matches.value_lengths().to_numpy(zero_copy_only=False))
    fields = dict(zip(("start", "source_doc", "source_start"), matches.flatten().flatten()))
    start, doc, source = (column.to_numpy(zero_copy_only=False).astype(np.int64) for column in fields.values())
    order = np.lexsort((source, doc, start, texts))
    texts, start, doc, source = texts[order], start[order], doc[order], source[order]
    # A match goes on with the run before it if it copies from the same place, moved on as far, and leaves no gap.
    step = np.diff(start)
    goes_on = (np.diff(texts) == 0) & (np.diff(doc) == 0) & (np.diff(source) == step) & (step <= window_words)
    first = np.flatnonzero(np.concatenate([np.ones(min(len(start), 1), bool), ~goes_on]))
    last = np.append(first[1:], len(start))[: len(first)] - 1
    runs = (start[first], start[last] - start[first] + window_words, doc[first], source[first])
    offsets = np.searchsorted(texts[first], np.arange(len(matches) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(x) for x in runs], _FACTOR_FIELDS))


def repeated_passages(documents: DataFrame, window_words: int = 20) -> DataFrame:
    """Each document's factors: runs of at least `window_words` words that also start earlier.

    Reads doc_id and text; rows without either have no factors, and rows that repeat
    a doc_id are copies of one document. Earlier means in a document with a
    smaller doc_id, or further left in the same document. Returns doc_id and
    factors, an array of (start, length, source_doc, source_start) in words, for
    documents that have any. Together the factors cover exactly the words inside
    windows that occur earlier; they may overlap.
    """
    run = new_run_dir(documents.sparkSession, "repeated_passages")
    documents = documents.select("doc_id", "text").where("doc_id is not null and text is not null")
    anchors = _anchor_table(documents, window_words)
    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    places = anchors.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    windows = write_and_reload(
        _window_table(documents.join(places, "doc_id"), window_words), sub(run, "windows")
    )
    first = windows.groupBy("window").agg(
        F.min("doc_id").alias("source_doc"), F.min_by("first_start", "doc_id").alias("source_start"), F.count("*").alias("n")
    )
    matches = (
        windows.join(first.where("n > 1").drop("n"), "window")
        .where("doc_id <> source_doc or start <> source_start")
        .select("doc_id", F.struct("start", "source_doc", "source_start").alias("match"))
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factors = _factors(batch["matches"], window_words)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], factors], names=["doc_id", "factors"])

    grouped = matches.groupBy("doc_id").agg(F.collect_list("match").alias("matches"))
    return write_and_reload(grouped.mapInArrow(parse, f"doc_id bigint, factors {_FACTORS}"), sub(run, "factors"))


def without_repeated_passages(documents: DataFrame, window_words: int = 20) -> DataFrame:
    """Every document with the words that remain after removing repeated passages.

    Returns doc_id, n_words, n_removed and kept_text (the remaining words joined
    by one space). A null or blank text has no words; rows without a doc_id have
    no place in the order and keep all their words. Duplicates are judged on the
    texts as given, so the first copy of a passage always stays.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            removed, kept = [], []
            for text, factors in zip(batch["text"].to_pylist(), batch["factors"].to_pylist()):
                words = (text or "").encode().split()
                rest, at = [], 0
                for f in factors or ():
                    rest += words[at : f["start"]]
                    at = max(at, f["start"] + f["length"])
                rest += words[at:]
                removed.append((len(words), len(words) - len(rest)))
                kept.append(b" ".join(rest).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([n for n, _ in removed]), pa.array([r for _, r in removed]), pa.array(kept)],
                names=["doc_id", "n_words", "n_removed", "kept_text"],
            )

    factors = repeated_passages(documents, window_words)
    return (
        documents.select("doc_id", "text")
        .join(factors, "doc_id", "left")
        .mapInArrow(cut, "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
    )
