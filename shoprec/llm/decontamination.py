"""Benchmark decontamination: find evaluation texts inside training texts.

A benchmark item's windows are its runs of `window_words` consecutive words; a
shorter item is one window. The windows' hashes go to every executor, where each
document's words are scanned once for each window length in use. A hit is
confirmed on the words themselves.

The broadcast stays within BLOCK_WORDS words: a larger benchmark is split by
item into blocks, and each block scans the documents in turn and adds to what
the blocks before it found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.llm.word_arrays import ALPHANUMERIC, Words, pieces, sequences
from shoprec.sources.written import sub, write_and_reload
from shoprec.workspace import new_run_dir

#: Benchmark words that one broadcast may hold, at about 20 bytes each.
BLOCK_WORDS = 2_000_000

#: Size of the bitmap that sorts out most windows before the search among the benchmark's.
_FILTER_BITS = 25

_FOUND = "n_words bigint, hit_words array<struct<first:bigint,last:bigint>>, items array<string>, share double"


class _Windows:
    """The windows of some benchmark items, found by hash and confirmed by their words."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int):
        self.names = [name for name, _ in items]
        words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
        self.words, hashes = words, words.hashes()
        counts = np.diff(words.bounds)
        self.by_length = {}
        for n in np.unique(np.minimum(counts[counts > 0], window_words)).tolist():
            whole = np.flatnonzero(counts == n) if n < window_words else np.flatnonzero(counts >= n)
            starts = np.concatenate([np.arange(words.bounds[i], words.bounds[i + 1] - n + 1) for i in whole])
            owners = np.repeat(whole, counts[whole] - n + 1)
            found = sequences(hashes, n)[starts]
            order = np.argsort(found, kind="stable")
            maybe = np.zeros(1 << _FILTER_BITS >> 3, np.uint8)
            slot = found >> np.uint64(64 - _FILTER_BITS)
            np.bitwise_or.at(maybe, slot >> np.uint64(3), np.uint8(1) << (slot & np.uint64(7)).astype(np.uint8))
            self.by_length[n] = (found[order], starts[order], owners[order], maybe)

    def _text(self, words: Words, first: int, n: int) -> list[bytes]:
        return [words.data[a:b].tobytes() for a, b in zip(words.starts[first : first + n], words.ends[first : first + n])]

    def hits(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """(first word, number of words, item) of every window that occurs in a text of `words`."""
        hashes, owner = words.hashes(), words.owners()
        for n, (known, starts, owners, maybe) in self.by_length.items():
            windows = sequences(hashes, n)
            slot = windows >> np.uint64(64 - _FILTER_BITS)
            likely = (maybe[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & np.uint8(1)
            at = np.flatnonzero(likely.astype(bool) & (owner[: len(windows)] == owner[n - 1 :]))
            low, high = np.searchsorted(known, windows[at]), np.searchsorted(known, windows[at], side="right")
            for first, a, b in zip(at[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist()):
                text = self._text(words, first, n)
                for k in range(a, b):
                    if self._text(self.words, starts[k], n) == text:
                        yield first, n, int(owners[k])


def _joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans with an exclusive end, sorted, overlapping and touching ones as one."""
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last])
    return [tuple(x) for x in out]


def _scan(documents: DataFrame, items: list[tuple[str | None, str]], window_words: int, so_far: bool) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(shared.value, window_words)
        for batch in pieces(batches):
            words = Words(batch["text"], ALPHANUMERIC, lower=True)
            n = batch.num_rows
            spans: list[list] = [[] for _ in range(n)]
            names: list[set] = [set() for _ in range(n)]
            shares = [0.0] * n
            short: dict[tuple[int, int], list] = {}
            if so_far:
                shares = batch["share"].to_pylist()
                spans = [[(s["first"], s["last"]) for s in x] for x in batch["hit_words"].to_pylist()]
                names = [set(x) for x in batch["items"].to_pylist()]
            for first, length, item in windows.hits(words):
                doc = int(np.searchsorted(words.bounds, first, side="right")) - 1
                start = first - int(words.bounds[doc])
                spans[doc].append((start, start + length))
                if length < window_words:
                    short.setdefault((doc, item), []).append(spans[doc][-1])
                else:
                    shares[doc] = 1.0
                if windows.names[item] is not None:
                    names[doc].add(windows.names[item])
            for (doc, _), x in short.items():
                covered = sum(b - a for a, b in _joined(x))
                shares[doc] = max(shares[doc], covered / int(words.bounds[doc + 1] - words.bounds[doc]))
            found = [[{"first": a, "last": b} for a, b in _joined(x)] for x in spans]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["text"],
                    batch["others"],
                    pa.array(np.diff(words.bounds)),
                    pa.array(found, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                    pa.array([sorted(x) for x in names], pa.list_(pa.string())),
                    pa.array(shares, pa.float64()),
                ],
                names=["text", "others", "n_words", "hit_words", "items", "share"],
            )

    others = documents.schema["others"].dataType.simpleString()
    return documents.mapInArrow(scan, f"text string, others {others}, {_FOUND}")


def _scanned(documents: DataFrame, benchmark: DataFrame, window_words: int) -> DataFrame:
    """Every row's text, its other columns as one struct `others`, and what it shares with the benchmark.

    `share` is 1 where a window of full length occurs, and otherwise the largest
    share of the text's words that a single shorter item covers.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    # A word and its separator take two bytes at least.
    words = items.agg(F.sum(F.octet_length("text") / 2 + 1)).first()[0] or 0
    n_blocks = int(words // BLOCK_WORDS) + 1
    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    found, run = documents.select("text", F.struct(*others).alias("others")), None
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k)
        found = _scan(found, [tuple(r) for r in block.collect()], window_words, so_far=k > 0)
        if k < n_blocks - 1:
            run = run or new_run_dir(documents.sparkSession, "benchmark_hits")
            found = write_and_reload(found, sub(run, str(k)))
    return found


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """What each document shares with the benchmark.

    `documents` has doc_id and text, `benchmark` item_id and text; other columns
    are ignored. Words are runs of digits, letters and non-ASCII characters,
    with A-Z lower-cased. Returns for every row of `documents` its doc_id,
    n_words, hit_words (spans of words inside windows that occur, the end
    exclusive, in order and apart) and items (the distinct item_ids as strings,
    in string order). Null and wordless texts hit nothing, on either side. An
    item without item_id still marks words but is not named. With an empty
    benchmark nothing is hit.
    """
    found = _scanned(documents.select("doc_id", "text"), benchmark, window_words)
    return found.select("others.doc_id", "n_words", "hit_words", "items")


def without_benchmark_texts(
    documents: DataFrame, benchmark: DataFrame, window_words: int = 10, short_share: float = 0.0
) -> DataFrame:
    """The documents in which no benchmark window occurs; columns as in `documents`.

    An item shorter than a window counts only where it covers more than
    `short_share` of a document's words, as a short answer is also a common phrase.
    """
    clean = _scanned(documents, benchmark, window_words).where(F.col("share") <= short_share)
    return clean.select(*[F.col(c) if c == "text" else F.col(f"others.`{c}`") for c in documents.columns])
