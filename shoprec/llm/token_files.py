"""Token ids of a corpus as one long array, with document boundaries in Elias-Fano form.

Documents are written in ascending doc_id order. A file row is a block: the ids of
consecutive documents back to back, in two bytes each where the vocabulary allows,
and the positions at which documents end. Of each end, the lower bits lie in a
packed table and the upper ones in a bit set with one bit per document, which takes
about two bits a document more than the entropy. A small table of every 256th bit
finds the end of any document without decoding the others. Blocks and their numbers
within a written part suffice to place every document in the corpus-wide array.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoprec.llm.word_arrays import pieces
from shoprec.sources.written import sub, write_table

#: A block is closed once it holds so many ids; a longer document is a block of its own.
BLOCK_IDS = 1 << 16

#: Runs of characters whose ids a Python worker remembers, at some 200 bytes each.
MOST_RUNS = 500_000

#: One of so many set bits has its place in the table that `EliasFano.select` starts from.
SAMPLED = 256


class EliasFano:
    """A non-decreasing list of positions from 0 to `end` in near-minimal space."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.n, self.low_bits, self.low, self.high, self.samples = n, low_bits, low, high, samples

    @classmethod
    def encode(cls, positions: np.ndarray) -> EliasFano:
        positions = positions.astype(np.int64)
        n, end = len(positions), int(positions[-1]) if len(positions) else 0
        low_bits = max(0, (end // max(n, 1)).bit_length() - 1)
        table = (positions[:, None] >> np.arange(low_bits)) & 1
        marks = (positions >> low_bits) + np.arange(n)
        bits = np.zeros(int(marks[-1]) + 1 if n else 0, np.uint8)
        bits[marks] = 1
        low = np.packbits(table.astype(np.uint8).ravel(), bitorder="little").tobytes()
        high = np.packbits(bits, bitorder="little").tobytes()
        return cls(n, low_bits, low, high, marks[::SAMPLED].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """Position i, found from the nearest sampled bit before it."""
        mark = int(np.frombuffer(self.samples, "<u4")[i // SAMPLED])
        left, byte = i % SAMPLED, mark // 8
        value = self.high[byte] >> (mark % 8) << (mark % 8)
        while value.bit_count() <= left:
            left -= value.bit_count()
            byte += 1
            value = self.high[byte]
        for _ in range(left):
            value &= value - 1
        mark = 8 * byte + (value & -value).bit_length() - 1
        first = i * self.low_bits
        window = int.from_bytes(self.low[first // 8 : (first + self.low_bits + 7) // 8], "little")
        return (mark - i) << self.low_bits | window >> (first % 8) & ((1 << self.low_bits) - 1)

    def all(self) -> np.ndarray:
        """Every position."""
        marks = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little", count=self.n * self.low_bits)
        low = bits.reshape(self.n, self.low_bits).astype(np.int64) @ (1 << np.arange(self.low_bits))
        return (marks - np.arange(self.n)) << self.low_bits | low


class RunEncoder:
    """Encodes texts run by run between ASCII blanks, and remembers the ids of up to MOST_RUNS runs.

    For tokenizers that ignore case, drop white space, and keep ASCII letters that
    follow each other together, as well as marks. So every run has ids of its own,
    whatever stands beside it, and letters can go straight to the tokenizer's model.
    The runs seen first are remembered, which holds the frequent ones.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.marks: dict[str, list[int]] = {}
        self.places: dict[str, int] = {}
        self.ids, self.ends = array("I"), array("q", [0])

    def _add(self, runs: list[str]) -> None:
        """Append the ids of `runs`, in order."""
        words = [run.rstrip(punctuation) for run in runs]
        plain = [word.isascii() and word.isalpha() for word in words]
        others = [run for run, is_plain in zip(runs, plain) if not is_plain]
        encoded = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        for run, word, is_plain in zip(runs, words, plain):
            if is_plain:
                self.ids.extend([t.id for t in self.model.tokenize(word.lower())])
                if len(word) < len(run):
                    self.ids.extend(self._marks(run[len(word) :]))
            else:
                self.ids.extend(next(encoded).ids)
            self.ends.append(len(self.ids))

    def _marks(self, marks: str) -> list[int]:
        if marks not in self.marks:
            ids = self.tokenizer.encode(marks, add_special_tokens=False).ids
            if len(self.marks) >= 1000:
                return ids
            self.marks[marks] = ids
        return self.marks[marks]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts (null: none) back to back, and the number of ids of each text."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        runs = split.flatten().dictionary_encode()
        different = runs.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = len(self.places)
        places = list(map(self.places.get, different))
        new = [run for run, place in zip(different, places) if place is None]
        places = np.array(places, np.float64)
        places[np.isnan(places)] = np.arange(known, known + len(new))
        places = places.astype(np.int64)[runs.indices.to_numpy()]
        for i in range(0, len(new), 1000):
            self._add(new[i : i + 1000])

        all_ends = np.array(self.ends)
        firsts, counts = all_ends[places], all_ends[places + 1] - all_ends[places]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = np.array(self.ids)[np.repeat(firsts - ends[:-1], counts) + np.arange(ends[-1])]

        kept = min(len(new), MOST_RUNS - known)
        self.places.update(zip(new[:kept], range(known, known + kept)))
        del self.ends[known + kept + 1 :]
        del self.ids[self.ends[-1] :]
        return ids, np.diff(ends[split.offsets.to_numpy() - split.offsets[0].as_py()])


@lru_cache(maxsize=1)
def _encoder(definition: str) -> RunEncoder:
    """One encoder for all tasks that a Python worker runs in turn."""
    return RunEncoder(definition)


_BLOCKS = (
    "part int, start bigint, n_ids bigint, id_bytes int, doc_ids array<bigint>, low_bits int, low binary, "
    "high binary, samples binary, ids binary"
)


def write_token_files(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int) -> None:
    """Encode `text` and write the ids, with `end_id` after each document, to `folder`.

    Reads doc_id and text; other columns are ignored. The tokenizer must drop white
    space. A null or empty text has `end_id` only. Rows without a doc_id come
    first, and rows that repeat one are documents of their own. An empty table
    leaves files without rows. The tokenizer file is read on the driver.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def block(part: int, start: int, width: int, doc_ids: list, sizes: list, ids: list) -> pa.RecordBatch:
        ends = EliasFano.encode(np.cumsum(np.concatenate(sizes)))
        joined = np.concatenate(ids).astype(f"<u{width}")
        row = [part, start, len(joined), width, pa.concat_arrays(doc_ids).to_pylist(), ends.low_bits, ends.low, ends.high,
               ends.samples, joined.tobytes()]
        names = [c.split()[0] for c in _BLOCKS.split(", ")]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        width = 2 if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        part, start, held = TaskContext.get().partitionId(), 0, 0
        doc_ids, sizes, ids = [], [], []
        for batch in pieces(batches):
            found, counts = encoder(batch["text"])
            doc_ids.append(batch["doc_id"])
            sizes.append(counts + 1)
            ids.append(np.insert(found, np.cumsum(counts), end_id))
            held += len(ids[-1])
            if held >= BLOCK_IDS:
                yield block(part, start, width, doc_ids, sizes, ids)
                start, held, doc_ids, sizes, ids = start + held, 0, [], [], []
        if held:
            yield block(part, start, width, doc_ids, sizes, ids)

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_table(ordered.mapInArrow(encode, _BLOCKS), folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in `folder`: doc_id, start (ids of all documents before it), n_tokens and ids.

    `ids` holds little-endian unsigned 32-bit integers, the end id included.
    """
    blocks = spark.read.schema(_BLOCKS).parquet(folder)
    # One row for each task that wrote: sums of what lies in earlier parts.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch[c][i] for c in batch.schema.names}
                doc_ids = row["doc_ids"].values
                fields = [row[c].as_py() for c in ("low_bits", "low", "high", "samples")]
                ends = EliasFano(len(doc_ids), *fields).all()
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(row["ids"].as_buffer(), f"<u{row['id_bytes'].as_py()}").astype("<u4")
                offsets = pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32))
                found = pa.Array.from_buffers(pa.binary(), len(doc_ids), [None, offsets, pa.py_buffer(ids)])
                first = row["part_start"].as_py() + row["start"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(first + starts), pa.array(ends - starts), found],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    placed = blocks.join(F.broadcast(parts), "part")
    return placed.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
