"""Near-duplicate documents by circulant MinHash.

A document is its set of distinct n-word sequences (ASCII letters lower-cased).
Two permutations make its whole signature: the first places each sequence on a
circle of slots, the second orders the slots, and signature coordinate k is the
smallest order among the document's slots after turning the circle by k. So one
table of ranks gives any number of coordinates, and the coordinates of a
sequence are neighbouring entries of that table.

Signatures are cut into bands; documents that agree on a band are candidates.
Equal sets are folded into one representative before that, so copies never make
pairs. Within a band's bucket every member is first compared with one pivot
only, on the full sets. That gives links, and families of texts that are at least
half alike. Most members of a family are then in one linked group. Those left
outside are compared with the rest of the family in blocks, as one product of
matrices for each pair of blocks. Members that are unlike their pivot are compared
with those of other families that share one of their rarest sequences.

With 40 bands of 6 coordinates two sets of similarity 0.8 miss each other in
all bands with a probability of 5 in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprec.llm.components import connected_components
from shoprec.llm.word_arrays import mix, pieces, shingle_sets
from shoprec.sources.written import sub, write_and_reload
from shoprec.workspace import new_run_dir

BANDS = 40
ROWS = 6

#: Hundredths of the union that members of a family share with the text that brought them together.
HALF_ALIKE = 50

#: Texts that are compared with as many others at once.
BLOCK_TEXTS = 64
_COLUMNS_AT_ONCE = 8192

#: Slots of the circle on which the first permutation places word sequences.
SLOTS = 1 << 20
_SLOTS_AT_ONCE = 4096
_BAND_FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)


def _ranks() -> np.ndarray:
    """Row s: the second permutation's ranks of slots s, s + 1, ... around the circle."""
    order = np.random.default_rng(7).permutation(SLOTS).astype(np.uint32)
    return sliding_window_view(np.concatenate([order, order[: BANDS * ROWS]]), BANDS * ROWS)


def _band_keys(shingles: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    slots = (mix(shingles) >> np.uint64(44)).astype(np.int64)
    signature = np.full(BANDS * ROWS, SLOTS, np.uint32)
    for i in range(0, len(slots), _SLOTS_AT_ONCE):
        np.minimum(signature, ranks[slots[i : i + _SLOTS_AT_ONCE]].min(axis=0), out=signature)
    return mix((signature.reshape(BANDS, ROWS) * _BAND_FACTORS).sum(axis=1)).view(np.int64)


def _sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: the size of its set, a digest of the set and the key of each band."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = _ranks()
        for batch in pieces(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            keys = [_band_keys(s, ranks) if len(s) else np.zeros(0, np.int64) for s in sets]
            offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(offsets, np.concatenate(keys)),
                ],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"
    )


def _compared(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (low, high) that are at least HALF_ALIKE, and whether they share `percent` hundredths of their union."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            ours = shingle_sets(batch["text"], shingle_words)
            theirs = shingle_sets(batch["other_text"], shingle_words)
            alike, linked = [], []
            for a, b in zip(ours, theirs):
                both = np.sort(np.concatenate([a, b]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= percent * (len(both) - common))
                alike.append(linked[-1] or 100 * common >= HALF_ALIKE * (len(both) - common))
            found = [batch["low"], batch["high"], pa.array(linked, pa.bool_())]
            yield pa.RecordBatch.from_arrays(found, names=["low", "high", "linked"]).filter(pa.array(alike, pa.bool_()))

    low = texts.select(F.col("doc_id").alias("low"), "text")
    high = texts.select(F.col("doc_id").alias("high"), F.col("text").alias("other_text"))
    joined = pairs.join(low, "low").join(high, "high").select("low", "high", "text", "other_text")
    return joined.mapInArrow(compare, "low bigint, high bigint, linked boolean")


def _blocks(members: DataFrame, name: str) -> DataFrame:
    """Members of each family in blocks of about BLOCK_TEXTS texts."""
    sizes = members.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_TEXTS).alias("n_blocks"))
    return (
        members.join(sizes, "family")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
        .groupBy("family", "block")
        .agg(F.collect_list(F.struct("doc_id", "label", "text")).alias(name))
        .drop("block")
    )


def _linked_across(members: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between members of a family (family, doc_id, label, text) outside its largest label and all others.

    One link is returned for each member of one block and label of the other.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ours, theirs = (pa.RecordBatch.from_struct_array(batch[c][row].values) for c in ("outside", "all"))
                sets = [shingle_sets(x["text"], shingle_words) for x in (ours, theirs)]
                sizes = [np.array([len(s) for s in x]) for x in sets]
                known, place = np.unique(np.concatenate([*sets[0], *sets[1]]), return_inverse=True)
                common = np.zeros((len(sets[0]), len(sets[1])), np.float32)
                owner = np.repeat(np.arange(len(sets[0]) + len(sets[1])), np.concatenate(sizes))
                for start in range(0, len(known), _COLUMNS_AT_ONCE):
                    inside = (place >= start) & (place < start + _COLUMNS_AT_ONCE)
                    table = np.zeros((len(sets[0]) + len(sets[1]), _COLUMNS_AT_ONCE), np.float32)
                    table[owner[inside], place[inside] - start] = 1
                    common += table[: len(sets[0])] @ table[len(sets[0]) :].T
                union = sizes[0][:, None] + sizes[1][None, :] - common
                labels = [x["label"].to_numpy() for x in (ours, theirs)]
                linked = (100 * common >= percent * union) & (labels[0][:, None] != labels[1][None, :])
                i, j = np.nonzero(linked)
                _, first = np.unique(np.stack([i, labels[1][j]]), axis=1, return_index=True)
                a, b = ours["doc_id"].to_numpy()[i[first]], theirs["doc_id"].to_numpy()[j[first]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(a, b), pa.int64()), pa.array(np.maximum(a, b), pa.int64())], names=["low", "high"]
                )

    counts = members.groupBy("family", "label").agg(F.count("*").alias("n"))
    largest = counts.groupBy("family").agg(F.max(F.struct("n", "label")).alias("top"), F.count("*").alias("labels"))
    split = members.join(largest.where("labels > 1").select("family", F.col("top.label").alias("main")), "family")
    outside = split.where("label <> main").drop("main")
    pairs = _blocks(outside, "outside").join(_blocks(split.drop("main"), "all"), "family").drop("family")
    return pairs.mapInArrow(compare, "low bigint, high bigint")


def _sharing_rare_sequences(
    members: DataFrame, texts: DataFrame, shingle_words: int, percent: int, folder: str
) -> DataFrame:
    """The pairs (low, high) of different families that may be linked, one of each being `unlike`.

    A set that shares `percent` hundredths of the union with another has so many
    sequences in common with it that even its rarest ones, a few more than the
    other hundredths, hold one of them. So only texts that share a sequence of
    those can be linked, and passages that many texts have in common pair none.
    """

    def sequences_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = shingle_sets(batch["text"], shingle_words)
            sizes = [len(s) for s in sets]
            owners = pa.array(np.repeat(batch["doc_id"].to_numpy(), sizes))
            found = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([owners, found], names=["doc_id", "sequence"])

    ours = texts.join(members.select("doc_id"), "doc_id", "left_semi")
    found = ours.select("doc_id", "text").mapInArrow(sequences_of, "doc_id bigint, sequence bigint")
    counts = found.groupBy("sequence").agg(F.count("*").alias("texts"))
    by_rarity = Window.partitionBy("doc_id").orderBy("texts", "sequence")
    size = F.count("*").over(Window.partitionBy("doc_id"))
    rare = (
        found.join(counts, "sequence")
        .withColumns({"place": F.row_number().over(by_rarity), "size": size})
        .where(f"place <= size - ceil({percent} * size / 100) + 1 and texts > 1")
        .join(members, "doc_id")
        .select("sequence", "doc_id", "family", "unlike")
    )
    rare = write_and_reload(rare, folder)
    mixed = rare.groupBy("sequence").agg(F.min("family").alias("least"), F.max("family").alias("most")).where("least < most")
    rare = rare.join(mixed.select("sequence"), "sequence", "left_semi")
    others = rare.select("sequence", F.col("doc_id").alias("other"), F.col("family").alias("other_family"))
    return (
        rare.where("unlike")
        .join(others, "sequence")
        .where("family <> other_family")
        .select(F.least("doc_id", "other").alias("low"), F.greatest("doc_id", "other").alias("high"))
        .distinct()
    )


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by near-equal texts.

    Reads `doc_id` and `text`; other columns are ignored. Returns
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links,
    itself included) and kept (whether it is that document). Documents are
    linked when their sets of `shingle_words`-word sequences share `percent`
    hundredths of their union. A text with fewer words counts as one sequence;
    a null, empty or blank text is linked with nothing. Rows without a doc_id
    cannot be named as a result and are left out. Rows that repeat a doc_id are
    copies of one document, and each gets its result. An empty table gives an
    empty result.
    """
    run = new_run_dir(documents.sparkSession, "near_duplicates")
    documents = documents.where("doc_id is not null")
    sketches = write_and_reload(_sketches(documents, shingle_words), sub(run, "sketches"))

    filled = sketches.where("n_shingles > 0")
    sets = filled.groupBy("digest").agg(F.min("doc_id").alias("representative"))
    members = filled.select("doc_id", "digest").join(sets, "digest")
    members = write_and_reload(
        members.groupBy("doc_id").agg(F.min("representative").alias("representative")), sub(run, "members")
    )

    # A bucket holds the representatives that agree on one band; those alone in theirs drop out.
    placed = filled.join(sets, F.col("doc_id") == F.col("representative"), "left_semi").select(
        "doc_id", "n_shingles", F.explode("bands").alias("bucket")
    )
    pivots = placed.groupBy("bucket").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
    buckets = write_and_reload(
        placed.join(pivots.where("pivot < last").drop("last"), "bucket"), sub(run, "buckets")
    )

    sizes = write_and_reload(buckets.select("doc_id", "n_shingles").distinct(), sub(run, "sizes"))
    texts = write_and_reload(
        documents.select("doc_id", "text").join(sizes.select("doc_id"), "doc_id", "left_semi"), sub(run, "texts")
    )

    def alike_in_size(pairs: DataFrame) -> DataFrame:
        low = sizes.select(F.col("doc_id").alias("low"), F.col("n_shingles").alias("n_low"))
        high = sizes.select(F.col("doc_id").alias("high"), F.col("n_shingles").alias("n_high"))
        fits = f"100 * least(n_low, n_high) >= {percent} * greatest(n_low, n_high)"
        return pairs.distinct().join(low, "low").join(high, "high").where(fits).select("low", "high")

    first = buckets.where("doc_id > pivot").select(F.col("pivot").alias("low"), F.col("doc_id").alias("high"))
    alike = write_and_reload(_compared(alike_in_size(first), texts, shingle_words, percent), sub(run, "alike"))
    links = alike.where("linked").select("low", "high")
    groups = connected_components(links).withColumnRenamed("component", "label")
    families = connected_components(alike.select("low", "high")).withColumnRenamed("component", "family")

    related = families.select("node", "family").union(families.select("family", "family").distinct())
    labelled = related.join(groups, "node", "left").select(
        "family", F.col("node").alias("doc_id"), F.coalesce("label", "node").alias("label")
    )
    across = _linked_across(labelled.join(texts, "doc_id"), shingle_words, percent)

    # Members that are not even half like the pivot of their bucket may still be linked with others in it.
    known = alike.select(F.col("low").alias("pivot"), F.col("high").alias("doc_id"))
    unlike = buckets.where("doc_id > pivot").join(known, ["pivot", "doc_id"], "left_anti").select("bucket", "doc_id")
    near = buckets.join(unlike.select("bucket").distinct(), "bucket", "left_semi").select("doc_id").distinct()
    near = near.join(unlike.select("doc_id", F.lit(True).alias("unlike")).distinct(), "doc_id", "left").join(
        families.select(F.col("node").alias("doc_id"), "family"), "doc_id", "left"
    ).withColumn("family", F.coalesce("family", "doc_id"))
    near = write_and_reload(near, sub(run, "near"))
    second = _sharing_rare_sequences(near, texts, shingle_words, percent, sub(run, "rare"))
    rest = _compared(alike_in_size(second), texts, shingle_words, percent).where("linked").select("low", "high")
    more = write_and_reload(across.union(rest), sub(run, "more_links"))
    # The groups so far are stars around their smallest document, which takes fewer rounds than their links.
    groups = connected_components(groups.select("label", "node").union(more))

    grouped = members.join(groups, F.col("representative") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "representative").alias("component_id")
    )
    return (
        sketches.select("doc_id", "n_shingles")
        .join(grouped, "doc_id", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .withColumn("kept", F.col("component_id") == F.col("doc_id"))
    )


def keep_one_of_each_group(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near duplicates of an earlier one; columns as in `documents`.

    Rows without a doc_id stay, as they cannot be told apart from the others; rows
    that repeat a doc_id stay or go together.
    """
    groups = near_duplicate_groups(documents, shingle_words, percent)
    return documents.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(*documents.columns)
