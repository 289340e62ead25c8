"""Corpus operators against brute force on small texts, odd rows included. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import no_benchmark_texts
from shoprec.llm import substring_dedup
from shoprec.llm.components import connected_components
from shoprec.llm.decontamination import benchmark_hits, without_benchmark_texts
from shoprec.llm.near_duplicates import keep_one_of_each_group, near_duplicate_groups
from shoprec.llm.secret_scan import find_secrets, without_secrets
from shoprec.llm.source_mix import mix_sources, word_count
from shoprec.llm.substring_dedup import repeated_passages, without_repeated_passages

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_texts() -> list[str | None]:
    """Random texts, edits and copies of them, shared passages, and texts that are odd in some way."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["Straße", "été", "Ünder"]
    base = [" ".join(rng.choices(words, k=rng.choice([3, 25, 60, 200]))) for _ in range(40)]
    edited = []
    for text in base[:20]:
        for changes in (1, 2, 8):
            w = text.split()
            for _ in range(changes):
                w[rng.randrange(len(w))] = rng.choice(words)
            edited.append(" ".join(w))
    passage = " ".join(rng.choices(words, k=45))
    shared = [f"{a[:80]} {passage}\n{b[:60]}" for a, b in zip(base, base[1:])]
    long = " ".join(rng.choices(words, k=30_000))
    odd = [None, "", " \t\n", "one", "One", "a b c d", "same same same " * 30, long, long + " end", "\x0b\x0cx\x1cy\xa0z"]
    return [*base, *edited, *shared, *base[:5], *odd]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or "")) for i, t in texts.items()]
    extra = spark.createDataFrame(rows, SCHEMA).repartition(5)
    # Names that the operators use themselves must not get in their way.
    return extra.withColumns({"others": F.lit(1), "spans": F.lit("x"), "items": F.lit(2), "n_words": F.lit(3)})


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 140)]
    random.Random(1).shuffle(chain)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain + star, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 140)}}


def groups_by_all_pairs(texts):
    """Each text's 5-word sequences, and the smallest id that it reaches over links of all pairs."""
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(t or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sets, group


def test_near_duplicates_among_texts_that_share_a_long_passage(spark):
    rng = random.Random(8)
    words = [f"v{i}" for i in range(3000)]
    passage = " ".join(rng.choices(words, k=90))
    texts = [f"{passage} {' '.join(rng.choices(words, k=rng.choice([60, 110, 200])))}" for _ in range(120)]
    texts += [t + " " + " ".join(rng.choices(words, k=k)) for t, k in zip(texts[40:80], [2, 9, 30, 45, 60] * 8)]
    sets, group = groups_by_all_pairs(dict(enumerate(texts)))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r["doc_id"]: r["component_id"] for r in near_duplicate_groups(rows).collect()} == group


def test_near_duplicates_equal_all_pairs(documents, texts):
    sets, group = groups_by_all_pairs(texts)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicate_groups(documents).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    kept = keep_one_of_each_group(documents)
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in sets if group[i] == i}


def test_many_matches_are_strung_together_in_little_memory():
    texts, each = 2000, 100
    start = np.tile(np.arange(each), texts)
    fields = [pa.array(start), pa.array(np.zeros_like(start)), pa.array(start + 5)]
    matches = pa.ListArray.from_arrays(
        pa.array(np.arange(texts + 1) * each, pa.int32()),
        pa.StructArray.from_arrays(fields, ["start", "source_doc", "source_start"]),
    )
    tracemalloc.start()
    found = substring_dedup._factors(matches, 20)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == [[{"start": 0, "length": each + 19, "source_doc": 0, "source_start": 5}]] * texts
    assert peak < 150 * texts * each


def test_repeated_passages_equal_a_scan_in_order(spark, documents, texts):
    seen: set = set()
    expected = {}
    for i, t in texts.items():
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", t or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone |= set(range(k, k + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept_text"]) for r in without_repeated_passages(documents).collect()}
    assert found == expected
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    for row in repeated_passages(documents).collect():
        for f in row["factors"]:
            assert f["length"] >= 20 and (f["source_doc"], f["source_start"]) < (row["doc_id"], f["start"])
            copied = words[f["source_doc"]][f["source_start"] : f["source_start"] + f["length"]]
            assert copied == words[row["doc_id"]][f["start"] : f["start"] + f["length"]]


def test_benchmark_passages_are_found_and_blocks_change_nothing(spark, documents, texts, monkeypatch):
    items = [(1, texts[3]), (2, "ONE"), (10, " ".join((texts[7] or "x").split()[:14])), (None, texts[9]), (4, None), (5, "?!")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for name, text in items:
        w = pattern.findall(lower(text or ""))
        for k in range(max(0, len(w) - 9) if len(w) >= 10 else min(1, len(w))):
            windows[tuple(w[k : k + 10])].add(name)
    expected = {}
    for i, t in texts.items():
        w, hit, names = pattern.findall(lower(t or "")), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k : k + n])):
                    hit |= set(range(k, k + n))
                    names |= found
        expected[i] = (len(w), hit, sorted(str(x) for x in names - {None}))

    def result():
        return {
            r["doc_id"]: (r["n_words"], {k for s in r["hit_words"] for k in range(s["first"], s["last"])}, r["items"])
            for r in benchmark_hits(documents, benchmark).collect()
        }

    assert result() == expected
    monkeypatch.setattr("shoprec.llm.decontamination.BLOCK_WORDS", 150)
    assert result() == expected
    clean = without_benchmark_texts(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, e in expected.items() if not e[1]}


def test_short_benchmark_items_drop_only_texts_that_they_make_up(spark, tmp_path):
    long = "a question of more than ten words that has one known answer"
    items = spark.createDataFrame([(1, "Yes"), (2, "the red house"), (3, long), (4, "we")], "item_id bigint, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = ["yes we saw the red house on the hill", "Yes, yes!", "see the red house", f"before it {long} " + "word " * 90, None, "yes we can"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    kept = no_benchmark_texts(spark, documents, str(tmp_path))
    assert {r["doc_id"] for r in kept.collect()} == {0, 4, 5}


def test_secrets_are_found_and_removed(spark):
    # Invented credentials, none of them ever valid.
    rows = [
        (1, "é password = 'abcdefghijkl' and SECRET:short token=token=abcdefghijkl"),
        (2, "AKIA" + "Q7" * 8 + " deadbeefdeadbeef0 deadbeef ſecret=abcdefghijklmn"),
        (3, None),
        (4, "plain words only"),
        (5, "ghp_" + "a1B2" * 9),
        (None, "api_key: 0123456789abcdef0123"),
    ]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: [(s["kind"], s["start"], s["stop"]) for s in r["spans"]] for r in find_secrets(documents).collect()}
    assert found == {
        1: [("assign", 2, 26), ("assign", 45, 69)],
        2: [("access", 0, 20), ("hex", 21, 38)],
        3: [],
        4: [],
        5: [("hosting_token", 0, 40)],
        None: [("assign", 0, 29), ("hex", 9, 29)],
    }
    cleaned = {r["doc_id"]: r["text"] for r in without_secrets(documents, mark="#").collect()}
    assert cleaned == {
        1: "é #' and SECRET:short #", 2: "# # deadbeef ſecret=abcdefghijklmn", 3: None, 4: "plain words only", 5: "#", None: "#",
    }


def test_nothing_of_a_private_key_remains(spark):
    # Random characters in the form of keys, made up for the test.
    rng = random.Random(3)
    lines = ["".join(rng.choices("ABCXYZabcxyz0189+/", k=n)) for n in (64, 64, 64, 22)]
    lines[-1] += "=="
    first, last = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    fields = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    texts = {
        "\n".join(["before", first, *lines, last, "after it"]): "before\n#\nafter it",
        "\r\n".join(["before", first, *fields, *lines, last, "after it"]): "before\r\n#\r\nafter it",
        '{"key": "' + "\\n".join([first, *lines, last]) + '\\n"}': '{"key": "#\\n"}',
        " ".join([first, *lines, last, "after it"]): "# after it",
        "\n".join([first, *fields, *lines, "after it"]): "#\nafter it",
        "\n".join([first, *lines[:2], lines[2][:9]]): "#",
        "\n".join([first, *lines, "some words", first, *lines, last, "-- after it"]): "#\nsome words\n#\n-- after it",
        f"A key starts with {first} and is secret.": "A key starts with # and is secret.",
    }
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    cleaned = {r["doc_id"]: r["text"] for r in without_secrets(documents, mark="#").collect()}
    assert [cleaned[i] for i in range(len(texts))] == list(texts.values())
    spans = {r["doc_id"]: r["spans"] for r in find_secrets(documents).collect()}
    whole = [s for s in spans[0] if s["kind"] == "private_key"]
    assert [(s["start"], s["stop"]) for s in whole] == [(7, len(list(texts)[0]) - len("\nafter it"))]


def test_mix_meets_every_source_target(documents, texts):
    clashing = {c: F.lit("own") for c in ("range_start", "mix_key", "mix_source", "mix_range", "row")}
    rows = mix_sources(documents.withColumn("size", word_count(F.col("text"))).withColumns(clashing)).collect()
    assert all(r[c] == "own" for r in rows for c in clashing)
    assert len(rows) == len(texts)
    sizes, targets, taken = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode().split())
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    assert all(abs(taken[s] - t) <= 1 and t <= 3 * sizes[s] + 1e-6 for s, t in targets.items())
    again = mix_sources(documents.repartition(2).withColumn("size", word_count(F.col("text")))).collect()
    assert {r["doc_id"]: r["taken"] for r in again} == {r["doc_id"]: r["taken"] for r in rows}


def test_repeated_rows_each_get_the_result_of_one(spark, documents, texts):
    benchmark = spark.createDataFrame([(1, texts[3])], "item_id bigint, text string")
    for apply in (near_duplicate_groups, without_repeated_passages, find_secrets, lambda d: benchmark_hits(d, benchmark)):
        once = sorted(map(repr, apply(documents).collect()))
        twice = sorted(map(repr, apply(documents.union(documents)).collect()))
        assert twice == sorted(once * 2)


def test_empty_tables_give_empty_results(spark, empty):
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert near_duplicate_groups(empty).count() == 0
    assert without_repeated_passages(empty).count() == 0
    assert benchmark_hits(empty, benchmark).count() == 0
    assert find_secrets(empty).count() == 0
    assert mix_sources(empty.withColumn("size", word_count(F.col("text")))).count() == 0
