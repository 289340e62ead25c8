"""Conversation repair, token files and the filter audit against brute force. All texts are made up for the tests."""

from __future__ import annotations

import heapq
import os
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoprec.llm.conversation_repair import cheapest_edits, repair_conversations, repair_reports
from shoprec.llm.filter_audit import failed_filters, filter_orders, possible_repeats, text_filters
from shoprec.llm.token_files import EliasFano, read_token_files, write_token_files

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest_by_search(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Search all edits in order of cost, then of their initials. A turn is (initial, fault), faults as in the operator."""
    heap, seen = [(0, "", 0, "")], {}
    while True:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(turns) and state in ("", "a"):
            return cost, audit
        if seen.get((i, state), (cost + 1,)) <= (cost, audit):
            continue
        seen[i, state] = cost, audit
        made = FOLLOWS[state][-1]
        heapq.heappush(heap, (cost + 5, audit + "I", i, made))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state))
            if fault < 2:
                heapq.heappush(heap, (cost + 1 + 5 * fault, audit + "R", i + 1, made))
                if initial in FOLLOWS[state]:
                    heapq.heappush(heap, (cost + 5 * fault, audit + "K", i + 1, initial))


def test_edits_are_the_cheapest_and_come_first_in_the_alphabet():
    rng = random.Random(4)
    for _ in range(3000):
        turns = [(rng.choice("suaau-"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randrange(10))]
        codes = bytes("sua-".index(i) * 4 + fault for i, fault in turns)
        edits = [e for found in cheapest_edits(codes) for e in found]
        assert (sum(e[1] for e in edits), "".join(e[0] for e in edits)) == cheapest_by_search(turns)


CHAT = "conv_id bigint, turn bigint, role string, text string"


def test_conversations_are_repaired_turn_by_turn(spark):
    long = [(3, i, ("user", "assistant")[i % 2], f"line {i}.") for i in range(3001)]
    rows = [
        (1, 1, "user", "Hello."), (1, 2, "assistant", "Good day."), (1, 2, "assistant", "Good day."), (1, 5, "user", " \t"),
        (2, None, "user", None), (2, None, None, "What?"), (2, 7, "tool", "It broke of"),
        *long,
        (None, 1, "assistant", "Nobody asked."),
    ]
    chats = spark.createDataFrame(rows, CHAT).withColumns({"code": F.lit("x"), "place": F.lit(1)}).repartition(3)
    repaired = repair_conversations(chats)
    found = {r["conv_id"]: r for r in repair_reports(repaired).collect()}
    assert found[1]["audit"] == "KKDD" and found[1]["gaps"] == 2
    assert [found[1][c] for c in ("blank", "duplicate", "truncated", "illegal", "cost")] == [1, 1, 0, 1, 4]
    assert found[2]["audit"] == "DDD" and found[2]["gaps"] == 0 and found[2]["truncated"] == 1
    assert found[3]["audit"] == "K" * 3000 + "D" and found[3]["cost"] == 2
    assert found[None]["audit"] == "D"
    kept = repaired.where("conv_id = 1 and new_role is not null").orderBy("position").select("new_role", "text").collect()
    assert [tuple(r) for r in kept] == [("user", "Hello."), ("assistant", "Good day.")]
    assert repair_reports(repair_conversations(chats.limit(0))).count() == 0


def test_every_position_is_found_in_elias_fano_form():
    rng = np.random.default_rng(2)
    for n, most in [(1, 0), (1, 9), (5, 0), (300, 3), (2000, 1), (2000, 5000), (700, 10**9)]:
        positions = np.cumsum(rng.integers(0, most + 1, n))
        packed = EliasFano.encode(positions)
        assert packed.all().tolist() == positions.tolist()
        assert [packed.select(i) for i in range(n)] == positions.tolist()
        assert 8 * (len(packed.low) + len(packed.high)) <= n * (max(0, np.log2(max(positions[-1], 1) / n)) + 3) + 16
    assert EliasFano.encode(np.zeros(0, np.int64)).all().tolist() == []


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", " \n", "It's  a test,\x0bisn't it?", "Été été ΣΑΣ \xa0x y", "<|endoftext|>no end", "🙂🙂 ½"]
    texts += ["word " * 50_000, "same", "same"]
    rows = [(i * 3, t) for i, t in enumerate(texts)] + [(None, "nameless"), (6, "a repeated id")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("ids", F.lit(1)).repartition(4)
    write_token_files(documents, path, os.path.join(scratch_dir, "ids"), end_id=1)
    found = read_token_files(spark, os.path.join(scratch_dir, "ids")).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    wanted = {(i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [1])) for i, t in rows}
    assert {(r["doc_id"], tuple(np.frombuffer(r["ids"], "<u4").tolist())) for r in found} == wanted
    assert [r["doc_id"] or -1 for r in found] == sorted(-1 if i is None else i or -1 for i, _ in rows)
    assert [r["start"] for r in found] == [sum(r["n_tokens"] for r in found[:i]) for i in range(len(found))]
    write_token_files(documents.limit(0), path, os.path.join(scratch_dir, "none"), end_id=1)
    assert read_token_files(spark, os.path.join(scratch_dir, "none")).count() == 0


@pytest.fixture(scope="module")
def filtered(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(150)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 60, 110, 150]))) for _ in range(60)]
    texts = [rng.choice(["", "LOUD " * 20, "# "]) + t if rng.random() < 0.4 else t for t in texts]
    texts += [None, "", " \x0b", *texts[:25], *texts[:5], "very long " * 30_000]
    return [(i, t, rng.choice(["aa", "bb", None])) for i, t in enumerate(texts)]


def test_orders_of_filters_match_running_them(spark, filtered):
    documents = spark.createDataFrame(filtered, "doc_id bigint, text string, lang string").withColumn("failed", F.lit(1))
    filters = dict(zip("ABCD", text_filters(F.coalesce("text", F.lit(""))).values()))
    failed = failed_filters(documents.repartition(3), filters, F.coalesce("lang", F.lit("")), copies="E")
    rows = filter_orders(failed, "ABCDE", {"odd": F.col("doc_id") % 2 == 1}).collect()

    seen, marks = set(), []
    for i, text, lang in filtered:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                  bool(re.search(r"[#$%&*|]", text)), text in seen)
        seen.add(text)
        marks.append((i, lang or "", {c for c, failed in zip("ABCDE", checks) if failed}))
    assert {r["doc_id"]: set(r["failed"]) for r in failed.collect()} == {i: f for i, _, f in marks}

    found = {(r["part"], r["filter_order"], r["step"]): r for r in rows}
    assert len(found) == len(rows) == 3 * 120 * 5
    for part in ("", "aa", "bb"):
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = [m for m in marks if m[1] == part]
            for step, name in enumerate(order, 1):
                removed = [m for m in left if name in m[2]]
                left = [m for m in left if name not in m[2]]
                row = found[part, order, step]
                assert (row["kept"], row["removed"], row["odd_lost"]) == (len(left), len(removed), sum(m[0] % 2 for m in removed))
                failing = [m for m in marks if m[1] == part and name in m[2]]
                assert row["redundant"] == len(failing) - len(removed)
                assert row["unique_fails"] == sum(len(m[2]) == 1 for m in failing)
                shapley[name] += len(removed)
        assert all(found[part, o, s]["shapley"] == shapley[o[s - 1]] for p, o, s in found if p == part)


def test_no_repeat_is_missed_and_an_empty_table_has_no_result(spark, filtered):
    documents = spark.createDataFrame(filtered, "doc_id bigint, text string, lang string")
    digests = documents.select(F.xxhash64("text").alias("digest"), F.coalesce("text", F.lit("null")).alias("text"))
    marked = digests.withColumn("repeated", possible_repeats(digests)(F.col("digest"))).collect()
    times = {r["text"]: sum(r["text"] == x["text"] for x in marked) for r in marked}
    assert all(r["repeated"] for r in marked if times[r["text"]] > 1)
    assert sum(r["repeated"] for r in marked if times[r["text"]] == 1) <= 5
    nothing = failed_filters(documents.limit(0), {"A": F.lit(True)}, F.lit(""), copies="E")
    assert filter_orders(nothing, "AE").count() == 0
