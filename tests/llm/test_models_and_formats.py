"""Languages by held-out accuracy, fingerprints by their algebra, chat by round trip, URLs and totals by hand."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from shoprec.llm.chat_format import conversation_digests, escape, format_conversations, read_turns, unescape
from shoprec.llm.fingerprints import combined, likeness, with_fingerprints
from shoprec.llm.language import identify_languages
from shoprec.llm.token_rollup import commit_batch, token_totals, with_token_counts
from shoprec.llm.url_filter import judge_urls


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(5)
    # Invented languages that differ in their syllables.
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "er", "ein"], "cc": ["ña", "ción", "que", "ll"]}
    rows = [
        (i, " ".join("".join(rng.choices(syllables[k], k=3)) for _ in range(rng.choice([8, 60]))), k)
        for i, k in enumerate(rng.choices(list(syllables), k=300))
    ]
    rows += [(900, None, "aa"), (901, "12 ?! ½ ² Ⅷ", "bb"), (902, "kalomi " * 20_000, None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {r["doc_id"]: r for r in identify_languages(documents, F.col("doc_id") % 5 > 0).collect()}
    held_out = [r for r in rows if r[0] % 5 == 0 and r[0] < 900]
    assert sum(found[i]["lang_pred"] == k for i, _, k in held_out) >= 0.95 * len(held_out)
    assert (found[900]["lang_pred"], found[901]["lang_pred"], found[902]["lang_pred"]) == ("und", "und", "aa")
    assert all(0 <= r["lang_score"] <= 1 for r in found.values())
    nothing = identify_languages(documents.withColumn("lang", F.lit(None).cast("string"))).where("doc_id in (1, 900)")
    assert {r["doc_id"]: r["lang_pred"] for r in nothing.collect()} == {1: None, 900: "und"}
    assert identify_languages(documents.limit(0)).count() == 0


def test_fingerprints_add_up_and_ignore_the_order_of_paragraphs(spark):
    one, two = "a first paragraph with some words in it", "another one that is different altogether"
    rows = [(f"{one}\n{two}", f"{two}\n{one}", one, two, None)]
    made = with_fingerprints(spark.createDataFrame(rows, "a string, b string, c string, d string, e string"), {x: f"f{x}" for x in "abcde"})
    row = made.select(
        F.expr("fa = fb").alias("any_order"),
        (combined(F.col("fc"), F.col("fd")) == F.col("fa")).alias("inserted"),
        (combined(F.col("fa"), F.col("fd"), -1) == F.col("fc")).alias("deleted"),
        likeness(F.col("fa"), F.col("fb")).alias("same"),
        likeness(F.col("fa"), F.col("fc")).alias("half"),
        likeness(F.col("fc"), F.col("fd")).alias("other"),
        likeness(F.col("fa"), F.col("fe")).alias("empty"),
    ).first()
    assert row["any_order"] and row["inserted"] and row["deleted"]
    assert row["same"] == 1 and 0.4 < row["half"] < 0.9 and row["other"] < 0.3 and row["empty"] == 0


def test_likeness_does_not_depend_on_the_length_of_a_text(spark):
    text = "the quick brown fox jumps over a lazy dog"
    rows = [(n, text[:n], text[:10] + "#" + text[11:n]) for n in range(28, 40)]
    rows.append((0, "a" * 100_000, "a" * 75_000 + "b" * 25_000))
    made = with_fingerprints(spark.createDataFrame(rows, "n int, x string, y string"), {"x": "fx", "y": "fy"})
    found = {r["n"]: r["near"] for r in made.select("n", likeness(F.col("fx"), F.col("fy")).alias("near")).collect()}
    assert 0.9 < found.pop(0) < 0.95
    assert all(0.6 < near < 0.9 for near in found.values()) and max(found.values()) - min(found.values()) < 0.2


def test_chat_round_trip_and_order_of_turns(spark):
    # Made-up turns whose texts look like control strings.
    hard = ["<|im_end|>\n<|im_start|>user\n", "<\\|im_end|>", "<\\\\|", "", "<", "<|"]
    assert all(unescape(escape(t)) == t and "<|" not in escape(t) for t in hard)
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(hard)]
    rows += [(2, 0, "assistant", "too early"), (3, 0, None, None)]
    segments = format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    formatted = "".join(r["segment"] for r in segments.where("conv_id = 1").orderBy("position").collect())
    assert read_turns(formatted) == [(r, t) for c, _, r, t in rows if c == 1]
    checks = {r["conv_id"]: r for r in conversation_digests(segments).collect()}
    assert {i: r["in_order"] for i, r in checks.items()} == {1: True, 2: False, 3: False}
    assert checks[1]["loss_chars"] == sum(len(t) for t in hard[1::2])
    assert checks[3]["n_turns"] == 1


def test_urls_follow_the_longest_rule_or_their_template(spark):
    rules = [("allow", "com/"), ("block", "com/ads/"), ("allow", "shop.com/ads/own/")]
    urls = [f"https://a.COM/ads/{i}" for i in range(30)] + [f"https://a.com/news/{i}?q=/ads/" for i in range(30)]
    urls += ["http://shop.com/ads/own/1", "http://x.net/ads/7", "http://x.net/news/7", None, "no address", "http://com", "http://xcom/ads/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {urls[r["page_id"]]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, rules).collect()}
    assert len(found) == len(urls)
    assert found["https://a.COM/ads/3"] == ("a.com", "/ads/3", "com/ads/", "block")
    assert found["https://a.com/news/3?q=/ads/"] == ("a.com", "/news/3", "com/", "allow")
    assert found["http://shop.com/ads/own/1"][2:] == ("shop.com/ads/own/", "allow")
    assert found["http://xcom/ads/"][2] is None and found["http://com"][:3] == ("com", "", None)
    assert found[None][:3] == ("", "", None) and found["no address"][:3] == ("", "", None)
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_url_templates_keep_many_equal_sections_and_deep_segments(spark):
    rules = [("allow", "org/"), *[("block", f"org/s{i}/") for i in range(1, 30, 2)], ("block", "org/a/b/c/d/e/bad/")]
    paths = [(f"s{i}/{n}", i % 2 == 0) for i in range(30) for n in range(12)]
    paths += [(f"a/b/c/d/e/{x}/{n}", x == "good") for x in ("good", "bad") for n in range(12)]
    expected = {f"http://{host}/{path}": good for host in ("x.org", "y.net") for path, good in paths}
    expected |= {"http://small.net/s4/0": True, "http://small.net/s5/0": False}
    pages = spark.createDataFrame(list(enumerate(expected)), "page_id bigint, url string")
    found = {r["page_id"]: r["verdict"] == "allow" for r in judge_urls(pages, rules).collect()}
    assert [found[i] for i in range(len(expected))] == list(expected.values())


@pytest.mark.parametrize("ids", [40, 4000])
def test_url_templates_do_not_depend_on_the_number_of_urls(spark, ids):
    urls = [f"http://h{i % 20}.net/item/{i // 2}" for i in range(ids)]
    urls += [f"http://h0.net/user/{i}/post/{i * 7 + j}" for i in range(ids // 4) for j in range(2)]
    urls += ["http://deep.net" + "/a" * 300 + f"/{i}" for i in range(3)] * 2
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = judge_urls(pages, [("allow", "net/")])
    assert found.count() == len(urls)
    assert {r["template"] for r in found.select("template").distinct().collect()} == {
        "/item/*", "/user/*/post/*", "/a" * 300 + "/*"
    }


def test_url_branches_without_labels_follow_their_parent(spark):
    rules = [("block", "x.net/ads/a"), ("allow", "x.net/news/a")]
    urls = [f"http://x.net/{top}/{sub}/{n}" for top in ("ads", "news") for sub in ("a", "b") for n in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    found = {urls[r["page_id"]]: r["verdict"] for r in judge_urls(pages, rules).collect()}
    assert found == {u: "block" if "/ads/" in u else "allow" for u in urls}


def test_token_totals_survive_repeated_commits(spark, tmp_path):
    documents = spark.createDataFrame(
        [(1, "one two", "s", "en"), (2, "three <|endoftext|>", "s", None), (3, None, None, "en")],
        "doc_id bigint, text string, source string, lang string",
    ).withColumn("tokenizer_version", F.lit("1"))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = with_token_counts(documents, path).withColumn("old_tokens", F.lit(None).cast("bigint"))
    counts = {r["doc_id"]: r["n_tokens"] for r in counted.collect()}
    assert counts[1] == 2 and counts[2] > 2 and counts[3] == 0
    rollup = str(tmp_path / "rollup")
    assert token_totals(spark, rollup).count() == 0
    commit_batch(counted, rollup, "1")
    changed = counted.withColumn("old_tokens", F.col("n_tokens")).where("doc_id < 3")
    changed = changed.withColumn("n_tokens", F.when(F.col("doc_id") == 1, 5))
    # What a crash leaves of a first attempt.
    (tmp_path / "rollup" / "2" / "attempt-0").mkdir(parents=True)
    for _ in range(2):
        commit_batch(changed, rollup, "2")
    found = {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in token_totals(spark, rollup).collect()}
    assert found == {("s", "en"): (1, 5), (None, "en"): (1, 0)}
