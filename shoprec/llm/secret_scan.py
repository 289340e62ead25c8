"""Find credentials in texts, with a trigram index in front of the rules.

Each rule's regular expression implies byte triples that a match must contain.
Every batch of texts is indexed by those triples; a rule's Boolean query over
the postings leaves a few candidate texts, and only those are searched. Rules
that require no triple search every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprec.llm.trigrams import matching, query_triples, trigram_query
from shoprec.llm.word_arrays import pieces, text_buffer


class Rule(NamedTuple):
    """Matches of `pattern` whose group `group` has at least `least` characters."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


#: Assigned passwords and tokens, access keys, and long hexadecimal runs.
#: The last one asks for its length in the pattern, as most texts have many short runs.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)

_KEY_GAP = r"(?:\s|\\[nr]|>)+"

#: A private key from its first line to its last, also where line breaks are escaped. The last line
#: does not count if another key or certificate starts before it. Without one the key goes on over
#: its header fields and long runs of base64, and one shorter run that ends a line.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*(?:-(?!----(?:BEGIN|END) )[^-]*)*-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_KEY_GAP}(?:Proc-Type|DEK-Info):\x20?[A-Za-z0-9,-]+)*"
    rf"(?:{_KEY_GAP}[A-Za-z0-9+/]{{16,}}={{0,2}})*"
    rf"(?:{_KEY_GAP}[A-Za-z0-9+/]+={{0,2}}(?=[\x20\t\r]*(?:\n|\\[nr]|\Z)))?)"
)

#: Published formats of private keys, code-hosting and chat tokens, and signed web tokens.
FORMAT_RULES = (
    Rule("private_key", _PRIVATE_KEY),
    Rule("hosting_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

RULES = BASE_RULES + FORMAT_RULES

_SPANS = "array<struct<kind:string,start:bigint,stop:bigint>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))


def _postings(texts: pa.Array, wanted: np.ndarray) -> dict[int, set[int]]:
    """For each triple marked in `wanted`, the texts whose lower-cased bytes contain it."""
    data, offsets = text_buffer(texts)
    if len(data) < 3:
        return {}
    data = np.where((data >= 0x41) & (data <= 0x5A), data + 0x20, data).astype(np.int32)
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    at = np.flatnonzero(wanted[codes])
    owner = np.searchsorted(offsets, at, side="right") - 1
    whole = at + 3 <= offsets[owner + 1]
    found: dict[int, set[int]] = {}
    for pair in np.unique((codes[at].astype(np.int64) << 32 | owner)[whole]).tolist():
        found.setdefault(pair >> 32, set()).add(pair & 0xFFFFFFFF)
    return found


def _covered(spans: list[dict], text: str, mark: str) -> str:
    """`text` with each stretch of overlapping spans replaced by `mark`."""
    out, at = [], 0
    for s in spans:
        if s["start"] >= at:
            out += [text[at : s["start"]], mark]
        at = max(at, s["stop"])
    return "".join([*out, text[at:]])


def _scanned(documents: DataFrame, rules: Sequence[Rule], mark: str | None) -> DataFrame:
    """Each row's text (with `mark` in place of secrets, if given), other columns as a struct, and spans."""
    queries = [trigram_query(r.pattern) for r in rules]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # ASCII only: otherwise the long s and the Kelvin sign would pass for letters of either case.
        compiled = [re.compile(r.pattern, re.ASCII) for r in rules]
        wanted = np.zeros(1 << 24, bool)
        wanted[sorted(set().union(*map(query_triples, queries)))] = True
        for batch in pieces(batches):
            postings = _postings(batch["text"], wanted)
            texts = batch["text"].to_pylist()
            spans: list[list[dict]] = [[] for _ in texts]
            everything = set(range(len(texts)))
            for rule, regex, query in zip(rules, compiled, queries):
                for i in matching(query, postings, everything):
                    spans[i] += [
                        {"kind": rule.kind, "start": m.start(), "stop": m.end()}
                        for m in regex.finditer(texts[i] or "")
                        if m.end(rule.group) - m.start(rule.group) >= rule.least
                    ]
            for x in spans:
                x.sort(key=lambda s: s["start"])  # stable: kinds stay in the order of the rules
            if mark is not None:
                texts = [_covered(s, t, mark) if s else t for s, t in zip(spans, texts)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.string()), batch["others"], pa.array(spans, _ARROW_SPANS)],
                names=["text", "others", "spans"],
            )

    others = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    rows = documents.select("text", F.struct(*others).alias("others"))
    kind = rows.schema["others"].dataType.simpleString()
    return rows.mapInArrow(scan, f"text string, others {kind}, spans {_SPANS}")


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """doc_id and `spans` (kind, start, stop) of the secrets in every row of `documents`.

    Positions count code points and `stop` is exclusive. Spans are ordered by
    start, then by the order of the rules; those of one rule do not overlap.
    Null and empty texts have none. Columns other than doc_id and text are
    ignored.
    """
    return _scanned(documents.select("doc_id", "text"), rules, None).select("others.doc_id", "spans")


def without_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES, mark: str = "[removed]") -> DataFrame:
    """All documents, with `mark` in place of every secret; other columns are as before."""
    cleaned = _scanned(documents, rules, mark)
    return cleaned.select(*[F.col(c) if c == "text" else F.col(f"others.`{c}`") for c in documents.columns])
