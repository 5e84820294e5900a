"""Secrets in text, found by one automaton for all rules.

All rules are compiled into one deterministic, minimal automaton that reads a
text backwards once and marks every position where some rule's match begins.
Only from those positions is a match followed forwards to its end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm.automaton import longest, matcher, start_finder


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``head`` and then ``body``, of which the body has ``least`` characters or more.

    Matches of a rule are leftmost, longest and don't overlap; one with too short a
    body is dropped but still takes up its text.  The body can't begin with what the
    head's end may take.
    """

    kind: str
    body: str
    least: int
    head: str = ""


def _either_case(word: str) -> str:
    return "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in word)


# Names before a value, in either case; then an optional quote, the sign, and another.
NAMES = "|".join(map(_either_case, ("password", "passwd", "secret", "token", "api_?key")))
BASE_RULES = (
    Rule("assign", r"[A-Za-z0-9+/_.=\-]+", 6, head=rf"""(?:{NAMES})["']?\x20*[:=]\x20*["']?"""),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
# Token formats that their issuers publish.
FORMAT_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("google", r"AIza[A-Za-z0-9_\-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_\-]+\.eyJ[A-Za-z0-9_\-]+\.[A-Za-z0-9_\-]+", 30),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9\-]+", 20),
)
RULES = BASE_RULES + FORMAT_RULES


class Scanner:
    """The compiled rules."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.finder = start_finder([r.head + r.body for r in rules])
        self.heads = [matcher(r.head) for r in rules]
        self.bodies = [matcher(r.body) for r in rules]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of every secret, in order; positions count characters."""
        data = text.encode("utf-8", "surrogatepass")
        table, marked, state = self.finder.table, self.finder.marked, self.finder.start
        begins = []
        for back, byte in enumerate(reversed(data), 1):
            state = table[state + byte]
            if state >= marked:
                begins.append((back, state))
        if not begins:
            return []
        found, free = [], [0] * len(self.rules)
        for back, state in reversed(begins):
            start = len(data) - back
            for i in self.finder.labels[state >> 8]:
                if start >= free[i]:
                    body = longest(self.heads[i], data, start)
                    free[i] = longest(self.bodies[i], data, body)
                    if free[i] - body >= self.rules[i].least:
                        found.append((start, i, free[i]))
        if len(data) != len(text):
            # Continuation bytes don't begin a character.
            place = np.concatenate([[0], np.cumsum((np.frombuffer(data, dtype=np.uint8) & 0xC0) != 0x80)])
            found = [(int(place[a]), i, int(place[b])) for a, i, b in found]
        return sorted(found)


def scan_secrets(
    documents: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id`` and ``secrets``, an array of (kind, start, end) in order of start and rule.

    One row for each input row; a null or empty text has no secrets.
    """
    scanner = Scanner(rules)
    kinds = [r.kind for r in rules]

    def scan(batches):
        for batch in batches:
            found = [
                [{"kind": kinds[i], "start": a, "end": b} for a, i, b in scanner.spans(text or "")]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _SECRETS)], ["doc_id", "secrets"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, "doc_id long, secrets array<struct<kind: string, start: bigint, end: bigint>>")


_SECRETS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def secret_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three base kinds and all spans as text."""
    found = scan_secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
    base = F.filter("secrets", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )
