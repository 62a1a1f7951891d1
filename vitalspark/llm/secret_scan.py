"""Secrets in document histories, scanned once per distinct content and rule version."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEX_DIGITS = bytes(ord("h") if c in b"0123456789abcdef" else ord(" ") for c in range(256))
LEDGER_SCHEMA = "blob binary, rules array<string>, spans array<struct<rule:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern, whose ``version`` must change with it, and the least length of its ``group``.

    ``hint`` is a cheap test that every text with a match passes.
    """

    kind: str
    version: int
    pattern: str
    least: int
    hint: Callable[[str], bool]
    group: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


def _has(*parts: str) -> Callable[[str], bool]:
    return lambda text: any(part in text for part in parts)


def _has_hex_run(text: str) -> bool:
    return b"h" * 24 in text.encode("utf-8", "replace").translate(HEX_DIGITS)


RULES = (
    Rule(
        "assign",
        1,
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        _has(":", "="),
        1,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 20, _has("AKIA")),
    Rule("hex", 1, r"[0-9a-f]{24,}", 24, _has_hex_run),
    Rule("github", 1, r"gh[oprsu]_[A-Za-z0-9]+", 40, _has("gho_", "ghp_", "ghr_", "ghs_", "ghu_")),
    Rule("jwt", 2, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]++\.eyJ[A-Za-z0-9_-]++\.[A-Za-z0-9_-]++", 40, _has("eyJ")),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 1, _has("PRIVATE KEY-----")),
)


def find_secrets(text: str, rules: tuple[Rule, ...] = RULES) -> list[tuple[str, int, int]]:
    """``(rule name, start, end)`` of each match, leftmost and non-overlapping per rule, in code points."""
    found = []
    for rule in rules:
        if rule.hint(text):
            for match in re.finditer(rule.pattern, text, re.ASCII):
                if match.end(rule.group) - match.start(rule.group) >= rule.least:
                    found.append((rule.name, match.start(), match.end()))
    return found


def content_address(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes; null has the address of the empty text."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows: each distinct text of ``versions(text)``, scanned by the rule versions it has not met.

    ``ledger`` holds earlier results of this function (``blob, rules, spans``);
    append what is returned. A text that every current rule version has seen is
    not scanned again, and copies meet before they are shuffled, so a text that
    makes up much of the table costs one scan.
    """
    names = F.array(*(F.lit(rule.name) for rule in rules))
    blobs = versions.select(content_address(F.col("text")).alias("blob"), "text").dropDuplicates(["blob"])
    if ledger is None:
        blobs = blobs.withColumn("missing", names)
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_set("rules"))).alias("seen"))
        blobs = (
            blobs.join(seen, "blob", "left")
            .withColumn("missing", F.array_except(names, F.coalesce("seen", F.array().cast("array<string>"))))
            .where(F.size("missing") > 0)
        )
    by_name = {rule.name: rule for rule in rules}

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            missing = batch.column("missing")
            spans = []
            for text, todo in zip(batch.column("text"), missing, strict=True):
                todo_rules = tuple(by_name[name] for name in todo.as_py())
                found = find_secrets(text.as_py() or "", todo_rules)
                spans.append([{"rule": r, "start": s, "end": e} for r, s, e in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), missing, pa.array(spans, kind)], ["blob", "rules", "spans"]
            )

    return blobs.select("blob", "text", "missing").mapInArrow(each, LEDGER_SCHEMA)


def secrets_by_path(
    versions: DataFrame, ledger: DataFrame, key: str = "path", rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """Join the ledger's findings back to every row of ``versions(<key>, text)``.

    Returns the key and ``spans array<struct<kind,start,end>>``, by start and
    then in the order of the rules; a row without findings has an empty array.
    Findings of other rule versions are left out. Null texts count as empty,
    repeated rows repeat their result, and other columns are ignored.
    """
    order = F.create_map(*(F.lit(x) for i, rule in enumerate(rules) for x in (rule.name, i)))
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    current = (
        ledger.select("blob", F.explode("spans").alias("s"))
        .select("blob", F.struct("s.start", order[F.col("s.rule")].alias("rank"), "s.end").alias("s"))
        .where("s.rank is not null")
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set("s")).alias("found"))
    )
    spans = F.transform(
        F.coalesce("found", F.array().cast("array<struct<start:int,rank:int,end:int>>")),
        lambda s: F.struct(kinds[s["rank"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return (
        versions.select(key, content_address(F.col("text")).alias("blob"))
        .join(current, "blob", "left")
        .select(key, spans.alias("spans"))
    )
