"""Secret scan: credentials and keys in texts, found by regular expressions.

A trigram index saves most texts from most expressions.  From each rule's
expression follow groups of strings of which a match must hold one each; their
trigrams are looked up in postings (trigram, document), and only documents that have
them are searched for the rule.  Rules without such strings are tried on all texts.
"""

from __future__ import annotations

import re._parser as regex
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorlake.llm.storage import Scratch

MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret; group ``group`` of a match has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
         2, 8),
    Rule("access", "AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", "[0-9a-f]{32,}"),
)
# A private key runs to its END line.  Where that is missing, it runs over the headers of an
# encrypted key, long runs of base64 and lines of nothing else.  Line breaks may be escaped.
# Possessive repeats keep the search of long texts from nesting.
_KEY_BREAK = r"(?:\r?\n|(?:\\r)?\\n)"
_KEY_TO_END = r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
_KEY_LINES = (rf"(?:{_KEY_BREAK}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
              r"(?:(?:\s|\\[rn])*+[A-Za-z0-9+/]{40,}+={0,2}"
              rf"|{_KEY_BREAK}[ \t]*+[A-Za-z0-9+/]++={{0,2}}(?![ \t]*+[^\s\\\"']))*+")
# Published forms of tokens that services issue.
MORE_RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[baprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", "AIza[0-9A-Za-z_-]{35}"),
    Rule("stripe", "[sr]k_live_[0-9A-Za-z]{16,}"),
    Rule("jwt", "eyJ[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]+"),
    Rule("private_key", f"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_KEY_TO_END}|{_KEY_LINES})"),
)
RULES = BASE_RULES + MORE_RULES


def required(pattern: str) -> list[set[str]]:
    """Groups of lower-case strings; every match holds at least one of each group."""
    groups: list[set[str]] = []
    run = {""}

    def flush() -> None:
        nonlocal run
        if min(map(len, run)) >= 3:
            groups.append(run)
        run = {""}

    def strings(items: Sequence) -> set[str] | None:
        """All strings that the items match, or None if these are many."""
        found = {""}
        for kind, value in items:
            if kind is regex.LITERAL:
                own = {chr(value).lower()}
            elif kind is regex.IN and all(x[0] is regex.LITERAL for x in value):
                own = {chr(x[1]).lower() for x in value}
            elif kind is regex.SUBPATTERN:
                own = strings(value[3])
            elif kind is regex.BRANCH:
                each = [strings(x) for x in value[1]]
                own = None if None in each else set().union(*each)
            elif kind is regex.MAX_REPEAT and value[:2] == (0, 1):
                own = strings(value[2])
                own = None if own is None else own | {""}
            else:
                own = None
            if own is None or len(found) * len(own) > MOST_STRINGS:
                return None
            found = {a + b for a, b in product(found, own)}
        return found

    for item in regex.parse(pattern):
        own = strings([item])
        if own is None or len(run) * len(own) > MOST_STRINGS:
            flush()
            own = own or {""}
        run = {a + b for a, b in product(run, own)}
    flush()
    return groups


def trigrams(text: str) -> set[str]:
    return {text[i:i + 3] for i in range(len(text) - 2)}


def postings(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Inverted index (trigram, row_key) of the trigrams that the rules ask for."""
    wanted = sorted({t for rule in rules for group in required(rule.pattern) for x in group for t in trigrams(x)})
    lower = docs.select("row_key", F.lower("text").alias("lower"))
    present = F.array_compact(F.array(*[F.when(F.col("lower").contains(t), F.lit(t)) for t in wanted]))
    return lower.select(F.explode(present).alias("trigram"), "row_key")


def candidates(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Documents (row_key, kinds) and the rules whose trigrams they have."""
    def has(group: set[str]) -> Column:
        options = [F.forall(F.array(*map(F.lit, sorted(trigrams(x)))), lambda t: F.array_contains("trigrams", t))
                   for x in sorted(group)]
        return F.exists(F.array(*options), lambda x: x)

    kinds = []
    for rule in rules:
        if groups := required(rule.pattern):
            needs = F.forall(F.array(*map(has, groups)), lambda x: x)
            kinds.append(F.when(needs, F.lit(rule.kind)))
    lists = index.groupBy("row_key").agg(F.collect_set("trigram").alias("trigrams"))
    return (lists.select("row_key", F.array_compact(F.array(*kinds)).alias("kinds"))
            .where(F.size("kinds") > 0))


def spans(text: Column, rule: Rule, place: int) -> Column:
    """Matches of a rule from left to right, as (start, place, end, kind) in characters."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    kind = "struct<start:bigint,place:int,end:bigint,kind:string>"
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{kind}>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["before"])
        end = begin + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(place).alias("place"), end.alias("end"),
                        F.lit(rule.kind).alias("kind")).cast(kind)
        kept = F.length(part["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(kept, F.array_append(state["found"], span))
                        .otherwise(state["found"]).alias("found"))

    return F.aggregate(parts, start, step, lambda state: state["found"])


def scan(spark: SparkSession, docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``secrets`` to documents (text): all matches by start, then rule.

    A null or empty text has none.  Other columns are kept; ids may be null or repeated.
    """
    scratch = Scratch(spark, "secrets")
    rows = scratch.keyed(docs, "documents")
    index = scratch.table(postings(rows, rules), "postings")
    chosen = candidates(index, rules).withColumnRenamed("kinds", "rule_kinds")
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<start:bigint,place:int,end:bigint,kind:string>>")
    found = []
    for place, rule in enumerate(rules):
        if required(rule.pattern):
            found.append(F.when(F.array_contains("rule_kinds", rule.kind), spans(text, rule, place)).otherwise(none))
        else:
            found.append(F.when(text.rlike(rule.pattern), spans(text, rule, place)).otherwise(none))
    joined = rows.join(chosen, "row_key", "left")
    return joined.withColumn("secrets", F.array_sort(F.concat(*found))).drop("row_key", "rule_kinds")


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))


def masked(text: Column, found: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced; overlapping ones count as one."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        new = F.when(span["start"] >= state["at"], F.concat(state["text"], gap, F.lit(mark))).otherwise(state["text"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("text"))

    def end(state: Column) -> Column:
        return F.concat(state["text"], F.substring(text, (state["at"] + 1).cast("int"), F.lit(2**31 - 1)))

    return F.when(F.size(found) > 0, F.aggregate(found, start, step, end)).otherwise(text)
