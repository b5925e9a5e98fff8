"""Find secrets in documents with a trigram inverted index and regular expressions.

A rule's pattern implies a Boolean query over trigrams that any match must
contain. One scan of the documents posts (trigram, document) for the trigrams
that the queries name; the postings of a document are intersected, and a
pattern runs only over documents that satisfy its query. A pattern without
mandatory trigrams, such as a run of hexadecimal digits, scans every document.

Everything is a built-in function. Postings meet in partial aggregation before
they are shuffled, so a document ships at most one row per input partition.

Null texts count as empty. Repeated ids may share postings, which only adds
candidates. Rows with a null id are always scanned. Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Callable
from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierline.llm.storage import store
from tierline.sources.tables import read_input

REDACTED = "[REDACTED]"
MAX_ALTERNATIVES = 64
# Matches whose places are added up at once.
BLOCK = 256
REDACTION_ORDER = ("private_key", "assign", "web_token", "code_host", "access", "hex")


class Rule(NamedTuple):
    """``secret`` is the group that holds the secret, at the end of the match; shorter ones are dropped."""

    kind: str
    pattern: str
    secret: int = 0
    least: int = 1


# What may stand between the lines of a key: line breaks, also escaped ones, and
# the signs of quotes, comments and code.
BETWEEN = r"(?:\\[nr]|[\x00-,./:-@\[-`{-\x7f]|-(?!----))*+"
# A key from its first line to its last. Where the last line is missing, the key
# ends with its base64 text. Possessive repeats keep long keys off Java's stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    rf"(?:{BETWEEN}(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/]{{16,}}+={{0,2}}+))*+"
    rf"(?:(?:{BETWEEN}[A-Za-z0-9+/]++)?+{BETWEEN}-----END [A-Z ]*PRIVATE KEY-----"
    rf"|{BETWEEN}[A-Za-z0-9+/]++={{1,2}}+"
    r"|(?:\s|\\[nr])*+(?:(?<=[\r\n])|(?<=\\[nr]))[A-Za-z0-9+/]++(?=[\x20\t]*+(?:[\r\n\\]|$)))?+")

BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RULES = BASE_RULES + (
    Rule("private_key", PRIVATE_KEY),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def exact_strings(items) -> set[str] | None:
    """All strings that a small parsed pattern matches, or None if too many."""
    found = {""}
    for kind, value in items:
        if kind is op.LITERAL:
            part = {chr(value).lower()}
        elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
            part = {chr(v).lower() for _, v in value}
        elif kind is op.SUBPATTERN:
            part = exact_strings(value[-1])
        elif kind is op.BRANCH:
            branches = [exact_strings(branch) for branch in value[1]]
            part = None if None in branches else set().union(*branches)
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            inner = exact_strings(value[2])
            part = None if inner is None else {"", *inner}
        else:
            part = None
        if part is None or len(found) * len(part) > MAX_ALTERNATIVES:
            return None
        found = {a + b for a in found for b in part}
    return found


def trigram_query(pattern: str) -> list[list[list[str]]]:
    """Trigrams of every match in lower case: all of any alternative of each part.

    An empty list means that the pattern has no mandatory trigrams.
    """
    parts, run = [], {""}
    for item in [*parser.parse(pattern), None]:
        exact = exact_strings([item]) if item else None
        longer = None if exact is None else {a + b for a in run for b in exact}
        if longer is not None and len(longer) <= MAX_ALTERNATIVES:
            run = longer
            continue
        if min(map(len, run)) >= 3:
            parts.append([sorted({s[i:i + 3] for i in range(len(s) - 2)}) for s in sorted(run)])
        run = {""} if exact is None else exact
        if item and exact is None and item[0] is op.SUBPATTERN:
            parts += trigram_query_of(item[1][-1])
    return parts


def trigram_query_of(items) -> list[list[list[str]]]:
    """The query of a group that is matched once, from its own exact parts."""
    exact = exact_strings(items)
    if exact is None or min(map(len, exact)) < 3:
        return []
    return [[sorted({s[i:i + 3] for i in range(len(s) - 2)}) for s in sorted(exact)]]


def post(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: one row for each of ``trigrams`` that a document has."""
    lowered = docs.select("doc_id", F.lower("text").alias("lowered"))
    present = [F.when(F.col("lowered").contains(t), F.lit(t)) for t in trigrams]
    return lowered.select("doc_id", F.explode(F.array_compact(F.array(*present))).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """For each document the kinds whose trigram query its postings satisfy."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for part in query for a in part for t in a})
    posted = post(docs, trigrams).groupBy("doc_id").agg(F.collect_set("trigram").alias("posted"))

    def holds(query: list[list[list[str]]]) -> Column:
        every = F.lit(True)
        for part in query:
            some = F.lit(False)
            for alternative in part:
                some = some | (F.size(F.array_except(F.array(*map(F.lit, alternative)), "posted")) == 0)
            every = every & some
        return every
    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items() if q]))
    return posted.select("doc_id", kinds.alias("_kinds")).where(F.size("_kinds") > 0)


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, where the value is computed once however often it is used."""
    return F.get(F.transform(F.array(value), then), 0)


def sums_before(numbers: Column) -> Column:
    """For each number of a list the sum of all before it.

    A list that grows is copied at each step, so sums are taken in blocks, whose own
    sums give where each block starts.
    """
    def sums(values: Column, first: Column) -> Column:
        return F.aggregate(values, F.array(first), lambda done, n: F.array_append(done, F.element_at(done, -1) + n))

    def join(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b))
        return let(sums(totals, F.lit(0)), lambda starts: F.flatten(F.transform(
            blocks, lambda block, i: F.slice(sums(block, F.get(starts, i)), 1, F.size(block)))))
    last = ((F.size(numbers) - 1) / BLOCK).cast("int")
    return let(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(numbers, i * BLOCK + 1, BLOCK)), join)


def matches(text: Column, rule: Rule) -> Column:
    """Each match of a rule with the text before it, and at last the text after all."""
    pattern = F.lit(rule.pattern)
    return F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.secret).alias("secret"))


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Matches from left to right, with code point offsets.

    The text between matches gives their places, as built-in functions return
    the matched strings only.
    """
    def place(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda p: F.char_length(p["before"]) + F.coalesce(F.char_length(p["match"]), F.lit(0)))
        return let(let(lengths, sums_before), lambda at: F.transform(pieces, lambda p, i: F.when(
            F.char_length(p["secret"]) >= rule.least, F.struct(
                (F.get(at, i) + F.char_length(p["before"])).alias("start"), F.lit(order).alias("rank"),
                F.lit(rule.kind).alias("kind"),
                (F.get(at, i) + F.char_length(p["before"]) + F.char_length(p["match"])).alias("end"),
                p["secret"].alias("secret")))))
    return F.when(text.rlike(rule.pattern), F.array_compact(let(matches(text, rule), place)))


def with_kinds(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Each document as struct ``row``, with its ``text`` and the ``kinds`` to verify."""
    kinds = store(candidates(docs, rules), "candidates")
    whole = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return whole.join(kinds, "doc_id", "left")


def is_candidate(rule: Rule) -> Column:
    if not trigram_query(rule.pattern):
        return F.lit(True)
    return F.col("doc_id").isNull() | F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets`` to documents (doc_id, text): spans by start, then rule.

    A column of that name is replaced.
    """
    found = [F.when(is_candidate(rule), spans(F.col("text"), rule, order)) for order, rule in enumerate(rules)]
    every = F.sort_array(F.flatten(F.array_compact(F.array(*found))))
    return with_kinds(docs, rules).select(F.col("row").withField("secrets", every).alias("row")).select("row.*")


def without_secrets(text: Column, rule: Rule) -> Column:
    """``text`` with the secrets of one rule replaced."""
    def clean(piece: Column) -> Column:
        match = F.coalesce(piece["match"], F.lit(""))
        name = F.left(match, F.char_length(match) - F.char_length(piece["secret"]))
        is_secret = F.char_length(piece["secret"]) >= rule.least
        return F.concat(piece["before"], F.when(is_secret, F.concat(name, F.lit(REDACTED))).otherwise(match))
    return F.when(is_candidate(rule) & text.rlike(rule.pattern),
                  F.array_join(F.transform(matches(text, rule), clean), "")).otherwise(text)


def replacing(rule: Rule) -> Callable[[Column], Column]:
    return lambda text: without_secrets(text, rule)


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Replace the secrets that the rules find in the texts; columns stay as they are.

    Rules work one after the other in ``REDACTION_ORDER``, so that a secret goes as a
    whole before a narrower rule can take a part of it.
    """
    text = F.col("text")
    for rule in sorted(rules, key=lambda r: (*REDACTION_ORDER, r.kind).index(r.kind)):
        text = let(text, replacing(rule))
    kept = F.when(F.col("row")["text"].isNotNull(), text)
    return with_kinds(docs, rules).select(F.col("row").withField("text", kept).alias("row")).select("row.*")


def listed(found: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of all documents: counts and spans, one row per document."""
    found = find_secrets(read_input(spark, data_dir, "documents").select("doc_id", "text"))
    base = [rule.kind for rule in BASE_RULES]

    def of(kinds: list[str]) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *[F.size(of([k])).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(listed(of(base)), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))
