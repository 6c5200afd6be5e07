"""Find secrets in texts with an inverted index of letter triples.

Each rule is a regular expression.  From it follow the triples of characters
that every match must contain, one set for each alternative.  The index lists
the documents that hold a triple; a document can match a rule only if it is in
all lists of one of the rule's sets.  Only such candidates are searched with
the expression itself.  Rules without a certain triple search every text.

Everything runs as built-in SQL functions.  The list of candidates is stored
and joined back, broadcast while it is small and shuffled with the texts
when it isn't.

A null text is an empty one and has no spans.  Rows with a null or repeated id
keep a row each.  An empty table gives an empty result.  Spans count characters
(code points) from 0 and end before their second number.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _parser as regex_tree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltaic.llm.sized import sized
from voltaic.operators.materialize import stage


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assigned credentials, cloud access keys and long hexadecimal strings.
#: A greedy run of hexadecimal digits is the same with or without its least length in the pattern.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Further formats with a fixed mark: signed web tokens, private key headers, chat service tokens.
MORE_RULES = (
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
MOST_ALTERNATIVES = 64
BLOCK_MATCHES = 256


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Sets of lower-case triples, of which each match holds at least one whole set.

    None if some match needs no certain triple.
    """
    ways = _literal_runs(regex_tree.parse(pattern))
    sets = [frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)) for runs in ways]
    return sorted(set(sets), key=sorted) if all(sets) else None


def _literal_runs(tree) -> list[tuple[str, ...]]:
    """For each way through an expression, the strings that must occur, in lower case."""
    ways: list[tuple[str, ...]] = [("",)]
    for kind, value in tree:
        name = str(kind)
        if name == "LITERAL":
            more = [(chr(value).lower(),)]
        elif name == "SUBPATTERN":
            more = _literal_runs(value[-1])
        elif name == "BRANCH":
            more = [way for branch in value[1] for way in _literal_runs(branch)]
        elif name == "MAX_REPEAT" and value[0] > 0:
            more = [(*way, "") for way in _literal_runs(value[2])]
        else:
            more = [("", "")]
        if len(ways) * len(more) > MOST_ALTERNATIVES:
            more = [("", "")]
        # The last run of what stands before goes on in the first of what follows.
        ways = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(ways, more)]
    return ways


def postings(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The inverted index: a row (``trigram``, ``id``) for each document that holds a triple."""
    folded = docs.select(F.col(id_col).alias("id"), F.lower(text_col).alias("folded"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("folded", t))
    return folded.select("id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of documents with the kinds of secret that their triples allow (``id``, ``kinds``)."""
    wanted = [
        (rule.kind, n, len(grams), gram)
        for rule in rules
        for n, grams in enumerate(trigram_query(rule.pattern) or [])
        for gram in sorted(grams)
    ]
    if not wanted:
        return docs.limit(0).select(F.col(id_col).alias("id"), F.array(F.lit("")).alias("kinds"))
    queries = docs.sparkSession.createDataFrame(wanted, "kind string, way int, needed int, trigram string")
    index = postings(docs, sorted({w[3] for w in wanted}), id_col, text_col)
    return (
        index.join(F.broadcast(queries), "trigram")
        .groupBy("id", "kind", "way", "needed")
        .agg(F.count_distinct("trigram").alias("held"))
        .where("held = needed")
        .groupBy("id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def find_spans(text: Column, rule: Rule, rank: int) -> Column:
    """Matches of a rule in a text as an array of (start, rank, end, kind).

    Positions are first counted within blocks of ``BLOCK_MATCHES`` matches and then
    moved by what stands before each block, so work grows with the matches and not
    with their square.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    sized = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    # Between the matches lies what a split leaves, so lengths add up to positions.
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), matches.alias("match"), sized.alias("sized"))
    kind = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"
    none = F.array().cast(kind)

    def span(start: Column, end: Column) -> Column:
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        keep = F.coalesce(F.char_length(part["sized"]) >= rule.least, F.lit(False))
        spans = F.when(keep, F.concat(seen["spans"], F.array(span(start, end)))).otherwise(seen["spans"])
        return F.struct(end.cast("long").alias("at"), spans.cast(kind).alias("spans"))

    def blocks(parts: Column) -> Column:
        first = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK_MATCHES))
        start = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))
        return F.transform(first, lambda k: F.aggregate(F.slice(parts, k, F.lit(BLOCK_MATCHES)), start, step))

    def moved(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(F.lit(0).cast("long")), lambda ends, b: F.concat(ends, F.array(F.element_at(ends, -1) + b["at"])))
        shift = lambda b, by: F.transform(b["spans"], lambda s: span(s["start"] + by, s["end"] + by))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), shift))

    found = _bound(_bound(parts, blocks), moved)
    return F.when(text.rlike(rule.pattern), found.cast(kind)).otherwise(none)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def scan(
    docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """A row for each document: ``id_col`` and ``found``, its spans by start, then in the order of the rules."""
    able = stage(candidates(docs, rules, id_col, text_col), "secret-candidates")
    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("body"))
    rows = texts.join(sized(able), F.col("doc").eqNullSafe(F.col("id")), "left")
    found = []
    for rank, rule in enumerate(rules):
        spans = find_spans(F.col("body"), rule, rank)
        if trigram_query(rule.pattern) is not None:
            allowed = F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
            spans = F.when(allowed, spans).otherwise(F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>"))
        found.append(spans)
    return rows.select(F.col("doc").alias(id_col), F.array_sort(F.concat(*found)).alias("found"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
