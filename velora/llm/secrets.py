"""Secret scans through a trigram inverted index.

A rule is a regular expression. From it follows a Boolean query over trigrams
that every match must hold. Postings (trigram, document) answer the queries;
only the documents that remain are verified with the expressions. Rules without
mandatory trigrams scan every text. All work is done by built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as nodes
from re import _parser as patterns

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velora.llm.text import free_names
from velora.sources.tables import read_table

#: Strings or alternatives that a trigram query spells out.
MOST_STRINGS = 64
SPANS = "array<struct<start:bigint,rank:int,end:bigint,kind:string>>"
#: Matches that are folded into one list, which is copied for each of them; longer lists are put together from these.
FOLDED = 500


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the group that must have ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Credentials in assignments, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
#: Private key blocks, code-hosting tokens and signed web tokens.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("host_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _joined(heads: set[str], tails: set[str] | None) -> set[str] | None:
    if tails is None or len(heads) * len(tails) > MOST_STRINGS:
        return None
    return {a + b for a, b in product(heads, tails)}


def _strings(parsed) -> set[str] | None:
    """Every string that the pattern matches, or None if there are too many."""
    found: set[str] | None = {""}
    for op, value in parsed:
        if op is nodes.LITERAL:
            here = {chr(value)}
        elif op is nodes.IN and all(kind is nodes.LITERAL for kind, _ in value):
            here = {chr(c) for _, c in value}
        elif op is nodes.SUBPATTERN:
            here = _strings(value[3])
        elif op is nodes.BRANCH:
            each = [_strings(b) for b in value[1]]
            here = None if None in each else set().union(*each)
        elif op is nodes.MAX_REPEAT and value[1] <= 3 and (once := _strings(value[2])) is not None:
            here = {"".join(x) for n in range(value[0], value[1] + 1) for x in product(once, repeat=n)}
        else:
            here = None
        found = _joined(found, here)
        if found is None:
            return None
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives, one of which holds in every match: sets of lower-case trigrams.

    The list is empty if no trigram is mandatory.
    """
    clauses: list[set[frozenset[str]]] = []

    def close(run: set[str]) -> None:
        clause = {frozenset(s.lower()[k : k + 3] for k in range(len(s) - 2)) for s in run}
        if all(clause):
            clauses.append(clause)

    run = {""}
    for node in patterns.parse(pattern):
        longer = _joined(run, _strings([node]))
        if longer is None:
            close(run)
            run = _strings([node]) or {""}
        else:
            run = longer
    close(run)
    terms = {frozenset()}
    for clause in clauses:
        if len(terms) * len(clause) <= MOST_STRINGS:
            terms = {a | b for a, b in product(terms, clause)}
    return sorted((t for t in terms if t and not any(o < t for o in terms)), key=sorted)


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: (trigram, doc_id) for each of the trigrams that a text holds in any case."""
    held = F.transform(
        F.array(F.lower("text")),
        lambda text: F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(text, t)),
    )
    return docs.select("doc_id", F.explode(held[0]).alias("trigram"))


def candidate_rules(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """(doc_id, kinds): the rules whose queries the document's postings satisfy."""
    terms = [(kind, sorted(term)) for kind, query in queries.items() for term in query]
    met = postings.distinct().groupBy("doc_id").agg(
        *[
            (F.count_if(F.col("trigram").isin(term)) == len(term)).alias(f"term_{k}")
            for k, (_, term) in enumerate(terms)
        ]
    )
    kinds = [
        F.when(reduce(Column.__or__, [F.col(f"term_{k}") for k, (of, _) in enumerate(terms) if of == kind]), F.lit(kind))
        for kind in queries
    ]
    return met.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _folded(items: Column, k: Column) -> Column:
    return F.slice(items, k * FOLDED + 1, F.lit(FOLDED))


def _folds(items: Column) -> Column:
    return F.sequence(F.lit(0), F.floor(F.size(items) / FOLDED).cast("int"))


def _spans(rule: Rule, rank: int) -> Column:
    """All matches of a rule in ``text`` that are long enough, as (start, rank, end, kind) in code points."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", rule.pattern, -1).alias("gap"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.length(part["hit"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind")
        )
        spans = F.when(F.length(part["value"]) >= rule.least, F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), F.coalesce(spans, state["spans"]).alias("spans"))

    def fold(parts: Column) -> Column:
        def add(state: Column, k: Column) -> Column:
            start = F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("spans"))
            return _once(
                F.aggregate(_folded(parts, k), start, step),
                lambda done: F.struct(
                    done["at"].alias("at"), F.concat(state["spans"], F.array(done["spans"])).alias("spans")
                ),
            )

        start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPANS}>").alias("spans"))
        return F.aggregate(_folds(parts), start, add, lambda s: F.flatten(s["spans"]))

    return F.when(F.rlike("text", pattern), _once(parts, fold))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``docs`` with ``secrets``: spans (start, rank, end, kind) in code points, sorted by start, then rule.

    ``docs`` needs ``doc_id`` and ``text``; other columns pass through, except
    one named ``secrets``, which is replaced. A NULL or empty text has none.
    Rows without a doc_id cannot be indexed and are scanned in full.
    """
    docs = docs.drop("secrets")
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for term in query for t in term})
    indexed, met = free_names(docs, "indexed_id", "met_kinds")
    found = docs.select("*")
    if trigrams:
        kinds = candidate_rules(
            trigram_postings(docs.where("doc_id IS NOT NULL AND text IS NOT NULL"), trigrams), queries
        ).withColumnsRenamed({"doc_id": indexed, "kinds": met})
        found = docs.join(kinds, docs["doc_id"] == kinds[indexed], "left")
    every = []
    for rank, rule in enumerate(rules):
        spans = _spans(rule, rank)
        if rule.kind in queries:
            spans = F.when(F.col("doc_id").isNull() | F.array_contains(met, rule.kind), spans)
        every.append(F.coalesce(spans, F.array().cast(SPANS)))
    return found.withColumn("secrets", F.array_sort(F.concat(*every))).drop(indexed, met)


def redact_secrets(found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every span of ``secrets`` in ``text`` by the mask and drop the column."""

    def cut(state: Column, k: Column) -> Column:
        """Mask the next spans within the stretch of text that holds them."""
        spans, base = _folded(F.col("secrets"), k), state["at"]
        last = F.greatest(base, F.array_max(F.transform(spans, lambda s: s["end"])))

        def mask_stretch(stretch: Column) -> Column:
            def step(inner: Column, span: Column) -> Column:
                gap = F.substring(stretch, (inner["at"] - base + 1).cast("int"), (span["start"] - inner["at"]).cast("int"))
                longer = F.concat(inner["parts"], F.array(gap, F.lit(mask)))
                return F.struct(
                    F.greatest(inner["at"], span["end"]).alias("at"),
                    F.when(span["start"] >= inner["at"], longer).otherwise(inner["parts"]).alias("parts"),
                )

            start = F.struct(base.alias("at"), F.array().cast("array<string>").alias("parts"))
            return F.aggregate(spans, start, step, lambda s: F.array_join(s["parts"], ""))

        stretch = F.substring("text", (base + 1).cast("int"), (last - base).cast("int"))
        return F.struct(
            last.alias("at"), F.concat(state["parts"], F.array(_once(stretch, mask_stretch))).alias("parts")
        )

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    masked = F.aggregate(
        _folds(F.col("secrets")),
        start,
        cut,
        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring("text", (s["at"] + 1).cast("int"), F.lit(2**31 - 1))),
    )
    return found.withColumn("text", F.when(F.size("secrets") > 0, masked).otherwise(F.col("text"))).drop("secrets")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[
            F.size(F.filter("secrets.rank", F.lit(rank).eqNullSafe)).cast("long").alias(f"n_{rule.kind}")
            for rank, rule in enumerate(BASE_RULES)
        ],
        F.sha2(spans_text(base), 256).alias("base_sha256"),
        spans_text(F.col("secrets")).alias("spans"),
    )
