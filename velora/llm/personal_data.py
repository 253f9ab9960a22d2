"""Personal data in texts, by a semi-Markov conditional random field.

Four kinds are found: e-mail addresses, IP addresses, payment cards and phone
numbers. Written in full they follow fixed rules, and such spans always stand.
Around them the random field looks for loosely written ones ("name (at) host
(dot) org", phone numbers without a country code, cards with other gaps). It
scores whole candidate spans by features of the span, and a dynamic programme
over spans of bounded length chooses boundaries and kinds together.

The weights are learned from the spans that follow the rules: as they stand, and
rewritten loosely. What stays outside of them teaches what is no personal data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velora.llm.text import blocks
from velora.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Bounds of a span that the random field considers: characters, words and numbers of an address, groups of a number.
MOST_CHARS, MOST_TOKENS, MOST_GROUPS = 64, 12, 6
#: Digits of the numbers that it considers.
LEAST_DIGITS, MOST_DIGITS = 7, 19
#: Texts from which it learns, chosen by a hash of the id, and stretches of them that it learns from.
TRAINING_TEXTS, TRAINING_STRETCHES = 50_000, 2_000
TRAINING_STEPS = 150

SPANS = T.ArrayType(T.StructType().add("rank", "integer").add("start", "long").add("end", "long").add("by_rule", "boolean"))
_PA_SPANS = pa.list_(
    pa.struct([("rank", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("by_rule", pa.bool_())])
)
_EXAMPLE = pa.schema([("text", pa.string()), ("rank", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])

# Possessive repeats keep the searches linear in texts that are one long number or word.
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){12,}+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Stretches that may hold loosely written data: seven digits or more with short gaps, or a spelt-out "at".
NUMBERS = re.compile(r"(?<![A-Za-z0-9])(?:\+\x20?)?\(?[0-9](?:[\x20().\[\]/+-]{0,3}[0-9]){6,}+(?![A-Za-z0-9])")
SPELT_AT = re.compile(r"\x20?[(\[]\x20?[Aa][Tt]\x20?[)\]]\x20?|\x20@\x20")
NAME_BEFORE = re.compile(r"[A-Za-z0-9._%+-]+\Z")
HOST_AFTER = re.compile(r"[A-Za-z0-9-]+(?:(?:\.|\x20?[(\[]\x20?[Dd][Oo][Tt]\x20?[)\]]\x20?)[A-Za-z0-9-]+)+")
GOES_ON = re.compile(r"[.@-]?[^\W_]|\x20?[(\[]\x20?(?:[Dd][Oo]|[Aa])[Tt]")
TOKEN = re.compile(r"[0-9]+|[A-Za-z]+")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(span: str) -> str:
    return re.sub("[^0-9]+", "", span)


def _in_byte(number: str) -> bool:
    return len(number.lstrip("0")) < 4 and int(number.lstrip("0") or 0) < 256


def spans_by_rule(text: str) -> list[tuple[int, int, int]]:
    """(rank of the kind, start, end) of data written in full, by kind, then start."""
    found, last = [], 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            found.append((0, start, m.end()))
            last = m.end()
    found += [(1, *m.span()) for m in IP.finditer(text) if all(map(_in_byte, m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = _digits(m[0])
        if len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *m.span()))
    found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Where loosely written data may stand."""
    yield from (m.span() for m in NUMBERS.finditer(text))
    for m in SPELT_AT.finditer(text):
        name = NAME_BEFORE.search(text[max(0, m.start() - MOST_CHARS // 2) : m.start()])
        host = HOST_AFTER.match(text[m.end() : m.end() + MOST_CHARS // 2])
        if name and host:
            yield m.start() - len(name[0]), m.end() + host.end()


def describe(text: str, start: int, end: int) -> list[float]:
    """Features of a whole span and its surroundings."""
    span, before = text[start:end], text[max(0, start - 16) : start].lower()
    digits, groups = _digits(span), re.findall("[0-9]+", span)
    sizes = [len(g) for g in groups]
    letters = re.search("[A-Za-z]", span) is not None
    gaps = re.split("[0-9]+", span)[1:-1]
    card = not letters and 13 <= len(digits) <= 19
    at = SPELT_AT.search(span)
    return [
        1.0,
        letters,
        not letters and len(digits) < 10,
        not letters and 10 <= len(digits) <= 12,
        card and passes_luhn(digits),
        card and not passes_luhn(digits),
        span[0] == "+",
        "(" in span and not letters,
        not letters and len(groups) == 1,
        not letters and sizes[-2:] == [3, 4],
        not letters and len(groups) == 3 and sizes == [3, 3, 4],
        len(groups) > 2 and set(sizes) == {4},
        not letters and len(groups) == 4 and all("." in g for g in gaps) and all(map(_in_byte, groups)),
        at is not None,
        at is not None and HOST_AFTER.fullmatch(span, at.end()) is not None,
        start > 0 and (text[start - 1].isalnum() or text[start - 1] in "+(._%-@"),
        GOES_ON.match(text, end) is not None,
        re.search("phone|tel|call|fax|mobil", before) is not None,
        re.search("card|visa|credit", before) is not None,
    ]


def candidates(text: str, low: int, high: int) -> tuple[int, list[tuple[int, int, int, int]]]:
    """The number of tokens in a stretch, and its spans (first token, token after, start, end)."""
    tokens = [m.span() for m in TOKEN.finditer(text, low, high)]
    if re.search("[A-Za-z]", text[low:high]):
        return len(tokens), _address_spans(tokens)
    found = []
    for i, (start, _) in enumerate(tokens):
        if start > low and text[start - 1] == "(":
            start -= 1
        if i == 0:
            start = low
        digits = 0
        for j in range(i, min(i + MOST_GROUPS, len(tokens))):
            digits += tokens[j][1] - tokens[j][0]
            if digits > MOST_DIGITS or tokens[j][1] - start > MOST_CHARS:
                break
            if digits >= LEAST_DIGITS:
                found.append((i, j + 1, start, tokens[j][1]))
    return len(tokens), found


def _address_spans(tokens: list[tuple[int, int]]) -> list[tuple[int, int, int, int]]:
    return [
        (i, j, tokens[i][0], tokens[j - 1][1])
        for i in range(len(tokens))
        for j in range(i + 3, min(i + MOST_TOKENS, len(tokens)) + 1)
        if tokens[j - 1][1] - tokens[i][0] <= MOST_CHARS
    ]


@dataclass(frozen=True)
class EntityModel:
    """Weights of the random field, a column per kind."""

    weights: np.ndarray

    def find(self, text: str) -> list[tuple[int, int, int, bool]]:
        """(rank of the kind, start, end, found by rule) of all personal data, by kind, then start."""
        fixed = spans_by_rule(text)
        found = {(*span, True) for span in fixed}
        if self.weights.any():
            taken = sorted((start, end) for _, start, end in fixed)
            ends = np.maximum.accumulate([end for _, end in taken] or [0])
            starts = np.array([start for start, _ in taken] or [len(text)])
            for low, high in stretches(text):
                count, spans = candidates(text, low, high)
                if not spans:
                    continue
                # spans that cross one found by rule are no candidates
                place = np.searchsorted(starts, [end for *_, end in spans], "left") - 1
                free = [s for s, k in zip(spans, place) if k < 0 or ends[k] <= s[2]]
                found |= {(*span, False) for span in self._decode(text, count, free)}
        return sorted(found)

    def _decode(self, text: str, count: int, spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int]]:
        """The set of spans that don't overlap, with their kinds, whose scores sum highest."""
        if not spans:
            return []
        scores = np.array([describe(text, start, end) for *_, start, end in spans], float) @ self.weights
        ending: dict[int, list[int]] = {}
        for k, (_, j, *_) in enumerate(spans):
            ending.setdefault(j, []).append(k)
        best, choice = np.zeros(count + 1), [-1] * (count + 1)
        for j in range(1, count + 1):
            best[j] = best[j - 1]
            for k in ending.get(j, ()):
                total = best[spans[k][0]] + scores[k].max()
                if total > best[j] + 1e-9:
                    best[j], choice[j] = total, k
        chosen, j = [], count
        while j > 0:
            if (k := choice[j]) < 0:
                j -= 1
            else:
                chosen.append((int(scores[k].argmax()), *spans[k][2:]))
                j = spans[k][0]
        return chosen


def loosely_written(kind: int, span: str) -> list[tuple[str, bool]]:
    """Other ways to write a span, and numbers like it that are no personal data (False)."""
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    if kind == 0:
        name, host = span.split("@")
        return [(f"{name} (at) {host.replace('.', ' (dot) ')}", True), (f"{name}[at]{host}", True), (f"{name} @ {host}", True)]
    if kind == 1:
        return [("[.]".join(groups), True), (" . ".join(groups), True), ("-".join(groups), False)]
    if kind == 2:
        fours = [digits[k : k + 4] for k in range(0, len(digits), 4)]
        return [(".".join(fours), True), ("  ".join(fours), True), (digits[:-1] + str((int(digits[-1]) + 1) % 10), False)]
    area, first, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return [
        (f"({area}) {first}-{last}", True), (f"{area}-{first}-{last}", True), (f"{area}.{first}.{last}", True),
        # a count, a date with an hour, and a fraction
        (digits[-10:], False), (f"20{area[:2]}-0{first[0]}-1{last[0]} 10", False), (f"{first}.{last}{area}", False),
    ]


def _examples(batches):
    """Stretches with their surroundings: spans that follow the rules, and numbers that don't (rank -1)."""
    for block in blocks(batches):
        rows = []
        for text in block.column("text").to_pylist():
            spans = spans_by_rule(text)
            crossed = [s for s in stretches(text) if not any(a < s[1] and s[0] < b for _, a, b in spans)]
            for rank, start, end in [*spans, *((-1, *s) for s in crossed)]:
                if end - start <= MOST_CHARS:
                    low = max(0, start - 20)
                    rows.append((text[low : end + 20], rank, start - low, end - low))
        yield pa.RecordBatch.from_pylist([dict(zip(_EXAMPLE.names, r)) for r in rows], _EXAMPLE)


def train(examples: list[tuple[str, int, int, int]]) -> np.ndarray:
    """Weights that make the known spans of the examples (text, rank or -1, start, end) likeliest."""
    written = []
    for text, rank, start, end in examples:
        written.append((text, rank, start, end))
        if rank >= 0:
            for other, personal in loosely_written(rank, text[start:end]):
                written.append((text[:start] + other + text[end:], rank if personal else -1, start, start + len(other)))
    rows, known = [], []
    for n, (text, rank, start, end) in enumerate(written):
        for low, high in [(start, end)] if rank >= 0 else stretches(text):
            _, spans = candidates(text, low, high)
            rows += [(n, i, j, *describe(text, a, b)) for i, j, a, b in spans]
            known += [rank if (a, b) == (start, end) else -1 for _, _, a, b in spans]
    weights = np.zeros((len(describe("0", 0, 1)), len(KINDS)))
    if not rows or max(known) < 0:
        return weights
    table = np.array(rows, float)
    (example, first, after), features = table[:, :3].astype(int).T, table[:, 3:]
    target = np.array(known)[:, None] == np.arange(len(KINDS))
    length = int(after.max())
    ending, starting = ([np.flatnonzero(x == j) for j in range(length + 1)] for x in (after, first))
    size = np.zeros_like(weights)
    for _ in range(TRAINING_STEPS):
        scores = features @ weights
        spans = np.logaddexp.reduce(scores, axis=1)
        forward, backward = np.zeros((2, len(written), length + 1))
        for j in range(1, length + 1):
            forward[:, j] = forward[:, j - 1]
            k = ending[j]
            np.logaddexp.at(forward[:, j], example[k], forward[example[k], first[k]] + spans[k])
        for i in range(length - 1, -1, -1):
            backward[:, i] = backward[:, i + 1]
            k = starting[i]
            np.logaddexp.at(backward[:, i], example[k], backward[example[k], after[k]] + spans[k])
        outside = forward[example, first] + backward[example, after] - forward[example, length]
        slope = features.T @ (target - np.exp(outside[:, None] + scores)) / len(written) - 1e-4 * weights
        size += slope**2
        weights += 0.5 * slope / (np.sqrt(size) + 1e-9)
    return weights


def fit_entities(docs: DataFrame, training_texts: int = TRAINING_TEXTS) -> EntityModel:
    """Learn from about ``training_texts`` texts of ``docs`` (doc_id, text).

    Without any span that follows the rules nothing is learned, and only such
    spans are found.
    """
    share = min(1.0, training_texts / max(1, docs.count()))
    sample = docs.where("text IS NOT NULL").where(
        F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))
    )
    found = (
        sample.select(F.col("text").cast("string").alias("text"))
        .mapInArrow(_examples, "text string, rank int, start int, end int")
        .distinct()
        .orderBy(F.xxhash64("text", "start"), "text", "rank", "start")
        .limit(TRAINING_STRETCHES)
    )
    return EntityModel(train([tuple(r) for r in found.collect()]))


def find_personal_data(docs: DataFrame, model: EntityModel) -> DataFrame:
    """``docs`` with ``personal``: spans (rank, start, end, by_rule) in code points, by kind, then start.

    ``rank`` is the place of the kind in ``KINDS``. A NULL or empty text has no
    spans; a column named ``personal`` is replaced and all others pass through.
    """
    held = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("personal")

    def run(batches):
        names = ("rank", "start", "end", "by_rule")
        for block in blocks(batches):
            spans = [[dict(zip(names, s)) for s in held.value.find(t or "")] for t in block.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*block.columns, pa.array(spans, _PA_SPANS)], [*block.schema.names, "personal"]
            )

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields]).add("personal", SPANS))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the spans found by rule, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = find_personal_data(docs, fit_entities(docs)).withColumn("ruled", F.filter("personal", lambda s: s["by_rule"]))
    return found.select(
        "doc_id",
        *[
            F.size(F.filter("ruled.rank", F.lit(rank).eqNullSafe)).cast("long").alias(f"n_{kind}")
            for rank, kind in enumerate(KINDS)
        ],
        F.sha2(spans_text(F.col("ruled")), 256).alias("base_sha256"),
        spans_text(F.col("personal")).alias("spans"),
    )
