"""Fields that determine other fields apart from few exceptions.

Few sets of fields are counted row by row. How often each single value occurs
rules out sets with too few different values. A set that misses its goal by
enough rules out all its parts, so the largest open sets are tried in turn with
the smallest ones.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A value in more than one of so many rows is counted before the shuffle, so that its rows don't meet in one task.
FREQUENT_SHARE = 1000
#: Values that a task compares at most (about), so that its memory doesn't grow with the table.
VALUES_PER_TASK = 1_000_000


class _Values:
    """How often the values of each field occur, and in how many rows fields are present together."""

    def __init__(self, hashed: DataFrame):
        fields = hashed.columns
        present = hashed.groupBy(*[F.col(c).isNotNull().alias(c) for c in fields]).agg(F.count(F.lit(1)).alias("rows"))
        self._present = [({c for c in fields if r[c]}, r["rows"]) for r in present.collect()]
        limit = self.rows_with(()) / FREQUENT_SHARE
        one_each = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in fields])
        occurrences = (
            hashed.select(F.inline(one_each))
            .where("value IS NOT NULL")
            .groupBy("field", "value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("field", "rows")
            .agg(F.count(F.lit(1)).alias("values"), F.collect_list(F.when(F.col("rows") > limit, F.col("value"))).alias("frequent"))
        )
        self._counts: dict[str, list[tuple[int, int]]] = {c: [] for c in fields}
        self.frequent: dict[str, list[int]] = {c: [] for c in fields}
        for r in occurrences.collect():
            self._counts[r["field"]].append((r["rows"], r["values"]))
            self.frequent[r["field"]] += r["frequent"]
        self.distinct = {c: sum(values for _, values in counts) for c, counts in self._counts.items()}

    def rows_with(self, fields) -> int:
        """Rows in which all the fields are present."""
        return sum(rows for there, rows in self._present if there.issuperset(fields))

    def most_agreeing(self, determinant: frozenset[str], dependent: str) -> int:
        """No more rows can agree than hold the most frequent values of ``dependent``, one for each group."""
        groups, agreeing = reduce(lambda n, c: n * self.distinct[c], determinant, 1), 0
        for rows, values in sorted(self._counts[dependent], reverse=True):
            agreeing += rows * min(values, groups)
            groups -= min(values, groups)
        return agreeing


def violations(hashed: DataFrame, pairs: list[tuple[frozenset[str], str]], values: _Values) -> dict[int, int]:
    """For each (determinant, dependent) pair, the rows to remove until it holds.

    A row is sent once for all determinants that share their field with the most
    values, to the task that has this value. Rows with a frequent value are
    counted before they are sent.
    """
    meeting: dict[str, list[int]] = {}
    for k, (determinant, _) in enumerate(pairs):
        meeting.setdefault(max(sorted(determinant), key=values.distinct.get), []).append(k)

    def tests(numbers: list[int], also: str = "true") -> list[Column]:
        out = []
        for k in numbers:
            determinant, dependent = sorted(pairs[k][0]), pairs[k][1]
            present = " AND ".join(f"`{c}` IS NOT NULL" for c in (*determinant, dependent))
            of = F.struct(
                F.lit(k).alias("pair"), F.xxhash64(*determinant).alias("determinant"), F.col(dependent).alias("dependent")
            )
            out.append(F.when(F.expr(f"{present} AND {also}"), of))
        return out

    def removed(rows: DataFrame, *place: str) -> DataFrame:
        return (
            rows.groupBy(*place, "pair", "determinant", "dependent")
            .agg(F.count(F.lit(1)).alias("rows"))
            .groupBy(*place, "pair", "determinant")
            .agg((F.sum("rows") - F.max("rows")).alias("violating"))
            .select("pair", "violating")
        )

    often = {field: F.col(field).isin(values.frequent[field]) for field in meeting}
    marked = hashed.withColumns({f"often_{field}": is_often for field, is_often in often.items()})
    crowded = [test for field, numbers in meeting.items() for test in tests(numbers, f"`often_{field}`")]
    parts = [removed(marked.select(F.inline(F.array_compact(F.array(*crowded)))))]
    for field, numbers in meeting.items():
        needed = sorted({c for k in numbers for c in (*pairs[k][0], pairs[k][1])})
        tasks = 1 + values.rows_with({field}) * len(numbers) // VALUES_PER_TASK
        met = hashed.where(~often[field]).select(*needed).repartition(tasks, field)
        there = met.select(F.col(field).alias("place"), F.inline(F.array_compact(F.array(*tests(numbers)))))
        parts.append(removed(there, "place"))
    total = reduce(DataFrame.union, parts).groupBy("pair").agg(F.sum("violating"))
    return dict(total.collect())


def column_dependencies(table: DataFrame, fields: tuple[str, ...], percent: float = 1.0) -> DataFrame:
    """The smallest sets of fields that determine a further field for all but ``percent`` percent of the rows.

    Rows with a NULL among the fields concerned don't count. Values are compared
    by their 64-bit hashes.
    """
    hashed = table.select(*[F.when(F.col(c).isNotNull(), F.xxhash64(c)).alias(c) for c in fields])
    values = _Values(hashed)
    found: dict[tuple[frozenset[str], str], tuple[int, int]] = {}
    open_sets: dict[str, set[frozenset[str]]] = {}
    for dependent in fields:
        others = [c for c in fields if c != dependent]
        sets = {frozenset(chosen) for size in range(1, len(fields)) for chosen in combinations(others, size)}
        open_sets[dependent] = {
            s for s in sets
            if (considered := values.rows_with({*s, dependent}))
            and 100 * (considered - values.most_agreeing(s, dependent)) <= percent * considered
        }
    smallest_first = True
    while any(open_sets.values()):
        pairs = []
        for dependent, sets in open_sets.items():
            if smallest_first:
                least = min(map(len, sets), default=0)
                pairs += [(s, dependent) for s in sets if len(s) == least]
            else:
                pairs += [(s, dependent) for s in sets if not any(s < larger for larger in sets)]
        removed = violations(hashed, pairs, values)
        for k, (chosen, dependent) in enumerate(pairs):
            violating, considered = removed.get(k, 0), values.rows_with({*chosen, dependent})
            sets = open_sets[dependent]
            sets.discard(chosen)
            if 100 * violating <= percent * considered:
                found[chosen, dependent] = violating, considered
                sets -= {s for s in sets if s > chosen}
            elif 100 * violating > percent * values.rows_with({dependent}):
                # a part of the set considers more rows, and more of them violate
                sets -= {s for s in sets if s < chosen}
        smallest_first = not smallest_first
    rows = [
        (",".join(c for c in fields if c in chosen), dependent, violating, 100 * violating / considered)
        for (chosen, dependent), (violating, considered) in found.items()
        if not any(smaller < chosen and of == dependent for smaller, of in found)
    ]
    return table.sparkSession.createDataFrame(
        rows, "determinant string, dependent string, violating_rows long, violating_share double"
    )
