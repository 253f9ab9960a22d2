"""Dependencies, similar ids, set summaries and unknown fields against brute force.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from velora.operators.cleaning import passing_rows
from velora.operators import dependencies, vehicles
from velora.operators.dependencies import column_dependencies
from velora.sources.layers import LayerWriter, current_version, read_layer, write_layer
from velora.sources.tables import read_table


def test_dependencies_match_brute_force(spark):
    pick = random.Random(4)
    rows = []
    for _ in range(600):
        a, b = pick.randrange(12), pick.randrange(5)
        rows.append((a, a % 3 if pick.random() > 0.005 else 9, b, (a + b) % 4 if pick.random() > 0.3 else None, None if b else 1))
    names = ("a", "b", "c", "d", "e")
    want = {}
    for dependent in names:
        for size in range(1, 5):
            for chosen in combinations([n for n in names if n != dependent], size):
                if any(set(x.split(",")) < set(chosen) for x, y in want if y == dependent):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    row = dict(zip(names, row))
                    if row[dependent] is not None and None not in [row[c] for c in chosen]:
                        groups[tuple(row[c] for c in chosen)][row[dependent]] += 1
                considered = sum(sum(g.values()) for g in groups.values())
                violating = considered - sum(max(g.values()) for g in groups.values())
                if considered and 100 * violating <= considered:
                    want[",".join(chosen), dependent] = (violating, 100 * violating / considered)
    table = spark.createDataFrame(rows, "a int, b int, c int, d int, e int")
    got = {(r.determinant, r.dependent): (r.violating_rows, r.violating_share) for r in column_dependencies(table, names).collect()}
    assert got == want and ("a", "b") in want and ("a,c", "d") in want
    assert column_dependencies(table.limit(0), names).count() == 0


def test_few_sets_are_counted_row_by_row(spark, monkeypatch):
    counted = []
    count = dependencies.violations
    monkeypatch.setattr(dependencies, "violations", lambda rows, pairs, *more: counted.extend(pairs) or count(rows, pairs, *more))
    pick = random.Random(5)
    rows = [(k, *(pick.randrange(n) for n in (5, 4, 3, 2, 3))) for k in range(3000)]
    got = column_dependencies(spark.createDataFrame(rows, "id int, a int, b int, c int, d int, e int"), tuple("id a b c d e".split()))
    assert {(r.determinant, r.dependent) for r in got.collect()} >= {("id", x) for x in "abcde"}
    assert len(counted) < 40  # of the 111 pairs of a field and a set that doesn't hold the id


def one_step_apart(x: str, y: str) -> bool:
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    long, short = sorted((x, y), key=len, reverse=True)
    return len(long) - len(short) == 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_similar_ids_match_brute_force(spark):
    pick = random.Random(6)
    ids = ["".join(pick.choices("aB1é😀 ", k=pick.randint(1, 4))) for _ in range(150)] + ["  ", "", None]
    counts = Counter(i for i in ids if i and i.strip(" "))
    want = {(x, y, counts[x], counts[y]) for x in counts for y in counts if x < y and one_step_apart(x, y)}
    got = vehicles.similar_ids(spark.createDataFrame([(i,) for i in ids], "vin_number string")).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_shared_vehicles_lie_near_exact_counts(spark, data_dir):
    passing = passing_rows(read_table(spark, f"{data_dir}/sf0.1", "sale_events"))
    sketches = vehicles.monthly_vehicle_sketches(passing.union(passing))
    sets = defaultdict(set)
    for r in passing.select("model_name", F.date_format("ingest_time", "yyyy-MM-01").alias("month"), "vin_number").collect():
        sets[r.model_name, dt.date.fromisoformat(r.month)].add(r.vin_number)
    found = vehicles.shared_vehicles(sketches).collect()
    assert len(found) == sum(a < b for m, a in sets for n, b in sets if m == n)
    for r in found:
        first, second = sets[r.model_name, r.first_month], sets[r.model_name, r.second_month]
        exact = (len(first & second), len(first | second), len(first - second))
        assert all(abs(e - x) <= 0.03 * exact[1] for e, x in zip((r.in_both, r.in_either, r.only_first), exact))


@pytest.fixture()
def landed(spark):
    def files(*contents: str | bytes):
        rows = [
            (f"landing/f{k}.json", dt.datetime(2026, 1, 1), len(c), bytearray(c if isinstance(c, bytes) else c.encode()))
            for k, c in enumerate(contents)
        ]
        return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")

    return files


def test_one_of_two_writers_wins_each_commit(spark, scratch):
    root = f"{scratch}/layer"
    with ThreadPoolExecutor(4) as pool:
        commits = list(pool.map(lambda k: write_layer(spark.range(k), root, writer=k), range(8)))
    assert sorted(c["sequence"] for c in commits) == list(range(8))
    last = max(commits, key=lambda c: c["sequence"])
    assert current_version(spark, root) == last and read_layer(spark, root).count() == last["writer"]


def test_a_writer_deletes_only_its_own_old_versions(spark, scratch):
    root = f"{scratch}/layer"
    first = write_layer(spark.range(1), root)
    writer = LayerWriter(root, keep=2)
    commits = [writer.write(spark.range(k)) for k in range(4)]
    kept = [c for c in [first, *commits] if spark._jvm.java.io.File(f"{root}/{c['version']}").exists()]
    assert kept == [first, *commits[-2:]]


def test_id_comparison_takes_more_tasks_for_more_events(spark, monkeypatch):
    monkeypatch.setattr(vehicles, "EVENTS_PER_TASK", 10)
    pairs = vehicles.similar_ids(spark.range(100).selectExpr("concat('V', id) AS vin_number"))
    assert ", 11), REPARTITION_BY_NUM" in pairs._jdf.queryExecution().toString()
