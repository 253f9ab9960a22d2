"""Corrections of the layers, bursts of landings and levels of revenue, against recomputation and brute force.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from velora.functions.rules import EVENT_FIELDS
from velora.operators.bursts import resend_bursts
from velora.operators.cleaning import clean_events
from velora.operators.series import revenue_segments, segment_starts
from velora.plans import corrections
from velora.plans.batch import write_silver
from velora.schemas import GOLD, SILVER
from velora.sources.layers import read_layer
from velora.streaming.bursts import BurstSink

EVENT = (
    "sale_id string, vin_number string, model_name string, price string, currency string, country string, "
    "sale_timestamp string, is_electric boolean, batch_id long, source_file string, ingest_time timestamp"
)
START = dt.datetime(2026, 3, 1)


def event(sale, vin, batch, price="100", model="Kestrel", minute=0):
    landed = START + dt.timedelta(minutes=minute)
    return (sale, vin, model, price, "EUR", None, "2026-03-01", None, batch, f"{sale}-{batch}-{minute}", landed)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=repr)


def test_taking_a_batch_back_equals_never_landing_it(spark, scratch):
    events = spark.createDataFrame(
        [
            event("a1", "V1", 1), event("a2", "V1", 2),  # a later sale takes the place
            event("b1", "V2", 1),  # nothing is left
            event("c1", "V3", 1), event("c1", "V3", 2),  # also landed in another batch
            event("d1", "V4", 2), event("d2", "V4", 1),  # wasn't kept from the batch
            event("e1", "V5", 1, model="Vantor"), event("e1", "V5", 3, price="bad"),
            event("f1", None, 1), event("g1", "V7", 3),
        ],
        EVENT,
    )
    silver, gold, withdrawn = (f"{scratch}/{x}" for x in ("silver", "gold", "withdrawn"))
    write_silver(events, silver, START)
    back = lambda *ids: corrections.take_back_batches(
        events, spark.createDataFrame([(i,) for i in ids], "batch_id long"), silver, gold, withdrawn
    )
    changed = {r.vin_number: r.new and r.new.sale_id for r in back(1).collect()}
    assert changed == {"V1": "a2", "V2": None, "V5": None}
    rest = corrections.without_batches(events, withdrawn)
    assert rest.where("batch_id = 1").isEmpty()
    assert rows(read_layer(spark, silver, SILVER), *EVENT_FIELDS) == rows(clean_events(rest))
    assert rows(read_layer(spark, gold, GOLD)) == [("Kestrel", 400.0, 4)]
    untouched = read_layer(spark, silver, SILVER).where("vin_number = 'V3'").first()
    assert untouched.processed_timestamp == START
    assert back(1).isEmpty()
    # a second batch: the first one stays out
    assert {r.vin_number for r in back(2).collect()} == {"V1", "V3", "V4"}
    assert rows(read_layer(spark, silver, SILVER), "vin_number") == [("V7",)]


def test_repair_leaves_only_sound_rows(spark, scratch):
    def sale(vin, sale_id="s", model="Kestrel", price=5.0):
        return (sale_id, vin, model, price, None, None, None, None, START)

    silver = spark.createDataFrame(
        [sale("V1"), sale("V2", price=0.0), sale("V3", price=math.nan), sale("V4", price=math.inf), sale("V5", price=None)]
        + [sale("V6", sale_id=" "), sale("V7", model=None), sale("V8", sale_id=None, price=-1.0), sale("V9", model="\t")],
        SILVER,
    )
    events = spark.createDataFrame([event("new", "V2", 1), event("new", "V6", 1), event("new", "V1", 1), event("x", "V3", 1, "0")], EVENT)
    roots = [f"{scratch}/{x}" for x in ("silver", "gold", "quarantine")]
    broken = corrections.repair_silver(silver, events, *roots)
    assert {r.vin_number: (r.reason, r.replacement is not None) for r in broken.collect()} == {
        "V2": ("price", True), "V3": ("price", False), "V4": ("price", False), "V5": ("price", False),
        "V6": ("required_fields", True), "V7": ("required_fields", False), "V8": ("price", False),
    }
    repaired = read_layer(spark, roots[0], SILVER)
    assert rows(repaired, "vin_number", "sale_id") == [("V1", "s"), ("V2", "new"), ("V6", "new"), ("V9", "s")]
    assert corrections.repair_silver(repaired, events, *[f"{r}-again" for r in roots]).isEmpty()


def test_erasure_resumes_after_a_stop(spark, scratch, monkeypatch):
    events = spark.createDataFrame([event("a", v, 1) for v in ("XK1", " xk1\t", " XK1\n", "XK1", "XK 1", "XK12", None)], EVENT)
    silver = spark.createDataFrame([("s", v, m, 5.0, None, None, None, None, START) for v, m in (("xk1", "Solo"), ("B", "Kestrel"))], SILVER)
    write = corrections.write_layer

    def stop_at_aggregate(df, root, **info):
        if root.endswith("aggregate"):
            raise KeyboardInterrupt
        return write(df, root, **info)

    monkeypatch.setattr(corrections, "write_layer", stop_at_aggregate)
    with pytest.raises(KeyboardInterrupt):
        corrections.erase_vehicles(events, silver, ["XK1"], scratch, "request 1")
    monkeypatch.undo()
    report = corrections.erase_vehicles(events, silver, ["XK1"], scratch, "request 1")
    assert rows(report) == [("aggregate", 2, 1), ("cleaned", 2, 1), ("raw", 7, 4)]
    left = read_layer(spark, f"{scratch}/raw")
    assert rows(left, "vin_number") == [("XK 1",), ("XK12",), (None,)]
    again = corrections.erase_vehicles(left, read_layer(spark, f"{scratch}/cleaned"), ["XK1"], scratch, "request 2")
    assert {r.rows_removed for r in again.collect()} == {0}


def burst_rows(landings):
    """Bursts by walking through each vehicle's landings."""
    found = []
    for vin in {v for v, _, _ in landings}:
        group = []
        for time, sale in sorted(((t, s) for v, t, s in landings if v == vin), key=lambda x: x[0]) + [(dt.datetime.max, None)]:
            if group and time - group[-1][0] > dt.timedelta(minutes=30):
                if len(group) > 1:
                    found.append((vin, group[0][0], group[-1][0], len(group), len({s for _, s in group} - {None})))
                group = []
            group.append((time, sale))
    return sorted(found, key=repr)


def test_bursts_in_batch_and_as_they_arrive(spark, scratch):
    pick = random.Random(5)
    landings = [("edge", START, "a"), ("edge", START + dt.timedelta(minutes=30), "a"), ("edge", START + dt.timedelta(minutes=60, microseconds=1), "b")]
    for vin, count, span in (("hot", 300, 3000), ("often", 60, 3000), ("rare", 8, 3000)):
        landings += [
            (vin, START + dt.timedelta(minutes=pick.uniform(0, span)), pick.choice(["s1", "s2", "s3", None])) for _ in range(count)
        ]
    landings.sort(key=lambda x: x[1])
    want = burst_rows(landings)
    schema = "vin_number string, ingest_time timestamp, sale_id string"
    odd = [(None, START, "a"), (None, START, "a"), ("  ", START, "b"), ("  ", START, "b")]
    assert rows(resend_bursts(spark.createDataFrame(odd + [landings[-1]] + landings[:-1], schema))) == want
    cuts = [0, 1, 90, 91, 250, len(landings)]
    for epoch, (a, b) in enumerate(zip(cuts, cuts[1:])):
        batch = spark.createDataFrame(landings[a:b], schema)
        sink = BurstSink(f"{scratch}/bursts")  # a restart between any two micro-batches
        sink(batch, epoch)
        sink(batch, epoch)  # replayed after a failure
    assert rows(sink.bursts(spark)) == want
    assert spark.read.parquet(f"{scratch}/bursts/closed").count() > len(want) / 2


def cheapest(values, shortest):
    n = len(values)
    penalty = 3 * np.mean(np.diff(values) ** 2) / 2 * math.log(n)
    found = []
    for cuts in range(n // shortest):
        for inner in combinations(range(shortest, n - shortest + 1), cuts):
            starts = [0, *inner]
            parts = [values[a:b] for a, b in zip(starts, [*inner, n])]
            if min(map(len, parts)) >= shortest:
                cost = sum(((p - p.mean()) ** 2).sum() + penalty for p in parts)
                found.append((round(cost, 6), len(parts), starts))
    return min(found)[2]


def test_segments_match_exhaustive_search():
    pick = np.random.default_rng(3)
    lengths = set()
    for _ in range(150):
        n = int(pick.integers(4, 15))
        values = np.repeat(pick.integers(0, 30, 5), 3)[:n] + pick.integers(0, 4, n).astype(float)
        starts = segment_starts(values, 2)
        assert starts == cheapest(values, 2), values
        lengths.add(len(starts))
    assert len(lengths) > 2
    assert segment_starts(np.full(40, 0.1)) == [0]
    assert segment_starts(np.r_[np.zeros(10), np.full(10, 1e200)]) == [0]


def test_planted_shifts_are_found(spark):
    pick = random.Random(2)
    level = lambda day: 1000 if day < 40 else 5000 if day < 75 else 2000
    days = [("Kestrel", START.date() + dt.timedelta(days=d), level(d) + pick.uniform(-200, 200)) for d in range(120)]
    pick.shuffle(days)
    few = [("Solo", START.date() + dt.timedelta(days=d), float(d)) for d in range(3)]
    daily = spark.createDataFrame(days + few, "model_name string, sale_date date, total_revenue double")
    found = revenue_segments(daily)
    starts = {(r.model_name, (r.segment_start - START.date()).days, (r.segment_end - START.date()).days) for r in found.collect()}
    assert starts == {("Kestrel", 0, 39), ("Kestrel", 40, 74), ("Kestrel", 75, 119), ("Solo", 0, 2)}
    assert found.where("model_name = 'Solo'").first().mean_revenue == 1.0
    assert revenue_segments(daily.where(F.lit(False))).count() == 0
