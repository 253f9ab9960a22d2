"""Cleaning rules, parsing and the funnel on small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from velora.functions.rules import price_value, sale_date, sale_time, valid_price
from velora.operators import cleaning
from velora.operators.aggregates import model_metrics
from velora.plans.batch import to_silver_rows
from velora.schemas import RAW_EVENT_TEXT

PRICES = [
    ("120000", 120000.0),
    (" 186122 ", 186122.0),
    ("153318.01", 153318.01),
    ("0.92644E5", 92644.0),
    ("1.09162e5", 109162.0),
    ("+5", 5.0),
    (".5", 0.5),
    ("1.", 1.0),
    ("9999999999", 9999999999.0),
    ("-1", -1.0),
    ("0", 0.0),
    ("-0", -0.0),
    ("12,500", None),
    ("n/a", None),
    ("NaN", None),
    ("Infinity", None),
    ("-Infinity", None),
    ("1e999", None),
    ("", None),
    ("   ", None),
    ("1d", None),
    ("0x10", None),
    ("\t12", None),
    (None, None),
]


def test_price_value(spark):
    df = spark.createDataFrame(PRICES, "price string, expected double")
    got = df.select("price", "expected", price_value("price").alias("v"), valid_price("price").alias("ok")).collect()
    for r in got:
        assert r.v == r.expected, r
        assert r.ok == (r.expected is not None and r.expected > 0), r


TIMES = [
    ("2026-01-01T10:00:00.123456", dt.datetime(2026, 1, 1, 10, 0, 0, 123456)),
    ("2026-01-01 10:00:00", dt.datetime(2026, 1, 1, 10, 0, 0)),
    ("2026-06-14T22:29:11.925764Z", dt.datetime(2026, 6, 14, 22, 29, 11, 925764)),
    ("2026-01-04T14:47:50+02:00", dt.datetime(2026, 1, 4, 14, 47, 50)),
    ("2026-03-05", dt.datetime(2026, 3, 5)),
    ("1970-01-01", dt.datetime(1970, 1, 1)),
    ("2099-12-31T23:59:59", dt.datetime(2099, 12, 31, 23, 59, 59)),
    ("2026-02-30", None),
    ("2026-02-30T10:00:00", None),
    ("2026-13-01", None),
    ("2026-01-01T25:00:00", None),
    ("05/03/2026 10:00:00", None),
    ("2026-01-01T10:00:00.1234567", None),
    ("2026-01-01  10:00:00", None),
    ("not-a-date", None),
    ("", None),
    (None, None),
]


def test_sale_time_parse(spark):
    df = spark.createDataFrame(TIMES, "sale_timestamp string, expected timestamp_ntz")
    for r in df.select("*", sale_time().alias("t"), sale_date().alias("d")).collect():
        assert r.t == r.expected, r
        assert r.d == (r.expected.date() if r.expected else None), r


# Made-up events covering each rule and its order; prices are raw text.
GOLDEN = [
    ("s01", "v1", "A", "100", "DE", "2024-01-01T10:00:00.000001", True, "kept"),
    ("s02", "v2", "B", "200", "US", "2024-01-01T23:59:59", True, "kept"),
    ("s03", "v1", "B", "999", "US", "2024-01-02T08:00:00", True, "duplicate"),
    ("s04", "v3", "A", "0", "DE", "2024-01-02T08:00:00", False, "price"),
    ("s05", "v3", "A", "300", "DE", "2024-01-02T09:00:00", False, "kept"),
    ("s06", "v4", "A", "-5", "DE", "2024-01-02T09:00:00", False, "price"),
    ("s07", "v5", "A", None, "DE", "2024-01-02T09:00:00", False, "price"),
    ("s08", None, "A", "n/a", "DE", "2024-01-02T09:00:00", False, "price"),
    ("s09", " ", "A", "50", "DE", "2024-01-02T09:00:00", False, "required_fields"),
    (None, "v6", "A", "50", "DE", "2024-01-02T09:00:00", False, "required_fields"),
    ("s11", "v7", "", "50", "DE", "2024-01-02T09:00:00", False, "required_fields"),
    ("s12", "v8", "C", "400", None, "not-a-date", None, "kept"),
    ("s13", "v9", " A", "50", "", "2024-01-03T00:00:00", False, "kept"),
    ("s14", "v10", "\t", "60", "DE", "2024-01-03T00:00:00", False, "kept"),
    ("s15", "v11", "A", "NaN", "DE", "2024-01-03T00:00:00", False, "price"),
    ("s16", "v11", "A", "Infinity", "DE", "2024-01-03T00:00:00", False, "price"),
    ("s01", "v1", "A", "100", "DE", "2024-01-01T10:00:00.000001", True, "duplicate"),
]


@pytest.fixture()
def golden(spark):
    rows = [
        (r[0], r[1], r[2], r[3], "EUR", r[4], r[5], r[6], f"f{i}.json", 1, dt.datetime(2024, 1, 5, 0, 0, i), r[7])
        for i, r in enumerate(GOLDEN)
    ]
    schema = (
        "sale_id string, vin_number string, model_name string, price string, currency string, country string, "
        "sale_timestamp string, is_electric boolean, source_file string, batch_id bigint, ingest_time timestamp, "
        "expected string"
    )
    return spark.createDataFrame(rows, schema)


def test_funnel_charges_first_failed_rule(golden):
    f = cleaning.cleaning_funnel(golden.drop("expected")).first().asDict()
    assert f == {
        "input_count": 17,
        "removed_by_price": 6,
        "removed_by_required_fields": 3,
        "removed_as_duplicates": 2,
        "final_count": 6,
    }


def test_quarantine_reasons_and_kept_rows(golden):
    kept, rejected = cleaning.tag_rejections(golden.drop("expected"))
    reasons = sorted((r.sale_id or "", r.reject_reason) for r in rejected.collect())
    expected = sorted(
        (r.sale_id or "", r.expected) for r in golden.collect() if r.expected != "kept"
    )
    assert reasons == expected
    assert sorted(r.sale_id for r in kept.collect()) == ["s01", "s02", "s05", "s12", "s13", "s14"]


def test_silver_and_gold_from_golden_rows(spark, golden):
    silver = to_silver_rows(golden.drop("expected"), dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc))
    rows = {r.vin_number: r for r in silver.collect()}
    assert set(rows) == {"v1", "v2", "v3", "v8", "v9", "v10"}
    assert rows["v1"].sale_id == "s01" and rows["v1"].price == 100.0
    assert len({r.processed_timestamp for r in rows.values()}) == 1
    gold = {r.model_name: (r.total_revenue, r.cars_sold) for r in model_metrics(silver).collect()}
    assert gold == {"A": (400.0, 2), "B": (200.0, 1), "C": (400.0, 1), " A": (50.0, 1), "\t": (60.0, 1)}


def test_dedup_is_independent_of_partitioning(golden):
    events = golden.drop("expected")
    one = sorted(map(tuple, cleaning.clean_events(events.coalesce(1)).collect()))
    many = sorted(map(tuple, cleaning.clean_events(events.repartition(7)).collect()))
    assert one == many


def test_deduplicate_survivor_order(spark):
    # Same vehicle; lowest sale_id wins, then lowest price as a number (not as text).
    rows = [
        ("b", "v", "M", "90", "EUR", "DE", "t", False),
        ("a", "v", "M", "100", "EUR", "DE", "t", False),
        ("a", "v", "M", "99.5", "EUR", "DE", "t", False),
        (None, "w", "M", "10", "EUR", "DE", "t", False),
    ]
    df = spark.createDataFrame(rows, RAW_EVENT_TEXT.simpleString().replace("is_electric:string", "is_electric:boolean"))
    kept = {r.vin_number: (r.sale_id, r.price) for r in cleaning.clean_events(df).collect()}
    assert kept == {"v": ("a", 99.5)}


def test_price_conform_never_raises(spark):
    df = spark.createDataFrame([(p,) for p, _ in PRICES], "price string")
    df = df.withColumn("source_file", F.lit("x")).withColumn("ingest_time", F.current_timestamp())
    out = cleaning.price_conform(df).collect()
    assert len(out) == len(PRICES)
