"""Whole flows on the test tables: batch run, restart, merges, graph and estimates."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from comparing import normalise
from velora.operators import cleaning, graph, profiling
from velora.plans import batch, incremental, landed, ledger
from velora.schemas import GOLD
from velora.sources.layers import current_version, read_layer, write_layer
from velora.sources.tables import landed_files, read_table


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_full_run_gate_and_rerun(spark, small, scratch):
    files = landed_files(spark, small)
    paths = [os.path.join(scratch, p) for p in ("silver", "gold", "staging")]
    report = batch.full_batch_run(spark, files, *paths)
    assert report.ran and report.corrupt_records > 0
    f = report.funnel
    assert f["input_count"] == f["removed_by_price"] + f["removed_by_required_fields"] + f["removed_as_duplicates"] + f["final_count"]
    gold = normalise(tuple(r) for r in read_layer(spark, paths[1], GOLD).collect())
    silver = read_layer(spark, paths[0])
    assert silver.count() == silver.select("vin_number").distinct().count() == f["final_count"]
    assert sum(r[2] for r in gold) == f["final_count"] - report.removed_before_aggregation
    # No matched file: the run ends successfully and leaves the layers alone.
    empty = batch.full_batch_run(spark, files.where(F.lit(False)), *paths)
    assert not empty.ran
    assert normalise(tuple(r) for r in read_layer(spark, paths[1], GOLD).collect()) == gold


def test_contract_error_before_any_write(spark, scratch):
    rows = [("landing/x.json", None, 10, bytearray(b'{"Price": 1}'))]
    files = spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")
    paths = [os.path.join(scratch, p) for p in ("silver", "gold", "staging")]
    with pytest.raises(ValueError):
        batch.full_batch_run(spark, files, *paths)
    assert read_layer(spark, paths[0]) is None and read_layer(spark, paths[1]) is None


def test_upsert_is_idempotent_and_keeps_old_vehicles(spark, small, scratch):
    ledger_df = read_table(spark, small, "sale_ledger")
    events = read_table(spark, small, "sale_events")
    once = incremental.upsert_by_vin(ledger_df, events).drop("processed_timestamp")
    merged = incremental.silver_upsert_by_vin(spark, small, os.path.join(scratch, "s"))
    twice = incremental.upsert_by_vin(merged, events)
    assert normalise(map(tuple, twice.collect())) == normalise(map(tuple, merged.collect()))
    assert merged.count() == merged.select("vin_number").distinct().count()
    assert ledger_df.join(merged, "vin_number", "left_anti").count() == 0
    assert normalise(map(tuple, once.collect())) == normalise(map(tuple, merged.drop("processed_timestamp").collect()))


def test_batches_one_at_a_time_equal_all_at_once(spark, small, scratch):
    one_by_one = incremental.incremental_batches_to_silver(spark, small, os.path.join(scratch, "inc"))
    at_once = incremental.silver_upsert_by_vin(spark, small, os.path.join(scratch, "all"))
    drop = ["processed_timestamp"]
    assert normalise(map(tuple, one_by_one.drop(*drop).collect())) == normalise(map(tuple, at_once.drop(*drop).collect()))


def test_linked_groups_match_brute_force(spark, small):
    events = read_table(spark, small, "sale_events")
    got = {r.vin_number: (r.group_vin, r.group_size) for r in graph.linked_record_groups(events).collect()}
    named = events.where("trim(vin_number) <> '' AND trim(sale_id) <> ''")
    edges = named.selectExpr("vin_number AS vin", "sale_id AS sid").distinct().collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for e in edges:
        a, b = find(("v", e.vin)), find(("s", e.sid))
        if a != b:
            parent[a] = b
    members = defaultdict(set)
    for e in edges:
        members[find(("v", e.vin))].add(e.vin)
    want = {}
    for vins in members.values():
        for v in vins:
            want[v] = (min(vins), len(vins))
    assert got == want


def test_heavy_hitters_and_estimates(spark, small):
    events = read_table(spark, small, "sale_events")
    passing = cleaning.passing_rows(events)
    rows = [r.vin_number for r in passing.select("vin_number").collect()]
    counts, n = Counter(rows), len(rows)
    hitters = {r.vin_number: r.est_rows for r in profiling.heavy_hitter_vins(passing).collect()}
    assert set(hitters) == {v for v, c in counts.items() if c * 100 >= n}
    assert all(abs(hitters[v] - counts[v]) <= 0.001 * n for v in hitters)
    models = defaultdict(set)
    for r in passing.select("model_name", "vin_number").collect():
        models[r.model_name].add(r.vin_number)
    for r in profiling.approx_distinct_vins_by_model(passing).collect():
        exact = len(models[r.model_name])
        assert abs(r.distinct_vins - exact) <= 0.05 * exact


def test_price_quantiles_within_rank_error(spark, small):
    q = {r.model_name: r for r in ledger.approx_price_quantiles_by_model(spark, small).collect()}
    prices = defaultdict(list)
    from velora.operators.aggregates import counted_sales

    for r in counted_sales(read_table(spark, small, "sale_ledger")).select("model_name", "price").collect():
        prices[r.model_name].append(r.price)
    for model, values in prices.items():
        values.sort()
        n = len(values)
        row = q[model]
        assert row.p50 <= row.p90 <= row.p99
        for target, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rk - target * n) for rk in ranks) <= max(1, 0.01 * n) + 1


def test_forecast_and_anomaly_shapes(spark, small):
    fc = ledger.daily_revenue_forecast(spark, small).collect()
    sold = [r[0] for r in ledger.daily_revenue(spark, small).select("sale_date").collect()]
    last = max(d for d in sold if d.year < 2099)
    assert [(r.forecast_date - last).days for r in fc] == list(range(1, 15))
    assert all(r.forecast_revenue > 0 for r in fc)
    scores = ledger.price_anomaly_scores(spark, small)
    assert scores.where(F.col("anomaly_score") < 0).count() == 0
    assert scores.count() == landed.events(spark, small).sparkSession.read.parquet(
        f"{small}/sale_ledger.parquet"
    ).where("price IS NOT NULL AND sale_id IS NOT NULL AND trim(model_name) <> ''").count()


def test_long_chains_are_one_component(spark):
    chain = spark.range(200).selectExpr("id AS a", "id + 1 AS b")
    found = graph.connected_components(chain).collect()
    assert len(found) == 201 and {r.component for r in found} == {0}


def test_late_batch_with_a_lower_id_is_applied(spark, small, scratch):
    events = read_table(spark, small, "sale_events")
    first = events.agg(F.min("batch_id")).first()[0]
    root = os.path.join(scratch, "late")
    incremental.apply_batches(spark, events.where(F.col("batch_id") != first), root)
    assert incremental.apply_batches(spark, events, root) == 1
    assert incremental.apply_batches(spark, events, root) == 0


def test_many_runs_of_batches_are_merged(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(incremental, "MOST_RUNS", 2)
    events, root = read_table(spark, f"{data_dir}/sf0.01", "sale_events"), os.path.join(scratch, "runs")
    batches = events.select("batch_id").distinct().count()
    for _ in range(5):
        assert incremental.apply_batches(spark, events, root, stop_after=1) == 1
        assert len(current_version(spark, root)["runs"]) < 3
    assert incremental.apply_batches(spark, events, root) == batches - 5
    ledger_df = read_table(spark, f"{data_dir}/sf0.01", "sale_ledger")
    got, want = incremental.read_applied(spark, ledger_df, root), incremental.upsert_by_vin(ledger_df, events)
    assert normalise(map(tuple, got.drop("processed_timestamp").collect())) == normalise(
        map(tuple, want.drop("processed_timestamp").collect())
    )


def test_run_without_a_valid_sale_writes_empty_layers(spark, scratch):
    # made up for the test: one sale with price 0, and bodies that hold more than one JSON value
    sale = '{"sale_id":"a","vin_number":"v","model_name":"m","price":0}'
    bodies = [sale, sale + sale, sale + " x", "{'sale_id':'a'}", '{"price":NaN}']
    rows = [(f"landing/{k}.json", None, len(b), bytearray(b.encode())) for k, b in enumerate(bodies)]
    files = spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")
    paths = [os.path.join(scratch, p) for p in ("silver0", "gold0", "staging0")]
    report = batch.full_batch_run(spark, files, *paths)
    assert (report.parsed_rows, report.corrupt_records) == (1, 4)
    assert read_layer(spark, paths[0]).count() == read_layer(spark, paths[1]).count() == 0


def test_missing_inputs_count_as_empty(spark, scratch):
    assert ledger.dashboard_kpis(spark, scratch).count() == 1
    assert ledger.gold_resolve_with_fallback(spark, scratch).count() == 0


def test_null_profile_of_an_empty_table_has_a_row_per_column(spark):
    empty = spark.createDataFrame([], "a string, b long")
    assert sorted(map(tuple, profiling.column_null_profile(empty).collect())) == [("a", 0, 0, 0, 0), ("b", 0, 0, 0, 0)]


def test_dashboard_with_a_missing_layer(spark, small, scratch):
    for name in ("sale_ledger", "model_totals"):
        read_table(spark, small, name).write.parquet(f"{scratch}/only_{name}/{name}.parquet")
    reports = {
        name: {r.report for r in ledger.dashboard_refresh(spark, f"{scratch}/only_{name}").collect()}
        for name in ("sale_ledger", "model_totals")
    }
    assert reports["sale_ledger"] == {"kpi", "revenue_by_model", "cars_by_model", "daily_revenue", "sales_by_country"}
    assert reports["model_totals"] == {"kpi", "revenue_by_model", "cars_by_model"}
    assert ledger.dashboard_refresh(spark, f"{scratch}/nothing").count() == 0
