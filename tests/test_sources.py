"""Landed files, JSON parsing, layers, landing and publishing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from velora.sources.layers import current_version, read_layer, read_layer_tree, write_layer

FILES = [
    ("landing/b=1/one.json", b'{"sale_id": "s1", "price": 120000, "is_electric": true, "extra": 1}'),
    ("landing/b=1/two.json", b'[{"sale_id": "s2", "price": "7"}, {"sale_id": "s3", "price": 1.5}]'),
    ("landing/b=1/empty_array.json", b"[]"),
    ("landing/b=1/truncated.json", b'{"sale_id": "s4", "pri'),
    ("landing/b=1/null.json", b"null"),
    ("landing/b=1/object.json", b"{}"),
    ("landing/b=1/html.json", b"<html><body>503</body></html>"),
    ("landing/b=1/bom.json", '﻿{"sale_id": "s5"}'.encode("utf-8")),
    ("landing/b=1/latin1.json", b'{"sale_id": "s6", "country": "\xd6sterreich"}'),
    ("landing/b=1/case.json", b'{"Price": 5, "sale_id": "s7"}'),
    ("landing/b=1/upper.JSON", b'{"sale_id": "x1"}'),
    ("landing/b=1/tmp.json.tmp", b'{"sale_id": "x2"}'),
    ("landing/b=1/_hidden.json", b'{"sale_id": "x3"}'),
    ("landing/b=1/.dot.json", b'{"sale_id": "x4"}'),
    ("landing/b=1/zero.json", b""),
]


@pytest.fixture()
def files(spark):
    rows = [(p, dt.datetime(2026, 1, 1), len(c), bytearray(c)) for p, c in FILES]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length bigint, content binary")


def test_layers_commit_whole_versions(spark, scratch):
    root = os.path.join(scratch, "layer")
    assert read_layer(spark, root) is None
    write_layer(spark.range(3), root)
    write_layer(spark.range(5), root, batch_id=7)
    assert read_layer(spark, root).count() == 5
    assert current_version(spark, root)["batch_id"] == 7
    # A version folder without a commit (a stopped write) is never read.
    spark.range(100).write.parquet(os.path.join(root, "v-9999999999999-orphan"))
    assert read_layer(spark, root).count() == 5


def test_layer_tree_aligns_schemas(spark, scratch):
    root = os.path.join(scratch, "tree")
    spark.createDataFrame([(1, "a")], "x int, currency string").write.parquet(os.path.join(root, "m=1"))
    spark.createDataFrame([(2,)], "x int").write.parquet(os.path.join(root, "m=2", "deeper"))
    got = sorted(tuple(r) for r in read_layer_tree(spark, root).select("x", "currency").collect())
    assert got == [(1, "a"), (2, None)]
    assert read_layer_tree(spark, os.path.join(scratch, "nothing")).count() == 0
