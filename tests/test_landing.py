"""CSV landing keeps every value; checks of the built warehouse find planted faults."""

from __future__ import annotations

import os

import pytest

from marketlens.plans import landing, publish
from marketlens.sources.raw import RAW_COLUMNS, RAW_TABLES, read_raw_csv
from marketlens.sources.store import TableStore


def field(value: str | None) -> str:
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def write_table(folder: str, name: str, rows: list[tuple], start: str = "", columns: list[str] | None = None) -> None:
    with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8", newline="") as file:
        file.write(start + ",".join(columns or RAW_COLUMNS[name]) + "\n")
        file.writelines(",".join(map(field, row)) + "\n" for row in rows)


# Made up for the test: texts that a careless reader would change.
AWKWARD = ['say "hi", twice', "back\\slash\\", "two\r\nlines\n\nand more", "  outer  ", "007", "", None, '""', "\\N", "null", "#x", "é😀"]


def test_awkward_texts_land_unchanged(spark, scratch):
    root = os.path.join(scratch, "store")
    for name in RAW_TABLES:
        write_table(scratch, name, [])
    rows = [(text, "s", text) for text in AWKWARD]
    write_table(scratch, "state_region", rows, start="﻿")
    assert landing.landed_table(spark, scratch, "state_region", root).count() == len(rows)  # still the file
    profile = {tuple(r)[:2]: tuple(r)[2:] for r in landing.land_csv(spark, scratch, root).collect()}
    landed = landing.landed_table(spark, scratch, "state_region", root)
    assert sorted(map(repr, map(tuple, landed.collect()))) == sorted(map(repr, rows))
    assert profile["state_region", "state"] == (12, 1, 1, sum(len(t or "") for t in AWKWARD))
    assert profile["sellers", "seller_id"] == (0, 0, 0, 0)

    write_table(scratch, "sellers", [("a", "b", "c", "d")], columns=["id", "zip", "city", "state"])
    with pytest.raises(Exception):
        landing.land_csv(spark, scratch, root)
    assert landing.landed_table(spark, scratch, "state_region", root).count() == len(rows)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_raw_csv(spark, os.path.join(scratch, "none.csv"), "sellers")


def test_planted_faults_are_found(spark, small_dir, scratch):
    publish.warehouse_build(spark, small_dir, scratch)
    store = TableStore(spark, scratch)
    clean = {tuple(r)[:3]: r["failures"] for r in publish.check_built(spark, scratch).collect()}
    assert len(clean) == 36
    tables = store.read_set("warehouse")
    tables["dim_seller"] = tables["dim_seller"].orderBy("seller_key").offset(1)
    tables["fact_orders"] = tables["fact_orders"].unionByName(tables["fact_orders"].orderBy("order_id").limit(1))
    tables["category_pareto"] = tables["category_pareto"].replace("A", "Z", "abc_class").replace({"B": None}, subset="abc_class")
    classes = {r[0]: r[1] for r in store.read("warehouse", "category_pareto").groupBy("abc_class").count().collect()}
    store.write_set("warehouse", tables)
    faulty = {tuple(r)[:3]: r["failures"] for r in publish.check_built(spark, scratch).collect()}
    changed = {key for key in clean if clean[key] != faulty[key]}
    assert changed - {("seller_scorecard", "seller_key", "relationship")} == {
        ("fact_order_items", "seller_key", "relationship"), ("fact_orders", "order_id", "unique"),
        ("category_pareto", "abc_class", "accepted")}
    assert faulty["category_pareto", "abc_class", "accepted"] == classes["A"]
    assert store.read("built-checks", "failing_rows").count() == sum(faulty.values())
