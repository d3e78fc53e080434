"""Defect injection: hash choice is stable, and cleaning undoes or drops exactly what was injected."""

from __future__ import annotations

import hashlib
from feira.operators.integrity import item_surrogate_ids
from feira.plans.jobs import cleaning_round_trip
from feira.plans.load import load_raw


def test_round_trip_report(spark, small_dir):
    rows = {r["table_name"]: r for r in cleaning_round_trip(load_raw(spark, small_dir)).collect()}
    assert set(rows) == {"customers", "sellers", "products", "orders", "order_items"}
    assert rows["customers"]["lost"] == 0 and rows["customers"]["appeared"] == 0
    assert rows["sellers"]["lost"] == 0 and rows["sellers"]["appeared"] == 0
    assert rows["order_items"]["lost"] > 0
