"""Recommendations, their backtest and the product mix, worked by hand on rows made up for the test."""

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from salesvec.operators.product_mix import store_category_sales, subsegment_mix
from salesvec.sources import schemas

EARLY, LATE = dt.date(2024, 1, 1), dt.date(2024, 6, 1)


@pytest.fixture(scope="module")
def sales(spark):
    """Sales as ``(sale, store, product, date, value)``; the second is delivered twice and corrected once."""
    rows = [
        (1, 1, 10, EARLY, 4),
        (2, 1, 10, EARLY, 2),
        (2, 1, 10, EARLY, 2),
        (2, 1, 10, EARLY, 3),
        (3, 1, 20, EARLY, None),
        (4, 1, 30, LATE, 5),
        (5, 1, 20, LATE, 1),
        (6, 2, 20, EARLY, 7),
        (7, 2, 10, None, 8),
        (8, 3, 30, LATE, 9),
        (9, 99, 10, EARLY, 1),
        (10, None, 10, EARLY, 1),
        (11, 2, 77, EARLY, 1),
        (12, 2, None, EARLY, 1),
    ]
    at = dt.datetime(2024, 7, 1)
    tx = [(i, store, None, day, 1, None if v is None else Decimal(v), at) for i, store, _, day, v in rows]
    return (
        spark.createDataFrame(tx, schemas.TRANSACTIONS),
        spark.createDataFrame([(s, None, None, None) for s in (1, 2, 3, 4)], schemas.STORES),
        spark.createDataFrame(sorted({(i, p) for i, _, p, *_ in rows}, key=str), schemas.SALE_PRODUCTS),
        spark.createDataFrame([(10, 1), (20, None), (30, 1), (40, 2), (50, 2)], "product_id long, product_category_id long"),
    )


@pytest.fixture(scope="module")
def similar(spark):
    rows = [(10, 30, 0.5), (10, 20, 0.9), (20, 10, 0.2), (20, 30, 0.25), (20, 40, 0.25), (20, 50, 0.25), (30, 10, 0.5), (10, 50, 0.0)]
    return spark.createDataFrame(rows, "product_id long, other_id long, score double")


def test_product_mix_of_subsegments(spark, sales):
    by_store = store_category_sales(*sales)
    assert {tuple(r) for r in by_store.collect()} == {(1, 1, 16), (1, None, 1), (2, None, 7), (2, 1, 8), (3, 1, 9)}
    # Store 2 meets two criteria of subsegment 5; store 4 sold nothing.
    members = spark.createDataFrame([(5, 2), (5, 2), (5, 3), (6, 3), (7, 4)], "subsegment_id long, store_id long")
    got = {tuple(r) for r in subsegment_mix(by_store, members).collect()}
    assert got == {
        (5, 1, 2, Decimal(17), 17 / 24, 33 / 41),
        (5, None, 1, Decimal(7), 7 / 24, 8 / 41),
        (6, 1, 1, Decimal(9), 1.0, 33 / 41),
    }
    assert subsegment_mix(by_store.limit(0), members).count() == 0
