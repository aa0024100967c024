"""The incremental logistics refresh goes on from where the last one ended."""

import datetime as dt
from decimal import Decimal

import pytest

from salesvec.plans.incremental import last_since, refresh_logistics
from salesvec.sources import schemas
from salesvec.sources.tables import FrameTables
from salesvec.sources.vector_table import VectorTable


@pytest.fixture
def other_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Lima")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_each_refresh_takes_only_stores_with_news(spark, tmp_path, other_zone):
    def tables(*sales):
        rows = [
            (i, store, 1, dt.date(2024, 1, 1), 2, Decimal("5.00"), dt.datetime(2024, 1, day, 3, tzinfo=dt.timezone.utc))
            for i, (store, day) in enumerate(sales)
        ]
        stores = [(s, f"store {s}", "street", 1) for s in (1, 2)]
        return FrameTables(
            spark,
            transactions=spark.createDataFrame(rows, schemas.TRANSACTIONS),
            stores=spark.createDataFrame(stores, schemas.STORES),
        )

    table = VectorTable(spark, str(tmp_path / "table"))
    run = lambda name, t: {(r["id"], r["values"][0]) for r in refresh_logistics(spark, t, table, str(tmp_path / name)).collect()}
    assert run("first", tables((1, 5), (2, 4))) == {("1", 1.0), ("2", 1.0)}
    assert last_since(table) == "2024-01-05 03:00:00"
    assert run("second", tables((1, 5), (2, 4), (2, 6))) == {("1", 1.0), ("2", 2.0)}
    assert last_since(table) == "2024-01-06 03:00:00"
    assert run("third", tables((1, 5))) == set() and last_since(table) == "2024-01-06 03:00:00"
    assert {(r["id"], r["values"][0]) for r in table.read().collect()} == {("1", 1.0), ("2", 2.0)}


def test_running_totals_stand_in_for_old_transactions(spark, tmp_path):
    def tables(*sales):
        rows = [
            (i, store, 1, dt.date(2024, 1, 1), quantity, value, dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc))
            for i, (store, day, quantity, value) in enumerate(sales)
        ]
        stores = [(s, f"store {s}", "street", 1) for s in (1, 2, 3)]
        return FrameTables(
            spark,
            transactions=spark.createDataFrame(rows, schemas.TRANSACTIONS),
            stores=spark.createDataFrame(stores, schemas.STORES),
        )

    table = VectorTable(spark, str(tmp_path / "table"))
    run = lambda name, t, **since: {
        r["id"]: tuple(r["values"][:3]) for r in refresh_logistics(spark, t, table, str(tmp_path / name), **since).collect()
    }
    old = [(1, 1, 1, Decimal(2)), (1, 2, None, None), (2, 1, 5, Decimal(7)), (None, 2, 1, Decimal(1))]
    latest = [(1, 3, 2, Decimal(4)), (3, 3, 1, None)]
    # Store 3 has no vector yet, as no value is known, but its totals count later on.
    assert run("first", tables(*old, *latest)) == {"1": (3, 3, 3), "2": (1, 7, 5)}
    # The old rows are gone from the input: only those of the latest time are read again, with one more of that time.
    assert run("second", tables(*latest, (3, 3, 1, Decimal(6)), (2, 4, 1, Decimal(1)))) == {"1": (3, 3, 3), "2": (2, 4, 6), "3": (2, 6, 2)}
    assert run("third", tables((2, 4, 1, Decimal(1)), (1, 5, 1, Decimal(3)))) == {"1": (4, 3, 4), "2": (2, 4, 6)}
    # With a given time all is counted anew, and only touched stores are returned.
    whole = tables(*old, *latest, (3, 6, 1, Decimal(6)))
    assert run("fourth", whole, since="2024-01-05 00:00:00") == {"3": (2, 6, 2)}
    assert run("fifth", tables((3, 6, 1, Decimal(6)), (1, 7, 1, Decimal(3)))) == {"1": (4, 3, 4), "3": (2, 6, 2)}
