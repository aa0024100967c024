"""The daily sales stream with rows that arrive out of order."""

import datetime as dt
from decimal import Decimal

from salesvec.sources import schemas
from salesvec.streaming import daily_sales


def test_on_time_rows_count_in_any_order_and_replays_change_nothing(spark, tmp_path):
    def sale(n: int, day: int, value: int):
        when = dt.date(2024, 3, day)
        row = {"transaction_id": n, "store_id": 1, "purchase_date": when, "total_value": value}
        row["recorded_at"] = dt.datetime(2024, 3, day, 12)
        return tuple(row.get(f.name) for f in schemas.TRANSACTIONS.fields)

    landing = str(tmp_path / "landing")
    daily = daily_sales.daily_table(spark, str(tmp_path / "daily"))
    for rows in ([sale(1, 10, 5)], [sale(2, 1, 7)], [sale(3, 1, 2)]):
        values = [tuple(Decimal(x) if i == TOTAL else x for i, x in enumerate(r)) for r in rows]
        spark.createDataFrame(values, schemas.TRANSACTIONS).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schemas.TRANSACTIONS).parquet(landing)
        daily_sales.start(stream, daily, str(tmp_path / "checkpoint")).awaitTermination()
    want = {(dt.date(2024, 3, 1), 9, 2), (dt.date(2024, 3, 10), 5, 1)}
    assert {(r["purchase_date"], int(r["total_sales"]), r["transactions"]) for r in daily.read().collect()} == want
    daily.merge(daily.read().where("transactions = 2"), 2)
    assert {(r["purchase_date"], int(r["total_sales"]), r["transactions"]) for r in daily.read().collect()} == want


TOTAL = schemas.TRANSACTIONS.names.index("total_value")
