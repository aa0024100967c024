"""Incremental logistics refresh: read only the transactions recorded since the last run.

Next to the vector table lie running totals of every store, with the time
before which they hold all transactions.  A refresh reads what was recorded
from then on, adds it to the totals, and upserts the vectors of the stores it
touched, so the namespace holds what a full refresh would for those stores
and untouched rows keep their stored values.

The greatest ``recorded_at`` seen is where the next refresh begins.  More rows
of that very time may still come, so those already seen are left out of the
stored totals and read again.  Transactions must arrive in the order of
``recorded_at``; after a correction of older rows, give ``since`` to count all
anew.  Times are in UTC, whatever the session's zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesvec.operators import profiles
from salesvec.operators.records import records_of
from salesvec.plans import jobs
from salesvec.plans.runner import run_job
from salesvec.session import staged
from salesvec.sources.keyed_table import KeyedTable
from salesvec.sources.tables import SalesTables
from salesvec.sources.vector_table import VectorTable
from salesvec.streaming.logistics import totals_table


def _running(table: VectorTable) -> KeyedTable:
    """Each store's totals; a commit's number is the time, in microseconds, before which they are complete."""
    return totals_table(table.spark, f"{table.root}/_logistics_totals")


def last_since(table: VectorTable) -> str | None:
    """The ``since`` that the latest refresh of ``table`` left for the next one."""
    micros = _running(table).state()["batch_id"]
    return None if micros is None else str(dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros))


def refresh_logistics(spark: SparkSession, t: SalesTables, table: VectorTable, work: str, since: str | None = None) -> DataFrame:
    """Refresh stores with transactions recorded at or after ``since`` (``yyyy-mm-dd hh:mm:ss``) and return their records.

    Without ``since`` it goes on from where the last refresh of ``table``
    ended and reads only newer transactions.  With ``since``, and in the first
    refresh, it reads all transactions and starts the running totals anew.
    A refresh that finds nothing new leaves the next one's ``since`` as it was.
    The totals are stored after the vectors: a refresh that stops in between
    is simply repeated.
    """
    running = _running(table)
    going_on = since is None and running.state()["batch_id"] is not None
    start = F.lit(f"{since or last_since(table) or '0001-01-01 00:00:00'}Z").cast("timestamp")
    is_new = F.col("recorded_at") >= start
    tx = t.transactions.where(is_new) if going_on else t.transactions
    latest = tx.where(is_new).agg(F.unix_micros(F.max("recorded_at")).alias("micros")).first()["micros"]

    settled = F.coalesce(F.unix_micros("recorded_at") < F.lit(latest), F.lit(True))
    split = tx.withColumns({"settled": settled, "is_new": F.coalesce(is_new, F.lit(False))})
    read = staged(profiles.store_transaction_totals(split, by=("settled", "is_new")), "logistics_totals")
    before = running.read().where(F.lit(going_on))
    touched = read.where("is_new").select("store_id").distinct()
    totals = profiles.added_totals(before, read).join(touched, "store_id", "left_semi")
    result = run_job(spark, jobs.LOGISTICS, t, table, work, totals=totals)
    if latest is not None:
        running.replace(profiles.added_totals(before, read.where("settled")), latest)
    return records_of(result.candidates)
