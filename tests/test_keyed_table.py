"""The keyed table, with rows made up for the test."""

from pyspark.sql import types as T

from salesvec.sources.keyed_table import KeyedTable

SCHEMA = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.StringType())])


def test_merges_write_only_their_rows_until_these_outnumber_the_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])

    def merge(rows, batch):
        table.merge(spark.createDataFrame(rows, SCHEMA), batch)
        return {tuple(r) for r in table.read().collect()}

    assert table.read().count() == 0
    assert merge([(1, "a"), (2, "a"), (None, "a")], 0) == {(1, "a"), (2, "a"), (None, "a")}
    whole = table.state()["path"]
    want = {(1, "a"), (2, "b"), (None, "b")}
    assert merge([(2, "b"), (None, "b")], 1) == want
    # The table was not written anew, and a repeated merge changes nothing.
    assert table.state()["path"] == whole and table.state()["batch_id"] == 1
    assert merge([(2, "b"), (None, "b")], 1) == want
    assert table.state()["path"] != whole and table.state()["rows"] == 3
    assert merge([], 2) == want
