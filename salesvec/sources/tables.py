"""Reading the input tables of a data folder with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesvec.sources import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the declared schema of ``name``.

    Column pruning and filter pushdown reach the Parquet scan as usual;
    the schema only pins names and types.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


class SalesTables:
    """Lazily read inputs of one data folder; each property is a DataFrame."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def transactions(self) -> DataFrame:
        return self.table("transactions")

    @cached_property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @cached_property
    def sales_regions(self) -> DataFrame:
        return self.table("sales_regions")

    @cached_property
    def region_density(self) -> DataFrame:
        return self.table("region_density")

    @cached_property
    def sales_personnel(self) -> DataFrame:
        return self.table("sales_personnel")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def segments(self) -> DataFrame:
        return self.table("segments")

    @cached_property
    def subsegments(self) -> DataFrame:
        return self.table("subsegments")

    @cached_property
    def segment_criteria(self) -> DataFrame:
        return self.table("segment_criteria")

    @cached_property
    def vector_records(self) -> DataFrame:
        return self.table("vector_records")

    @cached_property
    def vector_queries(self) -> DataFrame:
        return self.table("vector_queries")

    @cached_property
    def criteria_features(self) -> DataFrame:
        return self.table("criteria_features")

    @cached_property
    def embedding_responses(self) -> DataFrame:
        return self.table("embedding_responses")

    @cached_property
    def sale_products(self) -> DataFrame:
        return self.table("sale_products")


class FrameTables(SalesTables):
    """Tables given directly as DataFrames, for callers that build their own inputs."""

    def __init__(self, spark: SparkSession, **frames: DataFrame):
        super().__init__(spark, "")
        for name, frame in frames.items():
            if name not in schemas.TABLES:
                raise ValueError(f"unknown table {name!r}")
            self.__dict__[name] = frame

    def table(self, name: str) -> DataFrame:
        if name in self.__dict__:
            return self.__dict__[name]
        return self.spark.createDataFrame([], schemas.TABLES[name])
