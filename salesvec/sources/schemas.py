"""Declared schemas of the input tables and of the vector table.

Inputs are always read with these schemas, so a missing file, a renamed
column or a wrong type fails at the scan instead of deep inside a job, and
column binding is by name, never by position.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("salesrep_id", T.LongType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("quantity", T.LongType()),
        T.StructField("total_value", MONEY),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

STORES = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("region_id", T.LongType()),
    ]
)

SALES_REGIONS = T.StructType(
    [
        T.StructField("region_id", T.LongType()),
        T.StructField("department", T.StringType()),
        T.StructField("municipality", T.StringType()),
    ]
)

REGION_DENSITY = T.StructType(
    [
        T.StructField("density_id", T.LongType()),
        T.StructField("population_density", MONEY),
        T.StructField("total_population", T.LongType()),
        T.StructField("area_sq_km", MONEY),
    ]
)

SALES_PERSONNEL = T.StructType(
    [
        T.StructField("salesrep_id", T.LongType()),
        T.StructField("salesrep_name", T.StringType()),
        T.StructField("region_id", T.LongType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("product_category_id", T.LongType()),
    ]
)

SEGMENTS = T.StructType(
    [
        T.StructField("segment_id", T.LongType()),
        T.StructField("segment_name", T.StringType()),
    ]
)

SUBSEGMENTS = T.StructType(
    [
        T.StructField("subsegment_id", T.LongType()),
        T.StructField("segment_id", T.LongType()),
        T.StructField("subsegment_name", T.StringType()),
    ]
)

# The nine thresholds of a criteria row, in vector-slot order.
THRESHOLDS = [
    "vac_min",
    "vac_max",
    "fc_min",
    "fc_max",
    "ac_min",
    "ac_max",
    "vmc_min",
    "vmc_max",
    "ruc_max",
]

SEGMENT_CRITERIA = T.StructType(
    [T.StructField("criteria_id", T.LongType()), T.StructField("subsegment_id", T.LongType())]
    + [T.StructField(name, MONEY) for name in THRESHOLDS]
    + [T.StructField("il_description", T.StringType())]
)

# The stored vector table: one row per (namespace, id), metadata as JSON text.
VECTOR_RECORDS = T.StructType(
    [
        T.StructField("namespace", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("values", T.ArrayType(T.DoubleType())),
        T.StructField("metadata", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

VECTOR_QUERIES = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("namespace", T.StringType()),
        T.StructField("query_values", T.ArrayType(T.DoubleType())),
        T.StructField("query_text", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("filter_field", T.StringType()),
        T.StructField("filter_value", T.StringType()),
    ]
)

# What each threshold of the segment criteria bounds, and in which unit.
CRITERIA_FEATURES = T.StructType(
    [
        T.StructField("threshold", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("bound", T.StringType()),
        T.StructField("unit", T.LongType()),
    ]
)

# Replies of a hosted embedding service, by digest of the text sent.
EMBEDDING_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("text_sha256", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("embedding", T.ArrayType(T.DoubleType())),
    ]
)

# The product of each sale.
SALE_PRODUCTS = T.StructType([T.StructField("transaction_id", T.LongType()), T.StructField("product_id", T.LongType())])

TABLES = {
    "transactions": TRANSACTIONS,
    "stores": STORES,
    "sales_regions": SALES_REGIONS,
    "region_density": REGION_DENSITY,
    "sales_personnel": SALES_PERSONNEL,
    "products": PRODUCTS,
    "segments": SEGMENTS,
    "subsegments": SUBSEGMENTS,
    "segment_criteria": SEGMENT_CRITERIA,
    "vector_records": VECTOR_RECORDS,
    "vector_queries": VECTOR_QUERIES,
    "criteria_features": CRITERIA_FEATURES,
    "embedding_responses": EMBEDDING_RESPONSES,
    "sale_products": SALE_PRODUCTS,
}
