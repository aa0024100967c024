"""Column expressions that lay out vectors and clean the numbers that go in them.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesvec import DIMENSION


def safe_numeric(c: Column | str) -> Column:
    """Any value to double; NULL, NaN and text that does not parse become 0.0.

    Infinities pass unchanged.  Used for the segment thresholds, where a
    missing threshold is carried as 0.0 in both the vector and its metadata.
    """
    col = F.col(c) if isinstance(c, str) else c
    as_double = col.cast("string").try_cast("double")
    return F.coalesce(F.nanvl(as_double, F.lit(0.0)), F.lit(0.0))


def to_double(c: Column | str) -> Column:
    """Strict numeric conversion: NULL stays NULL (and leads to a reject)."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double")


def record_id(c: Column | str) -> Column:
    """The entity key as decimal text, the id of its vector record."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def segment_label(segment_name: Column | str, subsegment_name: Column | str) -> Column:
    """``segment subsegment`` joined by one space; a NULL name is written ``None``."""
    seg = F.col(segment_name) if isinstance(segment_name, str) else segment_name
    sub = F.col(subsegment_name) if isinstance(subsegment_name, str) else subsegment_name
    return F.concat_ws(" ", F.coalesce(seg, F.lit("None")), F.coalesce(sub, F.lit("None")))


def text_length(c: Column | str) -> Column:
    """Length in Unicode code points, as a bigint."""
    col = F.col(c) if isinstance(c, str) else c
    return F.length(col).cast("long")


def feature_vector(features: Sequence[Column], dimension: int = DIMENSION) -> Column:
    """Raw features in the first slots, zeros up to ``dimension``."""
    n = len(features)
    if n > dimension:
        raise ValueError(f"{n} features do not fit a {dimension}-wide vector")
    head = F.array(*[f.cast("double") for f in features])
    if n == dimension:
        return head
    return F.concat(head, F.array_repeat(F.lit(0.0), dimension - n))


def truncate_embedding(embedding: Column, slots: int) -> Column:
    """The first ``slots`` values of an embedding, not renormalised."""
    return F.slice(embedding, 1, slots)


def hybrid_vector(numbers: Sequence[Column], embedding: Column, dimension: int = DIMENSION) -> Column:
    """Numbers, then the embedding cut to the remaining slots, then zeros if it is short."""
    n = len(numbers)
    if n > dimension:
        raise ValueError(f"{n} numbers do not fit a {dimension}-wide vector")
    head = F.array(*[x.cast("double") for x in numbers])
    body = truncate_embedding(embedding, dimension - n)
    return F.slice(F.concat(head, body, F.array_repeat(F.lit(0.0), dimension)), 1, dimension)


def all_finite(features: Sequence[Column]) -> Column:
    """True when every feature is non-NULL, not NaN and not infinite."""
    cond = F.lit(True)
    for f in features:
        d = f.cast("double")
        cond = cond & d.isNotNull() & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))
    return cond


def vector_is_finite(values: Column) -> Column:
    """True when no element is NULL, NaN or infinite (NULL for a NULL array)."""
    return F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))


def vector_is_zero(values: Column) -> Column:
    """True when every element equals 0.0."""
    return F.forall(values, lambda x: x == F.lit(0.0))


def searchable(values: Column, dimension: int = DIMENSION) -> Column:
    """A vector a cosine index can rank: non-NULL, ``dimension`` long, finite, not all zero."""
    return (
        values.isNotNull()
        & (F.size(values) == F.lit(dimension))
        & F.coalesce(vector_is_finite(values), F.lit(False))
        & ~F.coalesce(vector_is_zero(values), F.lit(True))
    )
