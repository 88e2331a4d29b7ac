"""Rankings, per-group leaders and ordered lists.

Ordering specs are lists of ``(column, descending)`` pairs; every ranking ends
on an id column so ties break the same way on every run and partitioning.

* ``top_k_per_group`` uses ``row_number`` filtered by ``<= k``.  Catalyst
  plans that as a ``WindowGroupLimit`` on both sides of the shuffle, so each
  map task forwards at most ``k`` rows per group: a group holding a third of
  the data still sends only ``k`` rows per task across the network.
* ``best_per_group`` is the ``k = 1`` case as a plain aggregate (``min_by``
  over a struct key), which combines map-side and needs no sort at all.
* ``top_k_global`` is ``orderBy().limit()``, planned as
  ``TakeOrderedAndProject`` (a per-task heap, then a merge of ``k`` rows each).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelspark.operators.joins import join_small

Order = Sequence[tuple[str, bool]]

_NEGATABLE = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
              T.DoubleType, T.DecimalType)


def sort_columns(order: Order) -> list[Column]:
    """Sort expressions for an ordering spec; nulls sort last either way."""
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in order]


def _min_key(df: DataFrame, order: Order) -> Column:
    """A struct that is smallest for the first row of ``order``."""
    parts = []
    for i, (c, desc) in enumerate(order):
        if desc:
            dtype = df.schema[c].dataType
            if not isinstance(dtype, _NEGATABLE):
                raise TypeError(f"descending order on non-numeric column {c}")
            # Nulls last: a missing score ranks below every present one.
            parts.append(F.col(c).isNull().alias(f"_n{i}"))
            parts.append((-F.col(c)).alias(f"_k{i}"))
        else:
            parts.append(F.col(c).isNull().alias(f"_n{i}"))
            parts.append(F.col(c).alias(f"_k{i}"))
    return F.struct(*parts)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Order, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered from 1 in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*sort_columns(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def best_per_group(df: DataFrame, keys: Sequence[str], order: Order,
                   payload: Sequence[str]) -> DataFrame:
    """One row per group: the ``payload`` columns of the group's first row by ``order``."""
    best = F.min_by(F.struct(*[F.col(c) for c in payload]), _min_key(df, order))
    return (df.groupBy(*keys).agg(best.alias("_best"))
              .select(*keys, *[F.col("_best")[c].alias(c) for c in payload]))


def ordered_list(ranked: DataFrame, keys: Sequence[str], rank_col: str,
                 value: str | Sequence[str], out: str) -> DataFrame:
    """Fold ranked rows into one list per group, in rank order.

    With one value column the list holds plain values, otherwise structs of
    the value columns.  The list is sorted inside the array rather than by a
    sort before the collect, which Spark would not keep through the shuffle.
    """
    values = [value] if isinstance(value, str) else list(value)
    items = F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("_r"),
                                                 *[F.col(v) for v in values])))
    if len(values) == 1:
        body = F.transform(items, lambda x: x[values[0]])
    else:
        body = F.transform(items, lambda x: F.struct(*[x[v].alias(v) for v in values]))
    return ranked.groupBy(*keys).agg(body.alias(out))


def value_mode(df: DataFrame, keys: Sequence[str], value: str, count_col: str = "n") -> DataFrame:
    """Per group, the most frequent ``value`` and its count; ties to the smallest value.

    Both steps are aggregates with map-side combining, so a hot group never
    lands whole on one task.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias(count_col))
    return best_per_group(counts, keys, [(count_col, True), (value, False)], [value, count_col])


def top_k_global(df: DataFrame, order: Order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall with their rank 1..k."""
    top = df.orderBy(*sort_columns(order)).limit(k)
    w = Window.orderBy(*sort_columns(order))
    # The window sees at most k rows, so its single partition is harmless.
    return top.withColumn(rank_col, F.row_number().over(w))


def best_other_in_group(df: DataFrame, keys: Sequence[str], order: Order, id_col: str,
                        payload: Sequence[str], prefix: str = "best_") -> DataFrame:
    """Give every row its group's first row by ``order``, and the first row the runner-up.

    Only the top two rows per group are ranked (with the per-task window
    limit) and joined back with a size-checked broadcast, so the rows are never
    shuffled by the group key.  A group's only row gets nulls.  The added
    columns are ``prefix + c`` for ``id_col`` and each ``payload`` column.
    """
    cols = [id_col, *[c for c in payload if c != id_col]]
    ranked_cols = [c for c, _ in order if c not in cols and c not in keys]
    leaders = top_k_per_group(df.select(*keys, *cols, *ranked_cols), keys, order, 2, rank_col="_rank")
    pairs = leaders.groupBy(*keys).agg(
        F.min_by(F.struct(*cols), "_rank").alias("_first"),
        F.max_by(F.struct(*cols), "_rank").alias("_second"),
        F.max("_rank").alias("_n"))
    # A missing group key is a group of its own, so the join is null-safe.
    pairs = pairs.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_first", "_second", "_n")
    cond = None
    for i, k in enumerate(keys):
        part = F.col(k).eqNullSafe(F.col(f"_key{i}"))
        cond = part if cond is None else cond & part
    joined = join_small(df, pairs, cond, "left")
    second = F.when(F.col("_n") >= 2, F.col("_second"))
    pick = F.when(F.col("_first")[id_col] == F.col(id_col), second).otherwise(F.col("_first"))
    return joined.select(*df.columns, *[pick[c].alias(prefix + c) for c in cols])
