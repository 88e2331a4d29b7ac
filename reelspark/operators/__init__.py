"""Reusable joins, rankings, aggregations and graph iterations."""
from reelspark.operators.ranking import (
    best_other_in_group, best_per_group, ordered_list, sort_columns, top_k_global, top_k_per_group,
    value_mode,
)

__all__ = [ "best_other_in_group", "best_per_group",
           "ordered_list", "sort_columns", "top_k_global", "top_k_per_group", "value_mode"]
