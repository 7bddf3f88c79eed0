"""Reusable DataFrame -> DataFrame operators."""
from starforge.operators.conform import cast_columns, conform, fill_defaults, type_default
from starforge.operators.dedup import current_lines, first_per_key, latest_per_key
from starforge.operators.joins import count_where, enrich, flatten, keep_matching, members, split_by_parent
from starforge.operators.pool import assign_from_pool, expand, sample_n
from starforge.operators.quality import check_unique, column_profile, orphan_counts
from starforge.operators.ranking import (count_strictly_before, count_strictly_worse, quantile_score,
                                         running_total,
                                         running_totals,
                                         sequence_numbers)
from starforge.operators.weights import (assign_weighted, check_weights, cumulative_bounds,
                                         normalize_weights)

__all__ = [
    "assign_from_pool", "assign_weighted", "count_where", "enrich", "flatten", "keep_matching",
    "members", "split_by_parent", "cast_columns", "check_unique", "check_weights",
    "column_profile", "conform", "count_strictly_before", "count_strictly_worse", "cumulative_bounds", "current_lines",
    "expand", "fill_defaults", "first_per_key", "latest_per_key",
    "normalize_weights", "orphan_counts", "quantile_score", "running_total", "running_totals", "sample_n",
    "sequence_numbers", "type_default",
]
