"""DataFrame-to-DataFrame operators: relational, ranking, matrix, sketches, graph and model."""
from tessera.operators.ranking import sort_by_key, top_k, top_k_by_avg, top_k_per_group, with_position
from tessera.operators.relational import (
    at_least,
    avg_by,
    count_by,
    distinct_rows,
    distinct_tokens,
    explode_tokens,
    join_facts,
    lookup_join,
    product_by,
    project,
    require_fields,
    sum_by,
    union_all,
    with_token,
    without_match,
)

__all__ = [
    "at_least",
    "avg_by",
    "count_by",
    "distinct_rows",
    "distinct_tokens",
    "explode_tokens",
    "join_facts",
    "lookup_join",
    "product_by",
    "project",
    "require_fields",
    "sum_by",
    "sort_by_key",
    "top_k",
    "top_k_by_avg",
    "top_k_per_group",
    "union_all",
    "with_position",
    "with_token",
    "without_match",
]
