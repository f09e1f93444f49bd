"""DataFrame transformations. The `by` parameter always names the grouping columns."""
