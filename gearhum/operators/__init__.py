"""DataFrame transformations and the operations that commit their results to stored tables."""
