"""DataFrame-in, DataFrame-out operators: survivorship, reconciliation, paging, checks."""
