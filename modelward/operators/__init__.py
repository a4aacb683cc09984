"""DataFrame-in, DataFrame-out operators that are independent of table storage."""
