"""Query plan helpers that keep partitions balanced under data skew."""
