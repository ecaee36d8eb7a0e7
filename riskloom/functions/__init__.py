"""Column-level building blocks: null-safe comparisons, ratios, buckets, ids and rule sets."""
