"""Column-level helpers: qualified keys, change fingerprints, date keys and null-safe comparisons."""
