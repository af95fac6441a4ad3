"""Change tracking for observations and series: diffs, merges, version histories and as-of reports."""
