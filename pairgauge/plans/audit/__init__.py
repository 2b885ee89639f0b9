"""Core audit jobs: statuses, error classes, fingerprints and record-level comparison."""
