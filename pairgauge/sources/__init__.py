"""Input readers, result writers and the shared scratch directory for intermediate tables."""
