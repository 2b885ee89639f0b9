"""Low-cost, sketch-based estimates to run before a full audit."""
