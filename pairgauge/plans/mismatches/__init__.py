"""Analysis of mismatches between the matcher output and the ground truth."""
