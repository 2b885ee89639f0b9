"""Models trained on the matcher's scores to benchmark the match rule and check review verdicts."""
