"""Evaluation of the matcher's decisions and scores. Most jobs take the output of ``pair_up``."""
