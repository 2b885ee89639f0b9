"""Entity-level and cluster-level evaluation of the matcher's decisions."""
