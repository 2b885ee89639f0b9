-- uses: reconcile_pairs
SELECT * FROM reconcile_pairs
