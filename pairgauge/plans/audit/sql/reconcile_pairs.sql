-- uses: pair_audits
SELECT * EXCLUDE (audit) FROM pair_audits WHERE audit = 'er'
