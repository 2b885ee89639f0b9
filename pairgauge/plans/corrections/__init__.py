"""Apply the correction log to the truth table and to the audits derived from it."""
