"""Query tests on small tables with hand-computed expected results."""
