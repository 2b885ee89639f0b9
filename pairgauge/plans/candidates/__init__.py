"""Candidate generation analysis: blocking key quality and candidates the matcher missed."""
