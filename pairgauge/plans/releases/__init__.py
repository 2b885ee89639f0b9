"""Matcher version comparison and audit history."""
