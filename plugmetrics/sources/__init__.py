"""Readers: stored tables, line-numbered file scans, line judging and the landing flow."""
