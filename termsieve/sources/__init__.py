"""Readers and writers for line-delimited files, review dumps, stopword files and stored tables."""
