"""Term selection variants and evaluation: alternative contrasts, drift, coverage and redundancy."""
