"""DataFrame operators for term selection: tokenization, counting, scoring and reporting."""
