"""LLM training data preparation: filtering, deduplication and tokenization.

The rest of the library does not import this package, so its extra dependencies (``tokenizers``,
``sentencepiece`` and ``xxhash``) are optional.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text`` column. Unless
documented otherwise, it ignores all other columns regardless of name, treats null text as empty,
passes null or duplicate ``doc_id`` values through unchanged, processes duplicate rows
independently, and returns an empty result for empty input.
"""
