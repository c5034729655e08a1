"""Text preprocessing for language models: filter, deduplicate, score, pack, archive and shard.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. All operators
follow these conventions, and their docstrings describe any operator-specific behaviour:

- Null text is treated as an empty string, and empty input produces empty output.
- IDs may be null or duplicated. Every row gets its own result, and equal rows get equal results.
- Other columns pass through unchanged, unless overwritten by a result column of the same name.
- Texts are never truncated, regardless of length.
"""
