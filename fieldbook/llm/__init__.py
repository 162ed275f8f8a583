"""LLM training data preparation for text, web pages and embeddings.

Most operators take a DataFrame and return the same rows with additional columns. An output column overwrites any
input column with the same name; all other columns pass through unchanged. ``queries`` applies each operator to its
source table. No other part of the library depends on this package.
"""
