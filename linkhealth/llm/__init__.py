"""Operators that turn crawled text into training data for language models.

The operators take DataFrames of documents (`doc_id, text`), pages (`page_id, url, html`), vectors
(`vec_id, embedding, label`) or chat turns (`conv_id, turn, role, text`).

Extra input columns are allowed; any that share a name with an output column are overwritten.
Nothing outside this package depends on it.
"""
