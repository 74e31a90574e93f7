"""LLM training data preparation: filter, deduplicate, redact, mix, tokenise and search a corpus.

Text operators read the ``doc_id`` and ``text`` columns (mixing also reads ``source``) and ignore
all others, regardless of name. Null text is treated as empty, and empty input produces empty
output. Each operator documents how it handles null ids, duplicate rows and ties.
"""
