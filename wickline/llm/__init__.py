"""Training corpus preparation: filtering, deduplication, scans, tokenization, packing and sharding.

Operators take DataFrames with ``doc_id`` and ``text`` columns. Unless documented otherwise, null
text is treated as empty, long text is not truncated, duplicate rows each get their own result,
empty input produces empty output, and an added column overwrites any input column of the same
name.
"""
