"""Operators that prepare text corpora for training language models.

All operators follow the same conventions. They read only the columns named in their docstrings, so
other columns may have any name. Null text is treated as an empty string, text is never truncated,
and empty input produces empty output. A row's key is its `doc_id`, which may be null, together with
the hash of its text.
"""
