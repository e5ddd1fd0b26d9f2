"""Operators that turn raw documents into training data for language models.

Operators read the `doc_id` (integer) and `text` columns of a DataFrame and ignore all others, regardless of name.
Null text is treated as empty, invalid UTF-8 bytes are treated as U+FFFD, texts are read without truncation, and
empty input produces empty output. Each operator documents how it handles null ids and duplicate rows.

Nothing else in the library depends on this package.
"""
