"""Operators that prepare a text corpus for training language models.

Documents have the columns (``doc_id``, ``text``) and web pages (``page_id``, ``url``, ``html``).
Unless an operator states otherwise, null text is treated as empty, duplicate rows each produce an
output row, extra columns are ignored regardless of name, and empty input produces empty output.
Nothing else in the library depends on this subpackage.
"""
