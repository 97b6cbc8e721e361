"""Preparing text corpora for language-model training.

Each module holds one operator. An operator takes a DataFrame with the columns
of ``documents`` (doc_id, text, lang, source) or ``conversations`` (conv_id,
turn, role, text), ignores any other column, and returns a DataFrame. The
function named after the job takes ``(spark, root)`` and applies the operator
to the whole table below ``root``.
"""
