"""Text corpus preprocessing for language model training.

The operators take a DataFrame with ``doc_id`` and ``text`` columns and ignore all other columns,
regardless of name. ``queries`` applies each operator to a directory of tables. Nothing else in
rimcast depends on this package.
"""
