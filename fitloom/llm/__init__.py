"""Text preprocessing for language model training: deduplication, filtering, scrubbing, formatting and tokenization.

Unless documented otherwise, operators accept any DataFrame with an integer ``doc_id`` and a string ``text``. They
read only those columns, so other columns may have any names. ``jobs`` applies each operator to the input tables.
"""
