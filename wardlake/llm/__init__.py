"""Text corpus preprocessing for language model training.

Documents are rows with ``doc_id`` and ``text`` columns. Spark handles partitioning, joins and
aggregation, and NumPy does the numerical work within tasks. Nothing else in the library depends on
this subpackage.
"""
