"""Text corpus preparation for LLM training: scanning, filtering, deduplication, packing and token files.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text`` column. Nothing else in the
library imports this subpackage, so it can be left out of a deployment.
"""
