"""Operators that prepare text corpora for training language models.

Filtering (language, toxicity), deduplication (lines, whole texts, near
copies), formatting and tokenisation of conversations and documents, packing
into fixed-length sequences, nearest-neighbour search over embeddings, and
derivation of text records from web archives. Each module holds one operator
with a general interface; ``jobs`` applies them to folders of tables.
"""
