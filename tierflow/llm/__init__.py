"""Preparing text corpora for model training: cleaning, de-duplication, mixing,
sharding and packing of a ``documents`` table (doc_id, text, lang, source, ...)."""
