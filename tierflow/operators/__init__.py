"""Relational building blocks: keyed upsert, reports, ranking, sketches, graphs."""
