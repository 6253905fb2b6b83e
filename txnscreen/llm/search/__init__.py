"""Ranked lexical search: exact BM25 top-k queries over a document-partitioned inverted index."""
