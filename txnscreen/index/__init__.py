"""Exact nearest-neighbour index for the knowledge base.

`segments` is the public interface. Entries that do not fit in one task are stored in `shards`, which `layout`
partitions by time and embedding space. Queries prune shards using bounds from `layout`, or from `words` for
word-count embeddings.
"""
