"""Byte-level BPE: a compiled lexicon for frequent words, and exact merging for all others."""
