"""Length-delimited record files for token ids, with an index for random access."""
