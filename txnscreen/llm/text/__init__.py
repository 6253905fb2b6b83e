"""Executor-side processing of full texts: size-bounded slicing, tokenization and spans."""
