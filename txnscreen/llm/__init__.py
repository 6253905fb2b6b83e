"""Corpus preprocessing for language model training. Nothing else in the library depends on this package.

Text operators take a DataFrame with a `text` column and return the same rows with result columns added.
Other columns pass through, unless overwritten by a result column of the same name. Duplicate rows are
preserved, and empty input produces empty output.
"""
