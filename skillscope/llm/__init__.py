"""Operators that prepare text, web pages and vectors for training language
models. Each module holds one operator on DataFrames; ``queries`` applies them
to a folder of tables."""
