"""Operators that turn a document corpus into training data, and the searches beside them."""
