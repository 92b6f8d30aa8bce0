"""Operators for preparing language-model training data: filters, joins, encoders and writers."""
