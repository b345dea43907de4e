"""Operators for preparing language-model training data: mixing, deduplication,
text extraction, language and quality decisions, scoring, encoding and chat formatting."""
