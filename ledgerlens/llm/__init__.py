"""Operators for preparing language-model training data: deduplication, extraction, scoring, mixing and output."""
