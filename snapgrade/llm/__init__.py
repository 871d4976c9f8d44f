"""Operators that clean, deduplicate and pack text corpora for language-model training."""
