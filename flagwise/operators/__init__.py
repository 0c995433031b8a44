"""Relational operators: exact seeded splits, folds, batching, metrics and profiles."""
