"""Operators that prepare training data: deduplication, filtering, extraction, mixing and token counts."""
