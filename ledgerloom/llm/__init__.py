"""Preparing text for language-model training: extraction, filters, near
duplicates, benchmark leaks, mixing, token counts and training files."""
