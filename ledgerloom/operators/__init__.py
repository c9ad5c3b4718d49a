"""Composable DataFrame operators: ordering, matching, documents, merges,
hierarchies and reports."""
