"""Annotation stages and relational operators on text tables."""
