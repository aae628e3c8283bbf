"""Readers for input tables, class folders of text and labelled text tables."""
