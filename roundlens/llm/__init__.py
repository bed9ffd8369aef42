"""Operators for preparing text corpora: scoring, filtering, de-duplication, mixing and output."""
