"""Operators for preparing text corpora: filtering, de-duplication, mixing, tokenizing."""
