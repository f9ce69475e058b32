"""Readers for the rating tables, their delimited dumps and the review corpora."""
