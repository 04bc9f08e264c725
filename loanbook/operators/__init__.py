"""Reusable DataFrame operators: dedup, global numbering, sampling, histograms."""
