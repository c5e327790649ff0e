"""Reusable distributed operators: exact ranking and medians, size-checked broadcasts,
radius joins, histograms, surrogate keys, page parsing and versioned publishing."""
