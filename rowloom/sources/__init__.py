"""Readers and writers for matrices, side files, scores, models and versioned tables."""
