"""Cluster execution utilities: shared scratch space, size-aware joins and aggregation over row blocks."""
