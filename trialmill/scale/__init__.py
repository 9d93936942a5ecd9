"""Utilities that limit data skew and keep operators restartable on a large cluster."""
