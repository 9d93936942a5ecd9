"""Readers for the study's tables and for the files that sites deliver."""
