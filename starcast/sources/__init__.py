"""Readers and writers for input tables, rating and prediction files, and scratch tables."""
