"""Readers and writers at the edges: landing area, raw archive, stored table, fetch."""
