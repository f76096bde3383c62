"""Readers and writers for observation, test-row and forecast tables."""
