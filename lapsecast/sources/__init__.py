"""Readers for source files and writers for intermediate and final tables."""
