"""Readers for the input tables and CSV uploads, and crash-safe output writers."""
