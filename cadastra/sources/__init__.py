"""Readers and writers for the registry tables."""
