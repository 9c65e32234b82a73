"""Readers of the raw inputs and the versioned snapshot store."""
