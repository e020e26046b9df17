"""Readers that parse raw files, messages and pages into typed rows."""
