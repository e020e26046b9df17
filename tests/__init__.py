"""Tests for the tripwake library."""
