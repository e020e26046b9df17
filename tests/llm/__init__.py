"""Tests for the corpus operators. All texts, pages, turns and vectors here are synthetic."""
