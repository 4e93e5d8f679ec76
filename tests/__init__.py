"""Tests for ridelake."""
