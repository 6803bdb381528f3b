"""Tests for the wearwatch library."""
