"""Tests for the trackloom library."""
