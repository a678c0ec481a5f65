"""Tests for the library. All people, identifiers and addresses in them are synthetic."""
