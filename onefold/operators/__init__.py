"""Reusable DataFrame transformations. They may checkpoint but never publish output."""
