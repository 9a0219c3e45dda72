"""Reusable DataFrame transformations for building models and reports."""
