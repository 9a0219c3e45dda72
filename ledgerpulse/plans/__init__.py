"""Definitions, dependencies and build orchestration for the five customer models."""
