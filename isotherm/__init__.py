"""Batch and streaming analytics on Spark for a network of temperature stations."""

from isotherm.rules import Rules

__all__ = ["Rules"]
