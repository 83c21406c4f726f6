"""Helpers for building small exports and comparing results."""
