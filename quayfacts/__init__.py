"""Fact tables, reports and streaming jobs built on a container-tracking service's database exports."""

__version__ = "0.1.0"
