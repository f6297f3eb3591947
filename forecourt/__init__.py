"""A Spark warehouse for a fuel retailer with a shop and trailer rental."""

from forecourt.settings import Settings

__all__ = ["Settings"]
