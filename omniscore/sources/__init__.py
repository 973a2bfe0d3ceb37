"""Readers. Every reader takes its path and format as arguments and applies an explicit schema."""

from omniscore.sources.catalog import read_catalog
from omniscore.sources.deliveries import read_connectivity, read_denominators
from omniscore.sources.tables import TableFolder

__all__ = ["TableFolder", "read_catalog", "read_connectivity", "read_denominators"]
