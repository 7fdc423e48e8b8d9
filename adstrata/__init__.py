"""Turn repeated raw advertising extracts into fact tables, histories, reports and analyses."""

__version__ = "0.1.0"
