"""Reports with configurable columns, events and filters."""
