"""Machine learning models trained on daily ad facts from a warehouse or raw tables."""
