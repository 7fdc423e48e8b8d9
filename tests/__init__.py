"""Tests for the adstrata library."""
