"""Readers: named tables and landed REST API responses."""
