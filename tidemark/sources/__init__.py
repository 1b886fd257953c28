"""Typed readers for the rate, transaction and JSON feeds."""
