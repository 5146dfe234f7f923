"""Suppliers, alternatives and market availability of the published classes."""
