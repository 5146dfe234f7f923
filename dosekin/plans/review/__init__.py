"""Audits of the equivalence classes and manually maintained rules."""
