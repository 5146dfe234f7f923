"""Standalone drug terminology jobs: names, dose forms and the concept graph."""
