"""Matching, prediction and rule suggestion jobs that infer data missing from the sources."""
