"""Jobs for the catalog build and its individual stages."""
