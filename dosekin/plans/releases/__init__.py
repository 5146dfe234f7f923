"""Release history of the published catalogs."""
