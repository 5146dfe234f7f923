"""Jobs that load, conform, profile and validate the drug directory."""
