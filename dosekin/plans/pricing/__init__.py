"""Medicare Part B billing codes, payment limits and package prices."""
