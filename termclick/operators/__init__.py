"""DataFrame-to-DataFrame analytics steps."""
