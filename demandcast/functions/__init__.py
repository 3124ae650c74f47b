"""Column builders: calendar parts, forecast post-processing, error rules and statistics."""
