"""DataFrame transformations that parse and route raw log lines, plus skew-resistant utilities."""
