"""Column-expression helpers: display formats, HTML escaping, keyed random draws."""
