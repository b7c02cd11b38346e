"""Reports on the lookup table, parsing rules and traffic, implemented as DataFrame transformations."""
