"""Parsers that add browser, operating system and device attributes to a DataFrame of user agents."""
