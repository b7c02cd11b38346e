"""Maintain and apply a lookup table of user-agent strings to device attributes on Spark."""
