"""Iterative plans: Borůvka rounds, components, forests and their checks."""
