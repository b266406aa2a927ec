"""Reusable distributed operators: numbering, percentiles, components, joins and table helpers."""
