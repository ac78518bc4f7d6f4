"""Skew-resistant joins, rankings, quantiles and graph algorithms."""
