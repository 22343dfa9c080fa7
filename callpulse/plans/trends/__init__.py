"""Quarterly trend analysis: additional dimensions, period-over-period changes, shares, distributions and uncertainty."""
