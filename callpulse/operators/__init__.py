"""Reusable DataFrame transformations used to build the reports and jobs in `callpulse.plans`."""
