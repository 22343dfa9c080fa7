"""Reports, analyses and table jobs, with one package per subject area.

In each package, `queries` holds the named queries, which take a session and a data directory. Its sibling modules
implement the DataFrame transformations, and `sql/` defines each query's expected result in plain SQL.
"""
