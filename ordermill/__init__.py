"""Order analytics and data-quality jobs on Spark DataFrames.

The package computes per-order totals and daily revenue, stages order lines
from raw to clean to a reporting table, checks keys and references before
writing, and audits the outputs with named checks.
"""
