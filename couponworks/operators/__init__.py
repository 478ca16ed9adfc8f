"""Reports and features as DataFrame transformations.

Operators only build query plans: none reads a path, triggers a job or runs outside the JVM. A log
may be heavily skewed towards one merchant, coupon or user, so raw rows are always aggregated
map-side before a shuffle, and windows only run over aggregated rows with bounded partition sizes.
"""
