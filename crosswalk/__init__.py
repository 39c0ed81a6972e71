"""crosswalk: find the records that describe the same person across several source systems, on Spark.

Subpackages: ``plans`` (the jobs), ``operators`` (tiled cosine kernels, inverted-file search, connected
components), ``functions`` (column expressions), ``sources`` (table reads and writes) and ``streaming``
(continuous loaders). ``schemas`` declares every table.
"""
