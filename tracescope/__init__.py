"""tracescope: Spark analytics over transaction traces of service-oriented systems.

Raw trace lines (one JSON object per line, as a log shipper delivers them) are
parsed once with an explicit schema, validated with a reject reason, and turned
into call-tree, dependency, duration and data-quality reports with plain
DataFrame operations.  Every function takes and returns DataFrames, so the
pieces compose and Catalyst plans each job end to end.
"""

__version__ = "0.1.0"
