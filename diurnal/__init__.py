"""diurnal: time-of-day weather profiles from hourly station archives, on Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (archive text, tables, text outputs), ``plans``
(whole jobs, stored tables, ready-made queries) and ``streaming``.
"""

__version__ = "0.1.0"
