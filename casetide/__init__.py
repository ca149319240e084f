"""Weekly disease surveillance on Spark: report loading, data audits, forecasting and dashboards.

``functions`` contains column expressions, ``operators`` DataFrame transformations and ``sources``
all I/O. ``plans`` and ``streaming`` combine them into runnable jobs.
"""

__version__ = "0.1.0"
