"""airlake: land raw JSON and CSV files as tables and query them with Spark.

Subpackages:

* ``functions``  column helpers: JSON value coercion, dates in paths.
* ``sources``    file stages (listing, numbered lines, in-place scans) and positional CSV.
* ``operators``  reusable DataFrame operators: size-checked joins, data-quality checks.
* ``plans``      the jobs: landing, conforming flight feeds, the registry, costs,
                 weather, order details and threshold alerts.
* ``streaming``  continuous versions of the landing, conform and alert jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
