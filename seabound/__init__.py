"""seabound: quality-control thresholds for ocean-sensor archives, computed with Spark.

From a wide table of sensor samples, operator annotations and a small set of
catalogue tables, the library derives two kinds of threshold for every
instrument, variable and (for profiling instruments) pressure bin at once:

* gross range: one acceptable ``[lower, upper]`` span per series;
* climatology: one ``[lower, upper]`` span per series and calendar month.

Every step is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so the whole run is one set of Spark jobs whose number
of scans does not grow with the number of instruments, variables or bins.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
