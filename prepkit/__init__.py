"""prepkit: profiling, cleaning, feature preparation, supervised training and
evaluation of tabular data as Spark jobs.

Every operator takes and returns a DataFrame (or a small fitted parameter
set) so that jobs compose with ``DataFrame.transform`` and Catalyst sees
one declarative plan.  The ``plans`` package wires the operators into the
employee-table jobs; ``streaming`` holds the Structured Streaming jobs.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
