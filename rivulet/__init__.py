"""rivulet: keyed event-stream analytics on Apache Spark.

Parsing and routing of raw record feeds, running aggregates and word counts,
tumbling and sliding windows with out-of-order bounds, per-sensor alerts,
table views with append and retract outputs, message-log decoding and keyed
sinks, written as DataFrame -> DataFrame functions that run on batch tables
and, where the logic needs state across micro-batches, as Structured
Streaming jobs.
"""

__version__ = "0.1.0"

import sys as _sys

try:
    # Ship this package's functions to Python workers by value, so executors
    # run the UDFs without the package installed on them.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, ValueError):
    pass
