"""eventflow: keyed event-stream analytics as Spark DataFrame functions.

Every operator is a function from DataFrames to a DataFrame, declared with the
DataFrame API so Catalyst plans it.  The same functions serve tables (batch)
and, where Spark allows, Structured Streaming inputs; order-sensitive streaming
forms live in :mod:`eventflow.streaming`.

Modules:

* :mod:`eventflow.sources`   - topic tables, JSON codecs, key-value and
  time-bucketed file sinks, Kafka relay.
* :mod:`eventflow.functions` - column expressions (tokens, time buckets,
  JSON type checks, arrival order).
* :mod:`eventflow.operators` - windows, joins, running state, patterns,
  lateness, ranking, metrics and purchase paths.
* :mod:`eventflow.plans`     - the end-to-end jobs over the landed tables.
* :mod:`eventflow.streaming` - continuous forms with checkpoints and state.
"""

__version__ = "0.1.0"
