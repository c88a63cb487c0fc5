"""eventide: keyed event streams and changelog tables on Spark.

The package is a set of ``DataFrame -> DataFrame`` functions that work in batch
and, where noted, on Structured Streaming:

* ``sources``   -- reading topic folders with declared schemas, payload codecs
                   (JSON, ``key|json`` lines, Avro binary, 8-byte long keys) and sinks.
* ``functions`` -- column expressions: Java-compatible trimming and tokenising,
                   ISO-8601 instants, placeholder scores.
* ``operators`` -- stateless transforms, running aggregates, stream time,
                   event-time windows with grace, as-of and interval joins,
                   top-k, sketches and ordered folds.
* ``plans``     -- the ready-made jobs (greetings, leaderboards, vitals alerts,
                   order/payment matching, currency sentiment, ...).
* ``streaming`` -- Structured Streaming runners: checkpointed appends,
                   idempotent per-batch merges and keyed state.
"""

__all__ = ["session"]
