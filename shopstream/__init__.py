"""shopstream: real-time e-commerce analytics on Spark DataFrames and Structured Streaming.

App logs and database change capture become daily-active-device counts, hourly order totals
compared with the day before, sliding-window coupon-abuse alerts and a searchable sale-detail
table, with the same definitions in batch and on streams.

Layout:

* ``sources``   -- table readers, topic sources/sinks and keyed (upsert) tables.
* ``functions`` -- ``Column -> Column`` helpers: JSON fields, UTC dates, phone masking, search terms.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (decoders, dedup, joins, aggregates).
* ``plans``     -- ready-made jobs taking ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming`` -- Structured Streaming jobs with checkpoints and idempotent sinks.
"""

__version__ = "0.1.0"
