"""dockline: bike-share feed, trip and message processing on Apache Spark.

The package turns landed GBFS feed documents, trip messages and station exports
into typed tables, builds the station dimension, enriches trips with their start
station and writes the results as tables, files or registry-framed Avro
messages, in batch or as Structured Streaming jobs.

Subpackages:

* ``functions`` - column expressions: exact JSON field typing, strict text to
  number rules, CSV rendering and the Avro binary codec.
* ``sources``   - readers for feed documents, message topics, the station
  export and the transit timetable.
* ``operators`` - DataFrame to DataFrame transformations (flatten, decode,
  join, conform, snapshot) and roll-ups over trips and feeds.
* ``plans``     - end-to-end batch jobs over a folder of input tables.
* ``streaming`` - Structured Streaming jobs with checkpointed progress.
"""

__version__ = "0.1.0"
