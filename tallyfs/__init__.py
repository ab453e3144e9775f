"""tallyfs: traffic-counter records and file collections as Spark DataFrame jobs.

Two families of work live here:

* traffic KPI records - a key plus four 64-bit counters (up packets, down
  packets, up payload, down payload), their validation, routing, totals and
  their text and packed 32-byte binary forms;
* file collections as tables - listing, status lookup, directory sizing,
  ingest, export, copy planning, bulk copy and move, small-file compaction and
  archive expansion, each run as a distributed job.

Subpackages: ``functions`` (column expressions), ``sources`` (readers, writers
and storage access inside tasks), ``operators`` (DataFrame -> DataFrame
transformations), ``plans`` (end-to-end jobs over a folder of tables) and
``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
