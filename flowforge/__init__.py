"""flowforge: network traffic to intrusion-detection feature tables on Apache Spark.

Packets (from capture files or a packet field export) are typed, grouped into
two-way 5-tuple sessions with a 120 s idle timeout and summarised into a
50-column flow table. Flow tables (built here or imported from flow-meter
CSVs) are labelled, cleaned, scaled and split, and traffic analytics and
anomaly scores run over the same tables. Every step is a DataFrame function,
so jobs compose with ``DataFrame.transform`` and run unchanged from a laptop
to a cluster.
"""

__version__ = "0.1.0"
# Layout version of restartable state (checkpoints, incremental stores); bump when it changes.
STATE_VERSION = 4
