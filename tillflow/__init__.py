"""tillflow: a PySpark retail sales pipeline.

Point-of-sale messages are ingested into a raw Bronze table, cleaned and
deduplicated into Silver, and modelled as a Gold star schema (one sales fact,
a product dimension with history, store and calendar dimensions).  Reports,
anomaly detection and declarative quality checks are DataFrame functions over
those layers.  Every operator is built from Spark's own DataFrame operators so
that Catalyst plans, prunes and distributes the work.
"""

__version__ = "0.1.0"
