"""tracerlake: accreditation survey data on Spark.

Typed ingest of landed survey-service responses, warehouse table layout and
maintenance, the four published reports and the analytics built on them, and
validation of settings documents and handler requests. Every job is a
DataFrame plan; writes happen only at the edges (``tracerlake.sinks``).
"""

__all__ = ["tables"]
