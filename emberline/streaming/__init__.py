"""Structured Streaming jobs.

Rows can arrive days late and clocks can run months ahead, so no watermark is set: it would drop
valid rows. Spark's state store only holds state bounded by the number of sensors or customers.
Unbounded history is kept in date-partitioned stores, from which a micro-batch reads only the hours
it affects. Each micro-batch appends only its own rows, partial aggregates or revisions.
"""
