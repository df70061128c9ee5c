"""Structured Streaming jobs that incrementally update ``Warehouse`` tables.

Billing events can be late, out of order or duplicated, so no watermarks are used and late data is
never dropped. Offsets and state are checkpointed in the warehouse and every sink is idempotent, so
a restarted stream neither loses nor duplicates data.
"""
