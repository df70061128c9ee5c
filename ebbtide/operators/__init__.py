"""DataFrame-to-DataFrame transformations, independent of storage paths and tables.

Billing events can be heavily skewed by account, so no operator shuffles all of an account's events
to one task. Events are first reduced to one row per account and day or month, with partial
aggregation before the shuffle; per-account window functions only run on those aggregated rows.
"""
