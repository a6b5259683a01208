"""Named plans: each function takes (spark, root) and returns one result DataFrame.

``root`` is a folder holding the landed tables and ERP snapshots as
``<name>.parquet``. Batch runs that also write (gift, membership, catalog,
customer and sales-order loads) live in their own modules and return the
same plan DataFrame they write.
"""
