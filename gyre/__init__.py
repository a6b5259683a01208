"""gyre: commerce and giving ETL on Spark.

Turns landed store, membership and ERP documents into clean analytical
tables and idempotent load plans, written entirely as DataFrame operators.
"""

__version__ = "0.1.0"
