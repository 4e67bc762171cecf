"""tavola: set-at-a-time data work for a dining service on Apache Spark.

The service keeps venues, accounts, menus, dishes, table bookings and food
orders in seven relational tables and receives HTTP requests that read and
change them.  tavola re-expresses that work as DataFrame operators: each
operator takes whole tables (and, for writes, a DataFrame of logged
requests) and returns new tables plus one outcome per request.
"""

from tavola.sources.tables import Tables, read_tables, write_tables
from tavola.operators.result import Result

__all__ = ["Tables", "Result", "read_tables", "write_tables"]
