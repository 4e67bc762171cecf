"""DataFrame operators over the service tables.

Reads return DataFrames.  Inserts, updates and deletes return a
:class:`~tavola.operators.result.Result`: the new tables plus one outcome
row ``(seq, status, reason, id)`` per request.
"""
