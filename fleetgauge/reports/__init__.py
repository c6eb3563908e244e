"""Fleet reports, implemented as DataFrame transformations.

Most are lazy and only build a query plan. Those that reuse an intermediate result, or need its size,
checkpoint it eagerly.
"""
