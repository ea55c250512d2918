"""Port-operations analytics on Spark.

Reads the yearly berthing and cargo feeds of a port authority, types them,
builds a star schema and reports monthly port traffic and vessel waiting
times.  Every step is a DataFrame plan; see the README for the layout.
"""

__version__ = "0.1.0"
