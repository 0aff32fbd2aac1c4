"""dockyard: a PySpark warehouse for daily logistics feeds.

Four daily CSV report feeds (deliveries, support tickets, vehicle usage and
warehouse inventory) are loaded into typed raw tables, cleaned into staging
frames, and merged into five dimensions, a calendar and three facts. Every
step is a DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
