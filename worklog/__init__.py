"""worklog: Spark jobs over the records of a working-time tracker.

Reports hours by project, customer, issue and period (running timers count
up to a fixed clock), applies bulk changes and integrity checks to entries,
projects, customers, notes and issues, turns notes and recorded tool output
into linked issue records, and rebuilds work sessions from timer commands in
batch or with Structured Streaming.
"""

from worklog.clock import Clock
from worklog.sources.tables import Tables, load_tables

__version__ = "0.1.0"

__all__ = ["Clock", "Tables", "load_tables"]
