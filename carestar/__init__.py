"""carestar: a Spark-native clinical warehouse.

Turns three raw clinical feeds (patient registrations, hospital stays and
medication administrations) into typed silver tables and a star schema of
five dimensions and two facts, plus the reports, data-quality checks,
incremental loads and streams that run over them.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans it and the work is spread over the cluster.
"""

__version__ = "0.1.0"
