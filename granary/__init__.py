"""granary: a Spark-native history-keeping warehouse for grant applications.

The package lands monthly application snapshots, resolves applicants against a
company registry, keeps history in a Data Vault (hubs, links, satellites) and
publishes star-schema marts, one of which splits money across audience
categories. Every step is a DataFrame function; only ``sources`` and ``jobs``
touch storage.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs"]
