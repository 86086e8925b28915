"""headway: bus bunching detection over live vehicle position feeds, on Spark.

Feeds of JSON position reports are decoded into flat tables, buses of one line
due at the same stop within minutes of each other are paired, and the worst stops
are ranked, named and placed on a map. Every step is a DataFrame operator that
stays distributed; ``headway.plans.jobs`` runs them end to end and
``headway.streaming`` runs them continuously.
"""

__version__ = "0.1.0"
