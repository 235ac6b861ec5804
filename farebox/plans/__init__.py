"""Jobs. Each public job takes ``(spark, root)``, ``root`` being a folder of tables.

Jobs that also produce files take an optional ``out`` folder; without it they
only return the result DataFrame and no action runs until the caller acts.
"""
