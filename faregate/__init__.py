"""faregate: turnstile ridership ETL and analytics on Apache Spark.

Raw metro turnstile exports (CSV files in mixed layouts and encodings) are
ingested, normalised to station-slot grain, cleaned, loaded insert-only into a
star warehouse and reported on, all as Spark DataFrame plans.
"""
