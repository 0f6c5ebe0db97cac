"""Target tables in the Spark catalog or a SQL database, and strategies for loading them."""
