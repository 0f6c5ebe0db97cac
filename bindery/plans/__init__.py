"""Business logic for the feeds, organised by domain.

Each module contains DataFrame transformations and the queries built on them. A query takes
``(spark, data_dir)``, and its result is specified by an adjacent SQL file of the same name.
"""
