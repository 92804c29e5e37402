"""Mountain-hut weather risk on Spark: catalog, collection, models, scoring and reports."""

__version__ = "0.1.0"
