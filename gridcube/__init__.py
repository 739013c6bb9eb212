"""gridcube: daily gridded climate archives as Spark DataFrame jobs.

The package turns sub-daily and daily raster fields, delivered as long pixel
tables, into standardized daily values per named region (scene), keeps them as
idempotently updated Parquet cubes and fixed-grid map tiles, and audits what the
archive holds: coverage, gaps, lateness and a catalog.

Every operator is a function from DataFrames to a DataFrame.  Nothing collects
pixels to the driver; heavy work is expressed with built-in Spark SQL functions
so that it runs inside whole-stage code generation.
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming"]
