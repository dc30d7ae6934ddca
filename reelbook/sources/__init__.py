"""Readers for rental tables in Parquet files, a catalog, a database or point-of-sale text files."""
