"""Parquet and database stores with primary keys, and the metadata recorded by each load."""
