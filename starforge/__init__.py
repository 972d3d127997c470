"""starforge: build and query a border-arrivals star schema with Spark.

Raw arrival extracts are cleaned (state allowlist, country decode, SAS day
numbers to timestamps), landed as Parquet (full archive plus latest batch),
staged, and loaded incrementally into four dimensions and one fact with
stable surrogate keys. Data-quality checks and analytical reports run over
the raw extracts, the current version of every record, the demographics
file and the loaded star. Everything is expressed with the DataFrame, SQL
and Structured Streaming APIs so Catalyst plans the work.
"""

__all__ = ["schemas"]
