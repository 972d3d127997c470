"""Storage of the staging tables and the star as Parquet tables under one root folder.

Each table is a folder ``<root>/<table>`` read with its declared schema, so
an empty or missing table reads as zero rows. Rows are appended there; tables
that have to change are written anew and switched together. ``register``
exposes them to Spark SQL as catalog tables in a database of their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starforge import schemas
from starforge.operators.star import Star
from starforge.sources.versions import VersionLog, read_or_empty

STAGING_TABLES = {
    "immigration_staging": schemas.STAGING_SCHEMA,
    "usa_demographic_staging": schemas.DEMOGRAPHICS_SCHEMA,
}
TABLES = {**STAGING_TABLES, **schemas.STAR_SCHEMAS}
STORED = {**TABLES, "fact_immigration": schemas.STORED_FACT_SCHEMA}
TABLE_ORDER = ["immigration_staging", "usa_demographic_staging", "dim_visa", "dim_date",
               "dim_usa_state", "dim_country", "fact_immigration"]


class StarStore:
    """The seven tables of one star under ``root``.

    A store keeps to the versions that were current when it first read one;
    of later ones it only sees its own.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = VersionLog(spark, f"{self.root}/versions")
        self._folders: dict[str, str] | None = None

    def path(self, table: str) -> str:
        """The folder of the table's current version."""
        if self._folders is None:
            self._folders = self.log.current()
        return self._folders.get(table, f"{self.root}/{table}")

    def _switch(self, folders: dict[str, str]) -> None:
        self.log.switch(folders)
        self._folders = None

    def create_tables(self) -> None:
        """Create every table that does not exist yet, empty, with its declared schema."""
        for table, schema in STORED.items():
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(table))

    def read(self, table: str) -> DataFrame:
        """A table's rows; a table never written reads as empty."""
        return read_or_empty(self.spark, self.path(table), TABLES[table])

    def facts(self) -> DataFrame:
        """The fact with ``first_loaded_file``, the batch that stored each row."""
        return read_or_empty(self.spark, self.path("fact_immigration"), schemas.STORED_FACT_SCHEMA)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows, matching columns by name and casting to the declared types."""
        df.to(STORED[table]).write.mode("append").parquet(self.path(table))

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace a table's rows; ``df`` must not be read from the same table."""
        df.to(STORED[table]).write.mode("overwrite").parquet(self.path(table))

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Write new versions of the given tables, which may be read from this star, and switch to all at once."""
        folders = {table: f"{self.root}/{table}-{uuid.uuid4().hex}" for table in tables}
        for table, df in tables.items():
            df.to(STORED[table]).write.parquet(folders[table])
        self._switch(folders)

    def adopt(self, other: StarStore) -> None:
        """Switch all tables to those of a star that was built aside; until then readers see the old ones."""
        self._switch({table: other.path(table) for table in TABLE_ORDER})

    def star(self) -> Star:
        return Star(**{t: self.read(t) for t in schemas.STAR_SCHEMAS})

    def register(self, database: str) -> None:
        """Create the tables that ``database`` lacks and let all of them show this star's current versions.

        Columns have their declared types and text widths, so that SQL can also
        insert into the tables. Tables that exist keep their rows.
        """
        self.create_tables()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for table, schema in TABLES.items():
            name, folder = f"`{database}`.`{table}`", self.path(table)
            cols = ", ".join(f"`{f.name}` {declared_type(f)}" for f in schema.fields)
            if self.spark.catalog.tableExists(name):
                shown = {r.col_name: r.data_type for r in self.spark.sql(f"DESCRIBE EXTENDED {name}").collect()}["Location"]
                if not shown.endswith(folder.split(":", 1)[-1]):
                    self.spark.sql(f"DROP TABLE {name}")  # only the name: the files stay
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{folder}'")
            self.spark.catalog.refreshTable(name)


def declared_type(field: T.StructField) -> str:
    """The column's SQL type; text has the width that staging checks."""
    if field.dataType != T.StringType():
        return field.dataType.simpleString()
    return f"varchar({schemas.TEXT_LIMITS.get(field.name, schemas.TEXT_LIMIT)})"
