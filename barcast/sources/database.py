"""JDBC access to relational databases, using caller-supplied connection settings."""

import dataclasses
import hashlib
import re
import uuid
from collections.abc import Mapping
from contextlib import closing, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from barcast.scratch import materialize, is_local_mode, scratch_scope

JDBC_URL_KEY = "spark.barcast.jdbc.url"
JDBC_OPTION_PREFIX = "spark.barcast.jdbc.option."
MAX_NAME_BYTES = 63
MAX_WRITE_ATTEMPTS = 3
JDBC_BATCH_SIZE = 10_000


@dataclasses.dataclass(frozen=True)
class Database:
    """A JDBC URL, additional JDBC options such as `user`, and a limit on open connections."""

    url: str = dataclasses.field(repr=False)
    options: Mapping[str, str] = dataclasses.field(default_factory=dict, repr=False)
    connections: int = 8

    def create_table(self, df: DataFrame, table: str) -> None:
        """Atomically create a table from `df`. Fail if it already exists."""
        with scratch_scope():
            self.create_tables(df.sparkSession, {table: materialize(df)})

    def create_tables(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> None:
        """Create tables from materialized DataFrames. Fail without changes if any already exists.

        Rows are written to staging tables, which are then renamed in a single transaction. An
        interrupted job creates none of the target tables, provided that the database can roll back
        a rename.
        """
        self.require_absent(spark, *tables)
        staging_tables = {table: f"draft_{uuid.uuid4().hex}" for table in tables}
        try:
            for table, df in tables.items():
                self._fill(df, staging_tables[table])
            self._execute(
                spark,
                *(
                    self._renaming(staging_table, table)
                    for table, staging_table in staging_tables.items()
                ),
            )
        except BaseException:
            for staging_table in staging_tables.values():
                with suppress(Py4JJavaError):
                    self._execute(spark, f"DROP TABLE {staging_table}")
            raise

    def require_absent(self, spark: SparkSession, *tables: str) -> None:
        """Fail fast with `FileExistsError` if any of the tables already exists."""
        for table in tables:
            with suppress(Py4JJavaError):
                self._execute(spark, f"SELECT 1 FROM {table} WHERE 1 = 0")
                raise FileExistsError(f"The table {table} already exists")

    def read_query(
        self, spark: SparkSession, sql: str, split_on: str | None = None
    ) -> DataFrame:
        """Run a SQL query in the database and return the result.

        `split_on` names an integer or date column of the result, quoted as the database requires.
        The read is range-partitioned on it across connections. Without it, a single connection
        reads all rows.
        """
        subquery = f"({sql}) answer"
        reader = self._reader(spark, subquery)
        if split_on:
            bounds_query = f"(SELECT MIN({split_on}) AS low, MAX({split_on}) AS high FROM {subquery}) span"
            lower_bound, upper_bound = self._reader(spark, bounds_query).load().first()
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=split_on,
                    lowerBound=str(lower_bound),
                    upperBound=str(upper_bound),
                    numPartitions=self.connections,
                )
        return reader.load()

    def _reader(self, spark: SparkSession, relation: str) -> DataFrameReader:
        return spark.read.format("jdbc").options(
            **self.options, url=self.url, dbtable=relation, fetchsize=JDBC_BATCH_SIZE
        )

    def _fill(self, df: DataFrame, staging_table: str) -> None:
        """Load the staging table, retrying if its row count does not match `df`.

        A task lost just after committing is rerun, which would duplicate its rows.
        """
        expected_count = df.count()
        writer = df.write.format("jdbc").options(
            **self.options,
            url=self.url,
            dbtable=staging_table,
            numPartitions=self.connections,
            batchsize=JDBC_BATCH_SIZE,
        )
        for attempt in range(MAX_WRITE_ATTEMPTS):
            writer.save(mode="overwrite" if attempt else "errorifexists")
            count_df = self.read_query(
                df.sparkSession, f"SELECT COUNT(*) AS n FROM {staging_table}"
            )
            if count_df.first()[0] == expected_count:
                return
        raise RuntimeError(
            f"The database does not hold the {expected_count} rows that were written"
        )

    def _renaming(self, old_name: str, new_name: str) -> str:
        if self.url.startswith("jdbc:derby:"):
            return f"RENAME TABLE {old_name} TO {new_name}"
        return f"ALTER TABLE {old_name} RENAME TO {new_name}"

    def _execute(self, spark: SparkSession, *statements: str) -> None:
        """Run statements in one transaction."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as conn:
            conn.setAutoCommit(False)
            try:
                for statement in statements:
                    conn.createStatement().execute(statement)
                conn.commit()
            finally:
                conn.rollback()


def quote_table_name(name: str) -> str:
    """Quote a table name. Names a database would reject or truncate are sanitized and hashed."""
    if (
        not 0 < len(name.encode()) <= MAX_NAME_BYTES
        or not name.isprintable()
        or name[-1] == " "
    ):
        prefix = re.sub(r"\W", "_", name[:30], flags=re.ASCII)
        name = f"{prefix}#{hashlib.sha256(name.encode()).hexdigest()[:16]}"
    return '"' + name.replace('"', '""') + '"'


def get_session_database(spark: SparkSession) -> Database:
    """Return the database set in `spark.barcast.jdbc.url`, or a new embedded one if unset."""
    url = spark.conf.get(JDBC_URL_KEY, None)
    return (
        Database(url, get_jdbc_options(spark))
        if url
        else create_embedded_database(spark)
    )


def get_jdbc_options(spark: SparkSession) -> dict[str, str]:
    """Return the JDBC options, such as `user`, set under `spark.barcast.jdbc.option.*`."""
    settings = spark.conf.getAll.items()
    return {
        k.removeprefix(JDBC_OPTION_PREFIX): v
        for k, v in settings
        if k.startswith(JDBC_OPTION_PREFIX)
    }


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database. It is private to this process, so it needs local mode."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {JDBC_URL_KEY} to a database that all executors can reach."
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return Database(
        f"jdbc:derby:memory:barcast{uuid.uuid4().hex};create=true", connections=4
    )
