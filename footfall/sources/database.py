"""JDBC access to a relational database, with parallel reads and writes on the executors."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from footfall.scratch import materialize, is_local_mode, scratch_path

URL_SETTING = "spark.footfall.jdbc.url"

ROWS_PER_COMMIT = 250_000


class Database:
    """JDBC client for the database at ``url``. Tables must have a bigint ``id`` column.

    ``properties`` are JDBC connection properties, such as user and password. ``connections`` is the maximum
    number of concurrent connections. ``text_type`` is the database's SQL type for unbounded text.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int = 8,
        text_type: str | None = None,
    ):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections
        self.text_type = text_type or (
            "TEXT" if url.startswith("jdbc:postgresql:") else "CLOB"
        )

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Create a client for the database configured in ``spark.footfall.jdbc.url``.

        If it is unset, local mode falls back to an embedded in-memory Derby database. That database is only
        visible within one process, so the setting is required on a cluster.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            spark,
            f"jdbc:derby:memory:{scratch_path(spark, 'database').rpartition('/')[2]};create=true",
        )

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._connect() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def has_table(self, table: str) -> bool:
        with self._connect() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            return metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()

    def read(self, table: str) -> DataFrame:
        """Read a table in parallel, partitioned into id ranges balanced by row count regardless of id gaps."""
        step = -(-self._number(f"SELECT COUNT(*) FROM {table}") // self.connections)
        bounds = []
        while step and len(bounds) < self.connections - 1:
            source = f'{table} WHERE "id" >= {bounds[-1]}' if bounds else table
            bound = self._number(
                f'SELECT "id" FROM {source} ORDER BY "id" OFFSET {step} ROWS FETCH FIRST 1 ROWS ONLY'
            )
            if bound is None:
                break
            bounds.append(bound)
        predicates = [
            f'"id" BETWEEN {low} AND {high - 1}'
            for low, high in pairwise([-(2**63), *bounds, 2**63])
        ]
        reader = self.spark.read.option("fetchsize", 10_000)
        return reader.jdbc(
            self.url, table, predicates=predicates, properties=self.properties
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Insert rows, using one transaction per id range of about ``ROWS_PER_COMMIT`` rows."""
        n_ranges = self.connections * -(
            -df.count() // (ROWS_PER_COMMIT * self.connections)
        )
        if not n_ranges:
            return
        partitioned_df = df.repartitionByRange(n_ranges, "id")
        staged_df = materialize(
            partitioned_df.withColumn("_range", spark_partition_id()), table
        )
        for first_range in range(0, n_ranges, self.connections):
            batch_df = staged_df.where(
                col("_range").between(first_range, first_range + self.connections - 1)
            )
            batch_df = (
                batch_df.repartitionById(self.connections, "_range")
                .sortWithinPartitions("id")
                .drop("_range")
            )
            batch_df.write.option("batchsize", 10_000).jdbc(
                self.url, table, "append", self.properties
            )

    def _number(self, query: str) -> int | None:
        with self._connect() as connection:
            result = connection.createStatement().executeQuery(query)
            return result.getLong(1) if result.next() else None

    @contextmanager
    def _connect(self) -> Iterator:
        """Connect through Spark's JDBC connection factory, so that drivers added with ``--jars`` are found."""
        jvm = self.spark._jvm
        settings = jvm.PythonUtils.toScalaMap(
            {**self.properties, "url": self.url, "dbtable": "none"}
        )
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            settings
        )
        connection = (
            jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
        try:
            yield connection
        finally:
            connection.close()
