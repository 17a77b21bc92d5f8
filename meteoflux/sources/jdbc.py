"""The stored tables in a relational database, through Spark's JDBC source and sink.

Connection settings are arguments; nothing has a default password or guesses TLS from
a host name. The declared column types are passed to the database on create, and the
metrics snapshot is replaced by truncating and refilling so its declared types and
key survive.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Column types of the three tables as the database declares them.
READING_LOG_DDL = "city VARCHAR(50) NOT NULL, temperature NUMERIC(5,2) NOT NULL, timestamp TIMESTAMP NOT NULL"
ALERT_LOG_DDL = ("city VARCHAR(50) NOT NULL, temperature NUMERIC(5,2) NOT NULL, "
                 "alert_type VARCHAR(50) NOT NULL, timestamp TIMESTAMP NOT NULL")
CITY_METRICS_DDL = "city VARCHAR(50), avg_temperature NUMERIC(9,6), last_updated TIMESTAMP"


@dataclass
class JdbcTarget:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    ssl_mode: str | None = None
    batch_size: int = 10_000
    write_partitions: int | None = None
    extra: dict = field(default_factory=dict)

    def options(self) -> dict:
        opts = {"url": self.url, "batchsize": str(self.batch_size)}
        for k, v in (("user", self.user), ("password", self.password), ("driver", self.driver),
                     ("sslmode", self.ssl_mode)):
            if v is not None:
                opts[k] = v
        if self.write_partitions:
            opts["numPartitions"] = str(self.write_partitions)
        opts.update(self.extra)
        return opts


def scan_table(spark: SparkSession, target: JdbcTarget, table: str, split_column: str = "id",
               lower: int | None = None, upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Read a table in `partitions` parallel range queries on `split_column`.

    Without bounds, one small query reads them first (the min and max of the column).
    """
    reader = spark.read.format("jdbc").options(**target.options())
    if lower is None or upper is None:
        bounds = reader.option("query", f"SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi "
                                        f"FROM {table}").load().first()
        if bounds is None or bounds[0] is None:
            return reader.option("dbtable", table).load()
        lower, upper = int(bounds[0]), int(bounds[1])
    return (reader.option("dbtable", table).option("partitionColumn", split_column)
            .option("lowerBound", str(lower)).option("upperBound", str(upper + 1))
            .option("numPartitions", str(partitions)).load())


def append_rows(df: DataFrame, target: JdbcTarget, table: str, column_types: str | None = None) -> None:
    """Append rows, creating the table with `column_types` if it is absent."""
    w = df.write.format("jdbc").options(**target.options()).option("dbtable", table).mode("append")
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.save()


def replace_rows(df: DataFrame, target: JdbcTarget, table: str, column_types: str | None = None) -> None:
    """Replace a table's rows by truncating and refilling it; the table itself stays."""
    w = (df.write.format("jdbc").options(**target.options()).option("dbtable", table)
         .option("truncate", "true").mode("overwrite"))
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.save()


# Declared types of the logs when the ingest job keeps them in a database: the stored
# columns plus the message position, which makes a replayed append detectable.
POSITION_DDL = "topic VARCHAR(255), partition INTEGER, offset BIGINT, "


def position_predicates(batch: DataFrame) -> list[str]:
    """One SQL predicate per (topic, partition) covering the batch's offsets there.

    The batch is reduced to one row per source partition before it is collected, so
    this is metadata of the batch, not its rows.
    """
    from pyspark.sql import functions as F

    spans = batch.groupBy("topic", "partition").agg(F.min("offset").alias("lo"),
                                                    F.max("offset").alias("hi")).collect()
    # Identifiers are quoted: OFFSET and PARTITION are reserved words in SQL.
    return [f"\"topic\" = '{s['topic'].replace(chr(39), chr(39) * 2)}' AND \"partition\" = {s['partition']} "
            f"AND \"offset\" BETWEEN {s['lo']} AND {s['hi']}" for s in spans]


def new_positions(batch: DataFrame, stored_positions: DataFrame) -> DataFrame:
    """Rows of `batch` whose (topic, partition, offset) is not stored yet."""
    return batch.join(stored_positions.select("topic", "partition", "offset"),
                      ["topic", "partition", "offset"], "left_anti")


def stored_positions(spark: SparkSession, target: JdbcTarget, table: str,
                     predicates: list[str]) -> DataFrame:
    """Positions already in `table` within the given ranges, one read per range."""
    props = {k: v for k, v in target.options().items() if k not in ("url", "batchsize", "numPartitions")}
    return spark.read.jdbc(target.url, f'(SELECT "topic", "partition", "offset" FROM {table}) p',
                           predicates=predicates, properties=props)


def append_once(batch: DataFrame, target: JdbcTarget, table: str, column_types: str,
                read_stored=None) -> None:
    """Append rows that carry a message position, skipping positions already stored,
    so a batch replayed after a failure adds nothing twice."""
    spark = batch.sparkSession
    preds = position_predicates(batch)
    if not preds:
        return
    reader = read_stored or (lambda: stored_positions(spark, target, table, preds))
    try:
        stored = reader()
    except Exception as e:  # the table does not exist before the first append
        if "not exist" not in str(e).lower() and "not found" not in str(e).lower():
            raise
        stored = None
    rows = batch if stored is None else new_positions(batch, stored)
    append_rows(rows, target, table, column_types)
