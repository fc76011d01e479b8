"""JDBC tables: the sensor registry and the relational copy of enriched readings.

Connection options (url, driver, user, password) always come from the caller. Large tables are
read in parallel with ``partition_column``/bounds, otherwise Spark uses a single connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(spark: SparkSession, options: dict, table: str, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int | None = None) -> DataFrame:
    """Read a relational table; filters on typed columns are pushed to the database."""
    reader = spark.read.format("jdbc").options(**options).option("dbtable", table)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def jdbc_execute(spark: SparkSession, options: dict, statements: list[str]) -> None:
    """Run DDL or DML statements once, from the driver, through the JVM's JDBC driver manager.

    Used for the few statements a DataFrame writer cannot express: creating a table with an
    identity column, or deleting the rows of a run that is being redone.
    """
    jvm = spark.sparkContext._jvm
    jvm.java.lang.Class.forName(options["driver"])
    props = jvm.java.util.Properties()
    for key in ("user", "password"):
        if options.get(key) is not None:
            props.setProperty(key, options[key])
    conn = jvm.java.sql.DriverManager.getConnection(options["url"], props)
    try:
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        stmt.close()
    finally:
        conn.close()


def jdbc_table_exists(spark: SparkSession, options: dict, table: str) -> bool:
    jvm = spark.sparkContext._jvm
    jvm.java.lang.Class.forName(options["driver"])
    props = jvm.java.util.Properties()
    for key in ("user", "password"):
        if options.get(key) is not None:
            props.setProperty(key, options[key])
    conn = jvm.java.sql.DriverManager.getConnection(options["url"], props)
    try:
        meta = conn.getMetaData()
        for candidate in {table, table.upper(), table.lower()}:
            rs = meta.getTables(None, None, candidate, None)
            found = rs.next()
            rs.close()
            if found:
                return True
        return False
    finally:
        conn.close()
