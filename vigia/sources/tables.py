"""Reading the monitor's input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of a monitor folder.
TABLES = ["watchlist", "budget_snapshots", "commitment_snapshots", "api_responses",
          "settlement_feed", "payable_feed", "payment_responses", "recipients"]


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a table inside a folder of tables: ``<root>/<name>.<fmt>``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               schema=None, **options) -> DataFrame:
    """Read a required table (Parquet, CSV or JSON); a missing table raises.

    Text formats should be given a ``schema`` so that codes stay text; CSV
    files are read with a header line unless ``header`` says otherwise.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        options.setdefault("header", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.options(**options).load(table_path(root, name, fmt))


def stream_table(spark: SparkSession, root: str, name: str, schema,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table of a folder as a file stream.

    New files are picked up as they land: those below ``<name>.parquet/`` if the
    table is a folder, otherwise those beside it whose names begin with
    ``<name>``.  ``schema`` is required, as streams never infer one.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folder = files.exists(path) and files.getFileStatus(path).isDirectory()
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if not folder:
        reader = reader.option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(root, name) if folder else root)
