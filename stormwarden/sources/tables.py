"""Input table schemas and readers. ``<name>.parquet`` may be a single file or a directory of files."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from stormwarden.config import SEVERITY_WEIGHTS, StreamingConfig
from stormwarden.sources.storage import is_directory, list_files

READING_TABLES = {
    "temp": "temperature_readings",
    "prec": "precipitation_readings",
    "hum": "humidity_readings",
}

# The open-data portal returns every field as a string.
READING_FIELDS = (
    "station_code",
    "observed_at",
    "observed_value",
    "station_name",
    "department",
    "municipality",
    "latitude",
    "longitude",
    "unit",
)
READING_FIELDS_WITHOUT_STATION_NAME = tuple(
    field for field in READING_FIELDS if field != "station_name"
)
INCIDENT_FIELDS = (
    "occurred_at",
    "municipality",
    "incident_type",
    "authority",
    *SEVERITY_WEIGHTS,
    "latitude",
    "longitude",
    "remarks",
)


def build_string_schema(fields: Iterable[str]) -> str:
    """Build a DDL schema in which every field is a string."""
    return ", ".join(f"{field} string" for field in fields)


SCHEMAS = {
    "temperature_readings": f"{build_string_schema(READING_FIELDS)}, published_at timestamp_ntz",
    "precipitation_readings": f"{build_string_schema(READING_FIELDS)}, published_at timestamp_ntz",
    "humidity_readings": f"{build_string_schema(READING_FIELDS_WITHOUT_STATION_NAME)}, published_at timestamp_ntz",
    "incident_reports": f"report_id bigint, {build_string_schema(INCIDENT_FIELDS)}, published_at timestamp_ntz",
    "model_scores": (
        "score_id bigint, model_name string, entity string, score_month date, fold string, probability double,"
        " scored_at timestamp_ntz"
    ),
    "portal_responses": "response_id bigint, dataset string, slice_year int, fetched_at timestamp_ntz, payload string",
    "incident_files": "file_id bigint, file_name string, csv_text string",
    "climate_zones": (
        "zone_id bigint, zone_name string, temp_normal double, prec_normal double, hum_normal double,"
        " temp_spread double, prec_spread double, hum_spread double"
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, config: StreamingConfig
) -> DataFrame:
    """Read an input table as a streaming file source."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", config.files_per_batch)
    # By default, Spark skips files copied in with a timestamp over a week older than the newest file's.
    reader = reader.option("maxFileAge", "36500d")
    path = get_table_path(data_dir, name)
    # The file source requires a directory or a glob, so use a glob for single-file tables.
    return reader.parquet(
        path if is_directory(spark, path) else get_table_path(data_dir, f"{{{name}}}")
    )


def _union_reading_tables(load: Callable[[str], DataFrame]) -> DataFrame:
    dfs = (
        load(name).selectExpr(f"'{variable}' AS variable", "*")
        for variable, name in READING_TABLES.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three raw reading tables and union them by column name, adding a ``variable`` column."""
    return _union_reading_tables(lambda name: read_table(spark, data_dir, name))


def list_reading_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reading tables' files: ``variable``, ``path``, table-relative ``name``, ``length``, ``modified``."""

    def list_table_files(table: str) -> DataFrame:
        name_expr = f"substring_index(path, '/{table}.parquet', -1) AS name"
        files_df = list_files(spark, get_table_path(data_dir, table))
        return files_df.selectExpr(
            "path", name_expr, "length", "unix_millis(modificationTime) AS modified"
        )

    return _union_reading_tables(list_table_files)


def read_reading_files(files_df: DataFrame) -> DataFrame:
    """Like :func:`read_readings`, but read only the given subset of :func:`list_reading_files`."""
    paths: dict[str, list[str]] = {table: [] for table in READING_TABLES.values()}
    for variable, path in files_df.select("variable", "path").collect():
        paths[READING_TABLES[variable]].append(path)
    return _union_reading_tables(
        lambda table: files_df.sparkSession.read.schema(SCHEMAS[table]).parquet(
            *paths[table]
        )
    )


def stream_readings(
    spark: SparkSession, data_dir: str, config: StreamingConfig
) -> DataFrame:
    """Like :func:`read_readings`, but return a streaming DataFrame."""
    return _union_reading_tables(
        lambda name: stream_table(spark, data_dir, name, config)
    )
