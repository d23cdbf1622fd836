"""Input table schemas and Parquet read/write helpers."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearwatch.columns import (
    FLEET_SENSORS,
    LOAD_COLUMN,
    ROLLING_FEATURES,
    require_columns,
)

CYCLE_FIELDS = "equipment_id bigint, seq bigint"
VALUE_FIELDS = "preset_1 int, preset_2 int, " + ", ".join(
    f"{s} double" for s in FLEET_SENSORS
)
SERIES_FIELDS = f"{CYCLE_FIELDS}, fail int, verge_of_failing int, " + ", ".join(
    f"{name} double" for name in (LOAD_COLUMN, *ROLLING_FEATURES)
)
_READING_FIELDS = (
    f"{CYCLE_FIELDS}, ts timestamp_ntz, received_at timestamp_ntz, {VALUE_FIELDS}"
)

SCHEMAS = {
    "readings": f"{_READING_FIELDS}, fail boolean, remark string",
    "new_readings": _READING_FIELDS,
    "fail_reports": f"report_id bigint, {CYCLE_FIELDS}, reported_at timestamp_ntz, fail boolean",
    "corrections": (
        f"correction_id bigint, {CYCLE_FIELDS}, issued_at timestamp_ntz, withdrawn boolean, "
        f"ts timestamp_ntz, {VALUE_FIELDS}, fail boolean"
    ),
    "machines": "equipment_id bigint, site string, kind string, remark string",
    "workbooks": (
        "workbook_id bigint, file_path string, equipment_id bigint, "
        "uploaded_at timestamp_ntz, file_bytes binary"
    ),
    "score_log": (
        "score_id bigint, scorer string, equipment_id bigint, scored_at timestamp_ntz, "
        "prob_pos double, true_class int"
    ),
}

# Always overwrite all partitions and write a _SUCCESS marker, regardless of the session config.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, ``<name>.parquet``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def require_schema(df: DataFrame, schema: str, optional: Sequence[str] = ()) -> None:
    """Raise ``ValueError`` unless ``df`` has the columns and types of the given DDL schema."""
    fields = [
        field for field in StructType.fromDDL(schema) if field.name not in optional
    ]
    require_columns(df, [field.name for field in fields])
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types[field.name]}, not {field.dataType.simpleString()}"
        for field in fields
        if actual_types[field.name] != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"columns have the wrong type: {'; '.join(mismatches)}")


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    df.write.mode("overwrite").options(**_WRITE_OPTIONS).partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
