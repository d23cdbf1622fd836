"""Read Excel workbook logs into Spark DataFrames.

Files are parsed in parallel on the executors into *sheets*: records with a ``header`` and
``rows`` of raw cells. Column resolution, casting and validation then run on those records in SQL.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearwatch.columns import FLEET_SENSORS
from wearwatch.functions.literals import quote_identifier, string, string_array
from wearwatch.functions.rowwise import count_true
from wearwatch.operators.frames import aggregate, with_columns
from wearwatch.operators.joins import lookup
from wearwatch.session import shuffle_partitions
from wearwatch.sources.folders import exists, list_skipped_files
from wearwatch.sources.scratch import staged
from wearwatch.sources.tables import SCHEMAS, VALUE_FIELDS, small_table, table_path
from wearwatch.sources.xlsx import (
    BOOLEAN,
    DATE,
    ERROR,
    NUMBER,
    TEXT,
    sheet_records,
    normalize_column_name,
)

# Column headers required in every log.
REQUIRED_TITLES = ("Fail", "Preset_1", "Preset_2")

# More distinct headers than this suggests that some sheets have data in their first row.
MAX_COLUMNS = 900

READING_FIELDS = f"workbook_id bigint, seq bigint, equipment_id bigint, {VALUE_FIELDS}, fail int, remark string"
_ROW_KEYS = ("workbook_id", "seq", "equipment_id")

_SHEET_FIELDS = """
    problem string,
    header array<struct<column_no: int, title: string, key: string>>,
    rows array<struct<
        row_no: bigint, cells: array<struct<kind: tinyint, number: double, text: string>>>>
"""

# SQL templates that cast a raw cell to each type. Incompatible cells become null.
_CONVERSIONS = {
    "preset": "IF({0}.kind = {NUMBER} AND {0}.number % 1 = 0, try_cast({0}.number AS INT), NULL)",
    "failure": "IF({0}.number IN (0, 1), INT({0}.number), NULL)",
    "integer": "IF({0}.kind = {NUMBER}, try_cast({0}.number AS BIGINT), NULL)",
    "float": "IF({0}.kind = {NUMBER}, {0}.number, NULL)",
    "boolean": "IF({0}.number IN (0, 1), {0}.number = 1, NULL)",
    "date": "IF({0}.kind = {DATE}, try_cast({0}.text AS TIMESTAMP_NTZ), NULL)",
    "text": "IF({0}.kind = {TEXT}, {0}.text, NULL)",
    "any": """CASE {0}.kind WHEN {ERROR} THEN NULL WHEN {BOOLEAN} THEN STRING({0}.number = 1)
        WHEN {NUMBER} THEN regexp_replace(STRING({0}.number), '[.]0$', '') ELSE {0}.text END""",
}
_KINDS = {
    "NUMBER": NUMBER,
    "BOOLEAN": BOOLEAN,
    "TEXT": TEXT,
    "ERROR": ERROR,
    "DATE": DATE,
}

_CELL_COUNTS = {
    "n_values": f"count_if(kind != {ERROR})",
    "n_booleans": f"count_if(kind = {BOOLEAN})",
    "n_numbers": f"count_if(kind = {NUMBER})",
    "n_whole": f"count_if(kind = {NUMBER} AND number % 1 = 0)",
}


class SheetColumn(NamedTuple):
    """Maps the leftmost sheet column matching ``key`` to output column ``name``, cast to ``type``.

    If ``misfits`` is set, the output instead holds the cells that fail the cast, as text.
    """

    key: str
    name: str
    type: str
    misfits: bool = False

    def value(self, cell: str) -> str:
        """Return the SQL expression that converts a raw cell to this column's value."""
        cast_sql = _cast_cell_sql(self.type, cell)
        return (
            f"IF({cast_sql} IS NULL, {_cast_cell_sql('any', cell)}, NULL)"
            if self.misfits
            else cast_sql
        )


_PRESET_COLUMNS = (
    SheetColumn("Preset_1", "preset_1", "preset"),
    SheetColumn("Preset_2", "preset_2", "preset"),
)
_FAIL_COLUMN = SheetColumn("Fail", "fail", "failure")
_CHECKED_COLUMNS = (
    *_PRESET_COLUMNS,
    *(SheetColumn(sensor, sensor, "float") for sensor in FLEET_SENSORS),
    _FAIL_COLUMN,
)
FLEET_COLUMNS = (*_CHECKED_COLUMNS, SheetColumn("Remark", "remark", "text"))


def read_uploads(
    spark: SparkSession, data_dir: str, table_names: Sequence[str] = ("workbooks",)
) -> DataFrame:
    """Read the first listed table found in ``data_dir``, falling back to its ``.xlsx`` files."""
    for path in (table_path(data_dir, name) for name in table_names):
        if exists(spark, path):
            return (
                spark.read.schema(SCHEMAS["workbooks"])
                .parquet(path)
                .drop("uploaded_at")
            )
    return read_workbook_files(spark, data_dir)


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read ``.xlsx`` files as uploads, using the hash of each file's path as its ID.

    Spark's reader skips empty files and names that start with ``_`` or ``.``. Those are listed
    separately and read on the executors through Arrow.
    """

    def read_bytes(uri: str) -> bytes:
        file_system, file_path = FileSystem.from_uri(uri)
        with file_system.open_input_file(file_path) as file:
            return file.read()

    @arrow_udf("binary")
    def read_contents(uris: pa.Array) -> pa.Array:
        return pa.array(
            [read_bytes(uri) if uri else b"" for uri in uris.to_pylist()], pa.binary()
        )

    reader = spark.read.format("binaryFile")
    files = reader.load(
        path, pathGlobFilter="*.[xX][lL][sS][xX]", recursiveFileLookup=True
    )
    files = files.select("path", "content")
    skipped_entries = [
        (name, uri if size else None)
        for name, uri, size in list_skipped_files(spark, path)
        if name.lower().endswith(".xlsx")
    ]
    if skipped_entries:
        skipped_files = small_table(spark, skipped_entries, "path string, uri string")
        files = files.join(skipped_files, "path", "left_anti")
        files = files.unionByName(
            skipped_files.select("path", read_contents("uri").alias("content"))
        )
    return files.selectExpr(
        "xxhash64(path) AS workbook_id",
        "path AS file_path",
        "BIGINT(NULL) AS equipment_id",
        "content AS file_bytes",
    )


def get_latest_ids_per_path(uploads: DataFrame) -> DataFrame:
    """Return the highest ``workbook_id`` for each ``file_path``."""
    return aggregate(uploads, ["file_path"], workbook_id="max(workbook_id)")


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each path, selected without reading the file contents."""
    latest_ids = staged(get_latest_ids_per_path(uploads).select("workbook_id"))
    return lookup(uploads, latest_ids, ["workbook_id"], "left_semi", spread_by=None)


def unpack(uploads: DataFrame, free_form: bool = False) -> DataFrame:
    """Parse uploads into sheets. With ``free_form`` (see ``sheet_records``), no column is required.

    Upload metadata columns are preserved. ``status`` is ``ok``, ``unreadable`` or
    ``missing_columns``, in which case ``missing_names`` lists them. Parsing is far more expensive
    than reading, so the files are first repartitioned to balance the load.
    """
    spark = uploads.sparkSession
    n_partitions = min(
        shuffle_partitions(spark), 4 * spark.sparkContext.defaultParallelism
    )
    repartitioned = uploads.repartition(n_partitions, "workbook_id")
    schema = StructType(
        [*repartitioned.drop("file_bytes").schema, *StructType.fromDDL(_SHEET_FIELDS)]
    )
    sheets = repartitioned.mapInArrow(
        partial(sheet_records, to_arrow_schema(schema), free_form), schema
    )

    missing_columns = f"array_except({string_array(() if free_form else REQUIRED_TITLES)}, header.title)"
    readable_status = f"IF(size({missing_columns}) > 0, 'missing_columns', 'ok')"
    return with_columns(
        sheets,
        status=f"IF(problem IS NULL, {readable_status}, 'unreadable')",
        missing_names=f"IF(problem IS NULL, nullif(array_join({missing_columns}, ','), ''), NULL)",
    )


def get_rejected_uploads(sheets: DataFrame) -> DataFrame:
    """Return one row per invalid upload, with the rejection reason."""
    reason = "coalesce(problem, concat('lacks ', missing_names)) AS reason"
    rejected = sheets.where("status != 'ok'")
    return rejected.selectExpr("workbook_id", "file_path", "status", reason).distinct()


def extract_readings(
    sheets: DataFrame, columns: Sequence[SheetColumn] = FLEET_COLUMNS
) -> DataFrame:
    """Return typed rows from valid sheets. ``seq`` is the zero-based row index below the header."""
    rows = _select_cells(
        sheets.where("status = 'ok'"), ["workbook_id", "equipment_id"], columns
    )
    value_exprs = (
        f"{c.value(f'cell_{i}')} AS {quote_identifier(c.name)}"
        for i, c in enumerate(columns)
    )
    return rows.where("seq IS NOT NULL").selectExpr(*_ROW_KEYS, *value_exprs)


def audit_uploads(sheets: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    """Return one row per upload with its status and ``metadata_columns``.

    Valid uploads also get ``n_rows`` and ``bad_cells``, the number of cells nulled by casting.
    """
    group_keys = ["workbook_id", *metadata_columns, "status", "missing_names"]
    bad_cell_count = count_true(
        f"cell_{i} IS NOT NULL AND {column.value(f'cell_{i}')} IS NULL"
        for i, column in enumerate(_CHECKED_COLUMNS)
    )
    return aggregate(
        _select_cells(sheets, group_keys, _CHECKED_COLUMNS),
        group_keys,
        n_rows="IF(status = 'ok', count(seq), NULL)",
        bad_cells=f"IF(status = 'ok', sum({bad_cell_count}), NULL)",
    )


def infer_column_types(sheets: DataFrame) -> DataFrame:
    """Infer, per sheet, the type that fits all of a column's values, and flag sensor columns."""
    counts = aggregate(
        _explode_cells(sheets),
        ["workbook_id", "column_no", "column_name"],
        **_CELL_COUNTS,
    )
    inferred_type = """CASE n_values WHEN 0 THEN 'empty' WHEN n_booleans THEN 'boolean'
                  WHEN n_whole THEN 'integer' WHEN n_numbers THEN 'float' ELSE 'text' END"""
    is_required = f"array_contains({string_array(REQUIRED_TITLES)}, column_name)"
    return with_columns(counts, inferred_type=inferred_type).selectExpr(
        "* EXCEPT (n_booleans, n_numbers, n_whole)",
        f"inferred_type = 'float' AND NOT {is_required} AS is_sensor",
    )


def infer_merged_columns(
    sheets: DataFrame, max_columns: int = MAX_COLUMNS
) -> list[SheetColumn]:
    """Infer a merged schema that preserves every value across all free-form sheets.

    Headers with the same key are merged under their most frequent spelling. Each column takes the
    majority type of its cells, so occasional text does not change a sensor's type. Incompatible
    cells go to ``<name>_text``. Presets and ``fail`` are always included. Name collisions are
    resolved with a ``sheet_`` prefix. Error cells are treated as missing values.
    """
    type_count_exprs = {
        f"n_{name}": f"count({_cast_cell_sql(name, 'cell')})" for name in _CONVERSIONS
    }
    counts = aggregate(
        _explode_cells(sheets),
        ["key"],
        title="mode(column_name, true)",
        place="min(column_no)",
        n_whole="count_if(number % 1 = 0 AND abs(number) < 1e18)",
        n_numeric="count(number)",
        **type_count_exprs,
    )
    column_stats = sorted(
        counts.take(max_columns + 1), key=lambda stats: (stats.place, stats.key)
    )
    if len(column_stats) > max_columns:
        raise ValueError(
            f"the workbooks have more than max_columns={max_columns} different titles"
        )

    required = {
        c.name: c._replace(key=c.name) for c in (*_PRESET_COLUMNS, _FAIL_COLUMN)
    }
    columns = list(required.values())
    used_keys = {*_ROW_KEYS, *(stats.key for stats in column_stats)}

    def reserve_unique_name(name: str) -> str:
        while normalize_column_name(name) in used_keys:
            name = f"sheet_{name}"
        used_keys.add(normalize_column_name(name))
        return name

    for stats in column_stats:
        if not (column := required.get(stats.key)):
            name = (
                reserve_unique_name(stats.title)
                if stats.key in _ROW_KEYS
                else stats.title
            )
            columns.append(
                column := SheetColumn(stats.key, name, _majority_type(stats))
            )
        if stats[f"n_{column.type}"] < stats.n_any:
            columns.append(
                column._replace(
                    name=reserve_unique_name(f"{column.name}_text"), misfits=True
                )
            )
    return columns


def _majority_type(counts: Row) -> str:
    """Return a column's majority type. If it contains booleans, 0 and 1 also count as booleans."""
    if counts.n_boolean > max(counts.n_float, counts.n_any / 2):
        return "boolean"
    if counts.n_float > counts.n_any / 2:
        return "integer" if counts.n_whole == counts.n_numeric else "float"
    return "date" if counts.n_date > counts.n_any / 2 else "any"


def _cast_cell_sql(type_name: str, cell: str) -> str:
    return _CONVERSIONS[type_name].format(cell, **_KINDS)


def _explode_cells(sheets: DataFrame) -> DataFrame:
    """Explode sheets into one row per cell under a header. Empty cells have null values."""
    rows = sheets.selectExpr("workbook_id", "header", "inline_outer(rows)")
    header_cell_pairs = (
        "inline(arrays_zip(header, coalesce(cells, array()))) AS (heading, cell)"
    )
    return rows.selectExpr("workbook_id", header_cell_pairs).selectExpr(
        "workbook_id",
        "heading.column_no",
        "heading.title AS column_name",
        "heading.key",
        "cell",
        "cell.*",
    )


def _select_cells(
    sheets: DataFrame,
    passthrough_columns: Sequence[str],
    columns: Sequence[SheetColumn],
) -> DataFrame:
    """Return one row per sheet row, with the raw cells of ``columns`` as ``cell_0`` and so on.

    A sheet with no rows produces a single row with null ``seq`` and cells.
    """
    position_exprs = ", ".join(
        f"INT(array_position(header.key, {string(c.key)}))" for c in columns
    )
    with_positions = with_columns(sheets, places=f"array({position_exprs})")
    return with_positions.selectExpr(
        *passthrough_columns, "places", "inline_outer(rows)"
    ).selectExpr(
        *passthrough_columns,
        "row_no - 2 AS seq",
        *(f"get(cells, places[{i}] - 1) AS cell_{i}" for i in range(len(columns))),
    )
