"""Tests that workbook ingestion preserves cell values and quarantines invalid files."""

import sys
from collections import Counter
from datetime import datetime
from xml.etree.ElementTree import ParseError
from zipfile import BadZipFile

import pytest

from tests.fleets import append_rows
from tests.spreadsheets import (
    EMPTY_CELL,
    ERROR_CELL,
    NUMBER_FORMATS,
    HEADERS,
    RawCell,
    make_formatted_cell,
    make_valid_workbook,
    make_upload_row,
    make_workbook,
)
from tests.support import assert_same_table, run_sql, collect_tuples
from wearwatch.plans.workbooks import (
    workbook_ingest,
    workbook_scan,
    workbook_schema_inference,
    workbook_validation,
)
from wearwatch.sources import xlsx

MESSY_SHEET = [
    ["Fail", "s2", "Lap", "Preset_2", None, "Preset_1", "s1", "s1", "Remark", "s7"],
    [True, 2.5, 1, 3, None, 1, 1.5, 99.5, " a<b\n", None],
    [
        0,
        RawCell("n", "<f>1+1</f><v>2.0E+00</v>"),
        2,
        3.5,
        None,
        1.0,
        "12",
        99.5,
        7,
        ERROR_CELL,
    ],
    [EMPTY_CELL, "", None],
    [
        2,
        ERROR_CELL,
        None,
        True,
        None,
        3e10,
        RawCell("str", "<f>A1</f><v>x</v>"),
        99.5,
        ERROR_CELL,
    ],
    [None, None, None, None, " "],
    [1.0, -4, 4, 3, None, 1, True, 99.5, "é"],
    [1.0, -4, 4, 3, None, 1, True, 99.5, "é"],
]
EXPECTED_MESSY_ROWS = [
    (0, 1, 3, 1.5, 2.5, None, 1, " a<b\n"),
    (1, 1, None, None, 2.0, None, 0, None),
    (3, None, None, None, None, None, None, None),
    (4, None, None, None, None, None, None, None),
    (5, 1, 3, None, -4.0, None, 1, "é"),
    (6, 1, 3, None, -4.0, None, 1, "é"),
]
COLUMNS = ("seq", "preset_1", "preset_2", "s1", "s2", "s3", "fail", "remark")


@pytest.fixture
def uploads(tmp_path) -> str:
    # The corrupt files are synthetic test data.
    return append_rows(
        tmp_path / "data",
        "workbooks",
        [
            make_upload_row(1, "a.xlsx", make_workbook(MESSY_SHEET)),
            make_upload_row(2, "A.xlsx", make_workbook(MESSY_SHEET, shared=False)),
            make_upload_row(3, "b.xlsx", make_workbook(MESSY_SHEET)),
            make_upload_row(4, "b.xlsx", make_workbook(MESSY_SHEET)[:-30]),
            make_upload_row(5, "c.xlsx", None),
            make_upload_row(6, "d.xlsx", b""),
            make_upload_row(7, "d.xlsx", b""),
            make_upload_row(8, "e.xlsx", b"s1;s2\n1;2"),
            make_upload_row(
                9,
                "f.xlsx",
                make_workbook([["Preset_1", "fail", "Preset_2 "], [1, 0, 1.5]]),
            ),
            make_upload_row(10, "g.xlsx", make_workbook([HEADERS])),
            make_upload_row(11, "h.xlsx", make_workbook([])),
            make_upload_row(
                12, "i.xlsx", make_workbook([HEADERS, [1, 1], [RawCell("n", "<v>")]])
            ),
        ],
    )


def test_ingest_casts_all_cell_types(spark, uploads, tmp_path):
    readings_df = workbook_ingest(spark, uploads, tmp_path / "out")
    assert collect_tuples(
        readings_df.select("workbook_id", "equipment_id").distinct()
    ) == [(1, 101), (2, 102)]
    for workbook_id in (1, 2):
        assert (
            collect_tuples(readings_df.filter(f"workbook_id = {workbook_id}"), *COLUMNS)
            == EXPECTED_MESSY_ROWS
        )


def test_ingest_quarantines_invalid_current_uploads(spark, uploads, tmp_path):
    workbook_ingest(spark, uploads, tmp_path / "out")
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected_workbooks")
    reasons = dict(collect_tuples(rejected_df, "workbook_id", "reason"))
    assert list(reasons) == [4, 5, 7, 8, 9, 11, 12]
    assert reasons[9] == "lacks Fail,Preset_2"
    assert reasons[12].startswith("ParseError")


def test_ingest_rerun_overwrites_table(spark, uploads, tmp_path):
    workbook_ingest(spark, uploads, tmp_path / "out")
    append_rows(
        tmp_path / "data",
        "workbooks",
        [make_upload_row(20, "a.xlsx", make_valid_workbook(1.5))],
    )
    readings_df = workbook_ingest(spark, uploads, tmp_path / "out")
    assert collect_tuples(readings_df.groupBy("workbook_id").count()) == [
        (2, 6),
        (20, 1),
    ]


def test_ingest_loads_or_quarantines_every_workbook_in_directory(spark, tmp_path):
    files = {
        "unit 7/medição.xlsx": make_workbook(MESSY_SHEET),
        "unit 7/_draft [é].xlsx": make_valid_workbook(11.5),
        ".hidden.xlsx": make_valid_workbook(12.5),
        "_old/a.xlsx": make_valid_workbook(13.5),
        "_metadata.xlsx": make_valid_workbook(14.5),
        "broken.XLSX": b"made up for the test",
        "empty.xlsx": b"",
        "_empty.xlsx": b"",
        "notes.txt": b"",
    }
    for name, content in files.items():
        (tmp_path / "logs" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "logs" / name).write_bytes(content)
    readings_df = workbook_ingest(spark, f"{tmp_path}/logs", tmp_path / "out")
    assert (
        collect_tuples(readings_df.filter("s3 IS NULL"), *COLUMNS)
        == EXPECTED_MESSY_ROWS
    )
    assert collect_tuples(readings_df.dropna(subset="s3"), "s3") == [
        (11.5,),
        (12.5,),
        (13.5,),
        (14.5,),
    ]
    rejected_rows = collect_tuples(
        spark.read.parquet(f"{tmp_path}/out/rejected_workbooks"), "file_path"
    )
    rejected_names = [path.rpartition("/")[2] for (path,) in rejected_rows]
    assert rejected_names == ["_empty.xlsx", "broken.XLSX", "empty.xlsx"]
    assert collect_tuples(
        workbook_ingest(spark, f"{tmp_path}/logs/.hidden.xlsx"), "s3"
    ) == [(12.5,)]


def test_validation_marks_corrupt_workbooks_unreadable(spark, tmp_path):
    # The corruptions are synthetic test data.
    corruptions = [('row r="2"', f'row r="{n}"') for n in (10**22, 0, "x")]
    corruptions += [('r="A2"', f'r="{"Z" * 20}2"'), ("<v>8</v>", f"<v>{10**30}</v>")]
    files = [
        make_upload_row(i, f"{i}", make_workbook([HEADERS, [1]], damage=c))
        for i, c in enumerate(corruptions)
    ]
    validation_df = workbook_validation(
        spark, append_rows(tmp_path, "workbooks", files)
    )
    assert collect_tuples(validation_df, "status") == [("unreadable",)] * len(
        corruptions
    )


def test_large_sheets_preserve_order_with_or_without_cell_references(spark, tmp_path):
    extra_headers = [f"spare {i}" for i in range(30)]
    rows = [
        extra_headers + HEADERS,
        *([0] * 30 + [1, 1, *[i + 0.5] * 6, False] for i in range(2_500)),
    ]
    files = [
        make_upload_row(1, "a", make_workbook(rows)),
        make_upload_row(2, "b", make_workbook(rows, addressed=False)),
    ]
    data_dir = append_rows(tmp_path, "workbooks", files)
    expected = [
        (workbook_id, i, i + 0.5) for workbook_id in (1, 2) for i in range(2_500)
    ]
    assert (
        collect_tuples(workbook_ingest(spark, data_dir), "workbook_id", "seq", "s6")
        == expected
    )
    assert collect_tuples(workbook_validation(spark, data_dir), "n_rows") == [
        (2_500,),
        (2_500,),
    ]


def write_and_scan_workbooks(spark, data_dir, *contents: bytes) -> dict[str, list]:
    files = [
        make_upload_row(i, f"{i}.xlsx", content) for i, content in enumerate(contents)
    ]
    scanned_df = workbook_scan(spark, append_rows(data_dir, "workbooks", files))
    return scanned_df.orderBy("workbook_id", "seq").toArrow().to_pydict()


def test_scan_preserves_all_columns_and_values(spark, tmp_path):
    first_sheet = [
        [
            "Cycle",
            "Preset_1",
            "Fail",
            "Oil °C",
            "On",
            "it's `x`",
            "seq",
            "Oil °C",
            None,
            "Idle",
        ],
        [1, 1, False, 50.5, True, "n/a", 7, 1.5],
        [2, 1.5, True, "n/a", False, 2.5, 8, ERROR_CELL, "stray"],
    ]
    second_sheet = [
        [" oil\n°c", "preset 2", "ON", "Equipment ID", "cyclé"],
        [61, 4, 1, "P-7", 3],
    ]
    assert write_and_scan_workbooks(
        spark, tmp_path, make_workbook(first_sheet), make_workbook(second_sheet)
    ) == {
        "workbook_id": [0, 0, 1],
        "seq": [0, 1, 0],
        "equipment_id": [100, 100, 101],
        "preset_1": [1, None, None],
        "preset_1_text": [None, "1.5", None],
        "preset_2": [None, None, 4],
        "fail": [0, 1, None],
        "Cycle": [1, 2, 3],
        "Oil °C": [50.5, None, 61.0],
        "Oil °C_text": [None, "n/a", None],
        "Oil °C (2)": [1.5, None, None],
        "On": [True, False, True],
        "it's `x`": ["n/a", "2.5", None],
        "sheet_seq": [7, 8, None],
        "sheet_Equipment ID": [None, None, "P-7"],
        "column 9": [None, "stray", None],
        "Idle": [None, None, None],
    }


def test_scan_detects_date_columns_and_decodes_escapes(spark, tmp_path):
    _, builtin_date_format, custom_date_format, non_date_format = NUMBER_FORMATS
    headers = ["Clock", "Wear", "Note"]
    sheet = [
        headers,
        [
            make_formatted_cell(45_352, builtin_date_format),
            make_formatted_cell(1.5, non_date_format),
            "a_x000D_\nb",
        ],
        [make_formatted_cell(45_352 + 1 / 3, custom_date_format), 2.5, "_x005F_x000D_"],
        [RawCell("d", "<v>2024-03-02T06:30:00Z</v>"), 3.5, "_xD83D__xDE00_"],
    ]
    workbook_1904 = make_workbook(
        [headers, [make_formatted_cell(43_890.5, custom_date_format)]], date_1904=True
    )
    result = write_and_scan_workbooks(
        spark, tmp_path, make_workbook(sheet), workbook_1904
    )
    expected_times = [(1, 0, 0), (1, 8, 0), (2, 6, 30), (1, 12, 0)]
    assert result["Clock"] == [
        datetime(2024, 3, *day_and_time) for day_and_time in expected_times
    ]
    assert result["Wear"] == [1.5, 2.5, 3.5, None]
    assert result["Note"] == ["a\r\nb", "_x000D_", "😀", None]


def test_scan_preserves_all_values_in_sample_vendor_files(spark, fleet, tmp_path):
    is_latest = (
        "row_number() OVER (PARTITION BY file_path ORDER BY workbook_id DESC) = 1"
    )
    expected_counts, unreadable_ids = Counter(), []
    for upload in run_sql(
        fleet, f"FROM vendor_workbooks QUALIFY {is_latest} ORDER BY 1"
    ).to_pylist():
        try:
            rows = dict(
                xlsx.read_first_sheet_rows(
                    upload["file_bytes"] or b"", with_dates=False
                )
            )
        except (BadZipFile, ParseError):
            unreadable_ids.append((upload["workbook_id"],))
            continue
        cell_types = [
            cell[0] for row_no in rows.keys() - {1} for cell in rows[row_no].values()
        ]
        expected_counts[upload["workbook_id"]] = len(cell_types) - cell_types.count(
            xlsx.ERROR
        )

    scanned_df = workbook_scan(spark, fleet, tmp_path)
    actual_counts = Counter()
    for workbook_id, _, _, *values in scanned_df.collect():
        actual_counts[workbook_id] += len(values) - values.count(None)
    assert actual_counts == expected_counts
    assert "timestamp_ntz" in dict(scanned_df.dtypes).values()
    assert (
        collect_tuples(
            spark.read.parquet(f"{tmp_path}/rejected_workbooks"), "workbook_id"
        )
        == unreadable_ids
    )


def test_scan_matches_declared_schema_ingest_on_sample_fleet(spark, fleet):
    declared_df = workbook_ingest(spark, fleet)
    inferred_df = workbook_scan(spark, fleet, table="workbooks").join(
        declared_df, "workbook_id", "semi"
    )
    assert_same_table(inferred_df.select(declared_df.columns), declared_df)


def test_validation_covers_every_upload(spark, uploads):
    assert collect_tuples(workbook_validation(spark, uploads)) == [
        (1, True, "ok", None, 6, 9, None),
        (2, True, "ok", None, 6, 9, None),
        (3, False, "ok", None, 6, 9, 1),
        (4, True, "unreadable", None, None, None, None),
        (5, True, "unreadable", None, None, None, None),
        (6, False, "unreadable", None, None, None, None),
        (7, True, "unreadable", None, None, None, None),
        (8, True, "unreadable", None, None, None, None),
        (9, True, "missing_columns", "Fail,Preset_2", None, None, None),
        (10, True, "ok", None, 0, 0, None),
        (11, True, "missing_columns", "Fail,Preset_1,Preset_2", None, None, None),
        (12, True, "unreadable", None, None, None, None),
    ]


def test_types_are_inferred_from_all_cells(spark, uploads):
    schema_df = workbook_schema_inference(spark, uploads)
    assert collect_tuples(schema_df.filter("workbook_id = 3").drop("workbook_id")) == [
        (1, "Fail", 5, "text", False),
        (2, "s2", 4, "float", True),
        (3, "Lap", 4, "integer", False),
        (4, "Preset_2", 5, "text", False),
        (6, "Preset_1", 5, "integer", False),
        (7, "s1", 5, "text", False),
        (8, "s1", 5, "float", True),
        (9, "Remark", 4, "text", False),
        (10, "s7", 0, "empty", False),
    ]
    assert collect_tuples(
        schema_df.filter("workbook_id = 9 AND is_sensor"), "column_name"
    ) == [("Preset_2 ",)]
    assert (
        collect_tuples(schema_df.filter("workbook_id >= 10"), "inferred_type")
        == [("empty",)] * 9
    )


def test_required_columns_are_never_sensors(spark, tmp_path):
    content = make_workbook(
        [["Preset_1", "Preset_2", "Fail"], [1.5, 2, True], [1, None, False]]
    )
    data_dir = append_rows(tmp_path, "workbooks", [make_upload_row(1, "a", content)])
    schema_df = workbook_schema_inference(spark, data_dir)
    assert collect_tuples(schema_df, "column_no", "inferred_type", "is_sensor") == [
        (1, "float", False),
        (2, "integer", False),
        (3, "boolean", False),
    ]


@pytest.mark.usefixtures("as_if_huge")
def test_ingest_and_validation_row_counts_match_on_sample_fleet(spark, fleet):
    validation_df = workbook_validation(spark, fleet).filter(
        "is_current AND n_rows > 0"
    )
    row_counts_df = workbook_ingest(spark, fleet).groupBy("workbook_id").count()
    assert_same_table(
        row_counts_df, validation_df.selectExpr("workbook_id", "n_rows AS count")
    )


def test_reads_entire_large_sheet_without_per_cell_python_calls():
    sheet = [[100 * row + column for column in range(20)] for row in range(500)]
    content = make_workbook(sheet)
    events = []
    previous_profiler = sys.getprofile()
    sys.setprofile(lambda frame, event, arg: events.append(event))
    try:
        rows = list(xlsx.read_first_sheet_rows(content, with_dates=False))
    finally:
        sys.setprofile(previous_profiler)
    assert rows == [
        (
            row_no,
            {column: (xlsx.NUMBER, value, None) for column, value in enumerate(row, 1)},
        )
        for row_no, row in enumerate(sheet, 1)
    ]
    assert events.count("call") < sum(map(len, sheet)) / 2
