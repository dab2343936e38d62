"""Tests for CSV import and export. All file contents generated here are synthetic, and many are deliberately malformed."""

import random
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.plain_csv import read_file
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    write_inputs,
)
from tiffin.plans import loading
from tiffin.schemas import ORDERS, RAW_TABLES, RIDERS
from tiffin.session import session_settings
from tiffin.sources.csv_export import export_csv
from tiffin.sources.csv_import import LINEAGE_COLUMNS, CsvBatch

RIDER_HEADER = ",".join(RIDERS.names)
SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "5001",
    "spark.sql.files.openCostInBytes": "1",
}
BOUNDARY_VALUES = {
    "order_datetime": [
        "2024-03-10 02:30:00",
        "2024-02-29 23:59:59.999999",
        "0001-01-01 00:00:00",
        "0000-01-01 00:00:00",
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01 00:00:00.1234567",
        "2024-01-01 00:00:00.",
        "2024-01-01T00:00:00",
        "2024-1-1 00:00:00",
        "2024-01-01",
        '"2024-01-01 00:00:00\n"',
    ],
    "item_count": [
        "007",
        "-0",
        "2147483647",
        "2147483648",
        "-2147483648",
        "2.0",
        "+2",
        " 2",
        "٣",
        '"3"',
        '""',
    ],
    "order_total": [
        "1.500",
        "1.505",
        "9" * 16,
        "9" * 17,
        "0" * 40 + "1",
        "1e3",
        "1.",
        ".5",
        "-",
        "NaN",
        '"1,5"',
    ],
    "customer_rating": ["4.123456", "4.1234567", "4.1234560"],
}


def generate_landed_files() -> list[dict]:
    rng = random.Random(3)
    tokens = [
        "a",
        "b,c,d",
        ",",
        ",",
        ",",
        '"',
        '""',
        '"x,\n"',
        "\n",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\\",
        "é🍜",
    ]
    fields = [
        "R1",
        "",
        " padded ",
        '""',
        '"two\r\nlines"',
        '"\n\n"',
        '"say ""hi"""',
        "back\\",
        "#1",
        "0917",
    ]
    boundary_records = [
        ",".join(value if name == column else "" for name in ORDERS.names)
        for column, values in BOUNDARY_VALUES.items()
        for value in values
    ]
    contents = [
        (
            "raw_orders",
            "\n".join(
                [",".join(ORDERS.names), *boundary_records, ",never,,,,,,many,,,,,"]
            ),
        ),
        (
            "raw_orders",
            ",".join(ORDERS.names)
            + "\nO1,2024-05-06 12:00:00,C1,R1,T1,Cebu,Thai,1,-5.5,29,Cash,,",
        ),
        (
            "raw_customers",
            "customer_id,customer_name,city,phone,signup_date\nC1,A,B,007,2024-02-29\n,,,,0001-01-01\n",
        ),
        *(
            ("raw_riders", text)
            for text in ("", "\n\r\n", RIDER_HEADER, f"\n{RIDER_HEADER}\r\n\r\n")
        ),
        ("raw_riders", RIDER_HEADER.upper()),
        ("raw_riders", f"\ufeff{RIDER_HEADER}\nR1,,,"),
        ("raw_riders", f'{RIDER_HEADER}\nR1,"{'very ""long"" note, ' * 20_000}",,'),
        ("raw_riders", 'wrong header\n"and unclosed'),
        *(
            (table, RIDER_HEADER)
            for table in ("", "RAW_RIDERS", "../raw_riders", "_a b+c%41=[*]")
        ),
        *(
            (
                "raw_riders",
                f"{RIDER_HEADER}\n" + "".join(rng.choices(tokens, k=1 + n % 9)),
            )
            for n in range(120)
        ),
        *(
            (
                "raw_riders",
                rng.choice(["\n", "\r\n"]).join(
                    [RIDER_HEADER, *[",".join(rng.choices(fields, k=4))] * 2]
                ),
            )
            for _ in range(30)
        ),
    ]
    return [
        {
            "file_id": file_id,
            "target_table": table,
            "landed_at": f"2025-01-0{1 + file_id % 3}",
            "content": content,
        }
        for file_id, (table, content) in enumerate(contents, -1)
    ]


@pytest.fixture(scope="module", params=["made up", "supplied"])
def data_dir(request, tmp_path_factory, data_root):
    if request.param == "supplied":
        return str(data_root / "sf0.01")
    return write_inputs(
        tmp_path_factory.mktemp("landed"), landed_files=generate_landed_files()
    )


def read_with_reference_parser(data_dir):
    for file in pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist():
        yield file["file_id"], file["target_table"], *read_file(
            file["target_table"], file["content"]
        )


def test_single_line_records_are_numbered_across_file_splits(spark, tmp_path):
    lines = "".join(
        "short\n" if n % 97 == 0 else f'R{n},"a, ""b""",,\r\n\r\n\n'
        for n in range(1, 3000)
    )
    (tmp_path / "many_riders.csv").write_bytes(
        f"\ufeff\n{RIDER_HEADER}\n{lines}".encode()
    )
    with session_settings(spark, SMALL_PARTITION_CONF):
        batch = CsvBatch(spark, [str(tmp_path)], whole_file_bytes=0)
    assert collect_sorted_rows(batch.rejections(), "record_no") == [
        (n,) for n in range(97, 3000, 97)
    ]
    expected = [(f"R{n}", 'a, "b"') for n in range(1, 3000) if n % 97]
    assert_same_rows(
        collect_sorted_rows(
            batch.of_readable_files("raw_riders"), "rider_id", "rider_name"
        ),
        expected,
    )


def test_reload_overwrites_previous_load_and_reports_rejected_files(
    warehouse, tmp_path, caplog
):
    (tmp_path / "in/raw_riders").mkdir(parents=True)
    (tmp_path / "in/new_riders.csv").write_text(
        f"{RIDER_HEADER}\nR1,Ana,Cebu,Bicycle\n"
    )
    (tmp_path / "in/raw_riders/7.csv").write_text(
        f"{RIDER_HEADER}\nR2,Bo,Cebu,Bicycle\nR3,too few\n"
    )
    for _ in range(2):
        loading.load_csv(warehouse, str(tmp_path / "in"))
    assert collect_sorted_rows(warehouse.published("raw", "raw_riders")) == [
        ("R1", "Ana", "Cebu", "Bicycle")
    ]
    file_statuses = collect_sorted_rows(
        warehouse.published("raw", "csv_files"), "file_id", "status", "reason"
    )
    assert file_statuses == [(None, "loaded", None), (7, "refused", "field_count")]
    assert "Refused 1 CSV files" in caplog.text

    rejections_df = loading.load_csv_permissive(warehouse, str(tmp_path / "in"))
    assert collect_sorted_rows(rejections_df, "record_no", "text") == [
        (2, "R3,too few")
    ]
    assert collect_sorted_rows(
        warehouse.published("raw", "raw_riders"), "rider_id"
    ) == [("R1",), ("R2",)]


def test_exports_round_trip_and_pass_strict_validation(spark, tmp_path):
    tables = generate_edge_case_tables()
    texts = [
        "\r",
        "a\r\nb",
        "a\rb",
        "\n",
        '"',
        '""',
        "\\",
        '\\"',
        "#x",
        " ",
        "\t",
        "null",
        "\0",
        "\ufeffx",
        "é" * 9000,
    ]
    tables["raw_riders"] += [dict.fromkeys(RIDERS.names, text) for text in texts]
    tables["raw_customers"] += [
        {"signup_date": "0001-01-01"},
        {"signup_date": "9999-12-31"},
    ]
    tables["raw_orders"] += [
        {"order_datetime": "0001-01-01 00:00:00.000001", "customer_rating": "0.000001"}
    ]
    tables["raw_restaurants"] = []
    source_dfs = {
        name: make_df(spark, schema, tables[name])
        for name, schema in RAW_TABLES.items()
    }
    round_trip_df = loading.export_tables(source_dfs, str(tmp_path))
    batch = CsvBatch(spark, [str(tmp_path)])
    assert collect_sorted_rows(batch.ledger().select("status").distinct()) == [
        ("loaded",)
    ]
    for name, schema in RAW_TABLES.items():
        source_rows = make_arrow_table(schema, tables[name]).to_pylist()
        expected = [
            tuple(None if value == "" else value for value in row.values())
            for row in source_rows
        ]
        assert_same_rows(
            collect_sorted_rows(
                round_trip_df.filter(round_trip_df.source_table == name), *schema.names
            ),
            expected,
        )
        assert_same_rows(
            collect_sorted_rows(batch.of_sound_files(name).drop(*LINEAGE_COLUMNS)),
            expected,
        )


def test_export_overwrites_previous_export_but_not_unrelated_files(spark, tmp_path):
    export_csv(make_df(spark, RIDERS, [("R1",), ("R2",)]), str(tmp_path), "riders")
    assert collect_sorted_rows(
        export_csv(make_df(spark, RIDERS, [("R3",)]), str(tmp_path), "riders"),
        "rider_id",
    ) == [("R3",)]
    (tmp_path / "riders/notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        export_csv(make_df(spark, RIDERS, []), str(tmp_path), "riders")
    assert (tmp_path / "riders/notes.txt").exists()
