"""A small health plan dataset of edge cases. All values and corrupt files are synthetic.

Values are drawn from small pools so that duplicates, ties, reverts to earlier values and hash collisions all occur.
The data is skewed: one hot key accounts for a third of the history and of the change feed.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from rowkeep.jobs.dataset import FILE_FEEDS, FILE_TABLES, TABLES
from tests.support.workbooks import ERROR, FORMATTED_BLANK_CELL, build_xlsx, build_zip

# Spark session config per dataset. "odd" exercises the code paths for hot keys, large batches and large files.
TABLE_SETS = {
    "sample": {},
    "odd": {
        "spark.rowkeep.hotKeyRows": "4",
        "spark.rowkeep.broadcastRows": "3",
        "spark.rowkeep.files.blockBytes": "96",
    },
    "empty": {},
}

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "SMALLINT": pa.int16(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DECIMAL": pa.decimal128(18, 2),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "BINARY": pa.binary(),
}
_SOURCE_TYPES = {
    "STRING": "nvarchar",
    "BOOLEAN": "bit",
    "TIMESTAMP_NTZ": "datetime",
    "BINARY": "timestamp",
}

_STRING_VALUES = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "-",
    "1:a",
    'say "hi"\\',
    "two\nlines\r\n",
    "é\N{GRINNING FACE}",
    "${x}",
    "\t\x01",
]
_AMOUNTS = [None, *map(Decimal, ("0.00", "-0.50", "9999999999999999.99"))]
_DATES = [
    None,
    date(1753, 1, 1),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2024, 3, 1),
    date(9999, 12, 31),
]
_TIMESTAMPS = [
    None,
    datetime(1753, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 3, 10, 2, 30, 0, 120000),
    datetime(2024, 3, 10, 2, 30, 0, 120999),
    datetime(9999, 12, 31, 23, 59, 59, 997000),
]
_DATE_STRINGS = [
    None,
    "",
    " 2024-02-29 ",
    "2023-02-29",
    "02/29/2024",
    "2/9/2024",
    "2024-03-10T02:30:00.5",
    "2024-03-01 24:00:00",
    "2024-03-01 23:59:60",
    "2024-03-01 10:00",
    "2024-03-01\n",
    "1677-09-21",
    "2262-04-10 23:59:59.999999",
    "2262-04-11",
]
_CLAIM_IDS = [-7, 0, *range(1, 24), 111, 2**53 + 1, 2**63 - 1]
_FIELDS = [
    "",
    "NA",
    "na",
    "x",
    "x",
    "x",
    "X ",
    "007",
    "a|b,c",
    'mid"quote',
    "l1\nl2\r\n",
    "bare\rreturn",
    "back\\",
    "ü",
    "12.50",
]
_KEY_FIELDS = [
    "1",
    "1",
    "1",
    "2",
    "3",
    "003",
    " +4 ",
    "-5",
    "6.0",
    "",
    "NULL",
    "9223372036854775808",
    "12345",
]
_CELLS = [
    None,
    "x",
    "x",
    "x",
    "",
    "N/A",
    " padded ",
    "a<b",
    40,
    12.5,
    1e-07,
    True,
    ERROR,
    datetime(2024, 3, 10, 2, 30),
]
_FILE_NAMES = [
    "a",
    "B",
    "_first",
    ".hidden",
    "b (2)",
    "b+fix",
    "c[1]",
    "d{x}",
    "e%20",
    "f:g",
    "h*",
    "é",
    "z",
    "zz",
    "zzz",
]


def get_column_types(table):
    return dict(
        column.split() for column in TABLES[table].replace("(18, 2)", "").split(",")
    )


def write(output_dir, tables):
    for name, rows in tables.items():
        schema = pa.schema(
            {
                column: _ARROW_TYPES[sql_type]
                for column, sql_type in get_column_types(name).items()
            }
        )
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def build_empty_tables():
    """Return tables with no data or previous loads; only the catalog and load config are populated."""
    return dict.fromkeys(TABLES, ()) | {
        "catalog_columns": _build_catalog(),
        "load_configs": _build_configs()[:1],
    }


def build_random_tables(seed):
    rng = random.Random(seed)
    row_images = {
        claim_id: _generate_claim_images(rng, claim_id) for claim_id in _CLAIM_IDS
    }
    line_keys = [
        (claim_id, line_no) for claim_id in _CLAIM_IDS for line_no in (1, 11, 111)
    ]
    history = [
        (
            version_id,
            rng.randrange(1, 14),
            rng.choice([0, 0, 1, 1, 2]),
            3,
            *rng.choice(row_images[_choose_skewed_key(rng, _CLAIM_IDS[2:])]),
        )
        for version_id in rng.sample(range(-50, 900), 120)
    ]
    return {
        "claims": [
            rng.choice(row_images[claim_id])
            for claim_id in _CLAIM_IDS
            if rng.random() < 0.85
        ],
        "claim_lines": [
            (
                *key,
                rng.choice([None, 1]),
                rng.choice(_STRING_VALUES),
                rng.choice([None, -1]),
                rng.choice(_AMOUNTS),
                rng.choice(_TIMESTAMPS),
            )
            for key in line_keys
            if rng.random() < 0.8
        ],
        "tracked_changes": _generate_changes(rng, line_keys),
        "claim_history": history,
        "member_snapshots": _generate_snapshots(rng),
        "catalog_columns": _build_catalog(),
        "load_log": _log(rng),
        "table_registry": [
            (4, "stg_careplan_claims", "psa_careplan_claims", 5),
            (9, "STG_LAB_RESULTS", "PSA_LAB_RESULTS", None),
            (7, "STG_LAB_RESULTS", "PSA_LAB_RESULTS", -1),
            (8, "STG_BANK_PAYMENTS", "PSA_OTHER", None),
        ],
        "data_sources": [
            (8, "CAREPLAN"),
            (5, "CAREPLAN"),
            (2, "careplan"),
            (1, None),
            (3, "LAB "),
        ],
        "load_configs": _build_configs(),
        **_generate_file_tables(rng),
        "claims_altered": [
            _apply_schema_drift(rng, rng.choice(row_images[claim_id]))
            for claim_id in _CLAIM_IDS[1:]
        ],
    }


def _choose_skewed_key(rng, keys):
    return keys[0] if rng.random() < 1 / 3 else rng.choice(keys)


def _generate_claim_images(rng, claim_id):
    pools = [
        [None, 1, 2, 3, 99],
        [None, 7],
        _STRING_VALUES,
        [None, 0, 255],
        [None, True, False],
        _AMOUNTS,
        _AMOUNTS,
        _DATES,
    ]
    pools += [
        _TIMESTAMPS,
        _TIMESTAMPS,
        _DATE_STRINGS,
        _STRING_VALUES,
        [bytes(8), b"\xff" * 8],
    ]
    row_images = [[rng.choice(pool) for pool in pools]]
    for index in (rng.randrange(len(pools)), rng.choice([2, 8, 11])):
        row_images.append(
            [
                *row_images[-1][:index],
                rng.choice(pools[index]),
                *row_images[-1][index + 1 :],
            ]
        )
    return [(claim_id, *row_image) for row_image in row_images]


def _apply_schema_drift(rng, claim):
    """Return the claim with its priority column dropped and new, mostly null columns added."""
    pools = [["", "D1"], _AMOUNTS, _TIMESTAMPS, [0, 77], [0, 1]]
    denial_code, *appended_values = (
        rng.choice([*[None] * 8, rng.choice(pool)]) for pool in pools
    )
    return (*claim[:4], denial_code, *claim[5:], *appended_values)


def _generate_changes(rng, line_keys):
    keys = [
        *(("claims", claim_id, 0) for claim_id in _CLAIM_IDS[3:]),
        *(("claim_lines", *key) for key in line_keys),
    ]
    changes = {}
    for _ in range(400):
        version, key = rng.randrange(150), _choose_skewed_key(rng, keys)
        committed_at = datetime(2024, 3, 1) + timedelta(
            hours=version * 4.12, microseconds=rng.choice([0, 0, 999])
        )
        changes[version, key] = (version, *key, rng.choice("IUUD"), committed_at)
    rows = [row for row in changes.values() for _ in range(rng.choice([1, 1, 1, 3]))]
    rng.shuffle(rows)
    return rows


def _generate_snapshots(rng):
    member_attributes = [
        ("ab", None, "c"),
        ("a", None, "bc"),
        ("ab", None, "c"),
        ("é\N{GRINNING FACE}", _DATES[1], ""),
        (None, None, None),
        ("", None, None),
    ]
    return [
        (
            row_id,
            date(2024, rng.choice([1, 2, 3, 5, 6]), 1),
            _choose_skewed_key(rng, range(1, 20)),
            *rng.choice(member_attributes),
            None,
            rng.choice(_AMOUNTS[:1] * 5 + _AMOUNTS),
        )
        for row_id in rng.sample(range(1000), 150)
    ]


def _log(rng):
    entries = []
    for load_id in (*range(1, 7), *range(8, 13)):
        started_at = datetime(2024, 3, 4) + timedelta(days=2 * load_id)
        table = rng.choice(["claims", "CLAIMS", "claim_lines", "Claim_Lines"])
        version = rng.choice([None, 0, *[load_id * 10] * 6, 15])
        status = rng.choice(["COMPLETE"] * 4 + ["STARTED", "complete"])
        ended_at = rng.choice([None, *[started_at + timedelta(seconds=1.5)] * 5])
        entries.append(
            (
                load_id,
                rng.choice(["careplan", "CarePlan"]),
                table,
                version,
                status,
                started_at,
                ended_at,
            )
        )
    return [
        *entries,
        (
            0,
            "billing",
            "claims",
            149,
            "COMPLETE",
            datetime(2024, 1, 1),
            datetime(2024, 1, 2),
        ),
    ]


def _build_catalog():
    rows = []
    for table, key_columns in (
        ("claims", ["claim_id"]),
        ("claim_lines", ["line_no", "claim_id"]),
    ):
        for position, (name, sql_type) in enumerate(get_column_types(table).items(), 1):
            key_ordinal = key_columns.index(name) + 1 if name in key_columns else None
            for data_type in [
                _SOURCE_TYPES.get(sql_type, sql_type.lower()),
                *["sysname"] * (sql_type == "STRING"),
            ]:
                rows.append(
                    (
                        "careplan",
                        "dbo",
                        table,
                        position * 3,
                        name,
                        data_type,
                        8,
                        18,
                        2,
                        key_ordinal,
                        True,
                    )
                )
    edge_case_columns = [
        (10, 'a "b".c`\\', "decimal", None, None, None, 1),
        (2, "[Größe]\t", "money", 8, 19, 4, None),
        (2, "[Größe]\t", "numeric", 8, 9, 1, None),
        (3, "gone", "real", 4, 24, 0, None),
        (4, "Sized", "varbinary", -1, 0, 0, None),
        (5, "same", "xml", None, None, None, None),
    ]
    staging_columns = [
        (1, "[größe]\t", "float", 8, 19, 4, None),
        (2, "SIZED", "varbinary", -1, None, 0, None),
        (3, "old", "int", 4, 10, 0, None),
        (4, "SAME", "xml", None, None, None, None),
    ]
    return [
        *rows,
        *(
            ("Billing", schema, table, *column, False)
            for schema, table in (("dbo", "odd"), ("audit", "odd"), ("dbo", "new/one"))
            for column in edge_case_columns
        ),
        *(
            ("warehouse", "stg", "stg_billing_odd", *column, False)
            for column in staging_columns
        ),
    ]


def _build_configs():
    def build_feed_config(feed):
        primary_key = [
            {
                "column_name": key.name.upper(),
                "data_type": key.data_type,
                "length": key.length or 8,
            }
            for key in feed.keys
        ]
        return {
            "vendor_name": feed.vendor,
            "process_name": feed.process,
            "path": feed.path,
            "primary_key": primary_key,
            "delimiter": feed.layout.delimiter,
            "first_row_header": feed.layout.has_header,
            "skip_rows": feed.layout.skip_rows or None,
            "archive_file": bool(feed.archive_path),
            "archive_file_path": feed.archive_path,
            "delete_file": feed.delete_files,
        }

    tables = [
        {"name": "CLAIMS", "psa_only": True},
        {"name": "absent"},
        {"name": "claim_lines", "psa_batch_size": 20},
    ]
    db_source = {
        "type": "mssql",
        "server": "source.invalid",
        "database": "careplan",
        "schema": "dbo",
        "tables": tables,
    }
    file_sources = [
        {
            "type": file_type,
            "files": [
                build_feed_config(feed)
                for feed in FILE_FEEDS
                if feed.layout.kind == file_type
            ],
        }
        for file_type in FILE_TABLES
    ]
    invalid_sources = [
        {"type": "CSV", "files": [{}]},
        {"files": []},
        None,
        {"type": "excel", "files": []},
        {
            "type": "mssql",
            "database": "Billing",
            "schema": "",
            "tables": [{"name": "ODD", "psa_batch_size": -1}, {"name": ""}],
        },
        {"type": "csv", "tables": [{"name": "x"}]},
        {
            "type": "csv",
            "files": [
                {"archive_file": True},
                None,
                {"vendor_name": " ", "process_name": "p", "path": None},
            ],
        },
        {
            "type": "csv",
            "files": [
                {
                    "vendor_name": "Lab",
                    "process_name": "Results",
                    "path": "x",
                    "psa_batch_size": 7,
                }
            ],
        },
    ]
    documents = [
        json.dumps(
            {"source": [db_source, *file_sources], "destination": {"load_psa": True}}
        ),
        json.dumps({"source": invalid_sources}),
        json.dumps({"source": [db_source]})[:-3],
        json.dumps({"source": [db_source]}) + " trailing",
        json.dumps([{"source": [db_source]}]),
        json.dumps({"source": db_source}),
        json.dumps({"source": []}),
        "{'source': []}",
        "",
    ]
    return [
        (number, "nightly" if number == 1 else f"other_{number}", text)
        for number, text in enumerate(documents, 1)
    ]


def _generate_file_tables(rng):
    tables = {table: [] for table in FILE_TABLES.values()}
    for feed in FILE_FEEDS:
        rows = tables[FILE_TABLES[feed.layout.kind]]
        is_text = feed.layout.kind == "csv"
        extensions = (
            [".txt", ".txt", ".CSV", ".csv", ".txt.tmp"]
            if is_text
            else [".xlsx", ".xlsx", ".XLSM", ".xls", ".bak"]
        )
        content = None
        for name in _FILE_NAMES:
            if content is None or rng.random() < 0.85:
                content = (
                    _generate_text_file(rng, feed)
                    if is_text
                    else _generate_workbook(rng, feed)
                )
            folder = feed.path + rng.choice([""] * 12 + ["/old"])
            arrived_at = datetime(
                2024, 3, rng.choice([2, 14, 15, 20]), microsecond=rng.choice([0, 1])
            )
            rows.append(
                (len(rows), folder, name + rng.choice(extensions), arrived_at, content)
            )
    return tables


def _generate_file_rows(rng, feed, value_pool):
    columns = list(feed.layout.columns)
    if feed.layout.has_header and rng.random() < 0.4:
        columns = rng.sample(columns, len(columns) - rng.randrange(2))
    key_columns = [key.name for key in feed.keys]
    mostly_constant = rng.random() < 0.6
    rows = [
        [
            (
                rng.choice(_KEY_FIELDS)
                if column in key_columns
                else (
                    "x"
                    if mostly_constant and rng.random() < 0.95
                    else rng.choice(value_pool)
                )
            )
            for column in columns
        ]
        for _ in range(rng.choice([0, 1, 4, 12]))
    ]
    rows = [
        row[: rng.randrange(1, len(row))] if rng.random() < 0.1 else row for row in rows
    ]
    if rows and rng.random() < 0.1:
        rows[-1] = [*["1"] * len(columns), rng.choice(["", "extra"])]
    if feed.layout.skip_rows < 0 and rng.random() < 0.8:
        rows.append(
            [
                "TOTAL",
                str(len(rows) + rng.choice([0, 0, 0, 1])),
                rng.choice(["0.00", "12.50", "1"]),
            ]
        )
    if feed.layout.has_header:
        header = [rng.choice([column, column, column.upper()]) for column in columns]
        rows.insert(
            0, header + rng.choice([[]] * 15 + [["unknown"], [columns[0].upper()]])
        )
    return [] if rng.random() < 0.05 else rows


def _generate_text_file(rng, feed):
    delimiter = feed.layout.delimiter
    line_ending = rng.choice(["\n", "\r\n"])

    def format_field(value):
        needs_quotes = delimiter in value or "\n" in value or rng.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    lines = [
        rng.choice(["", 'report|"open', '"open'])
        for _ in range(max(feed.layout.skip_rows, 0))
    ]
    for row in _generate_file_rows(rng, feed, _FIELDS):
        lines += [""] * (rng.random() < 0.1) + [delimiter.join(map(format_field, row))]
    bom = rng.choice(["", "", "\N{ZERO WIDTH NO-BREAK SPACE}"])
    return (
        bom
        + line_ending.join(lines)
        + rng.choice(
            [
                *["", line_ending, line_ending * 2] * 4,
                f'{line_ending}1{delimiter}"never closed',
            ]
        )
    )


def _generate_workbook(rng, feed):
    rows = [
        rng.choice([[], ["Title"] * 9]) for _ in range(max(feed.layout.skip_rows, 0))
    ]
    for row in _generate_file_rows(rng, feed, _CELLS):
        rows += [[]] * (rng.random() < 0.1) + [row]
    content = build_xlsx([*rows, [FORMATTED_BLANK_CELL] * 9], inline=rng.random() < 0.5)
    return rng.choice(
        [content] * 20
        + [b"", content[: len(content) // 2], build_zip({"notes.txt": "no workbook"})]
    )
