import hashlib
import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pandas._libs.parsers import STR_NA_VALUES
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from rowkeep.functions.digests import DigestStyle, record_hash, record_uid
from rowkeep.functions.json import json_string_sql, row_to_json
from rowkeep.functions.names import STAGE_PREFIX, table_name, table_name_column
from rowkeep.functions.parsing import NULL_MARKERS, parse_as
from rowkeep.functions.sql import literal
from rowkeep.functions.text import MICROSECOND_DIGITS, format_rowversion, format_column
from rowkeep.operators.columns import (
    coerce_datetimes,
    conform_to_schema,
    normalize_columns,
)
from rowkeep.session import from_records
from tests.support.compare import assert_rows


def sha1(text, encoding="utf-8"):
    return hashlib.sha1(text.encode(encoding)).hexdigest()


def values(df, column):
    return df.select(column).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_formats_each_data_type_as_string(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    cases = [
        ("BOOLEAN", False, "0"),
        ("BIGINT", -(2**63), "-9223372036854775808"),
        ("DECIMAL(18, 2)", Decimal("-0.50"), "-0.50"),
        ("DECIMAL(20, 10)", Decimal("0.0000000001"), "0.0000000001"),
        ("DATE", date(1753, 1, 1), "1753-01-01"),
        (
            "TIMESTAMP_NTZ",
            datetime(9999, 12, 31, 23, 59, 59, 997999),
            "9999-12-31 23:59:59.997",
        ),
        ("TIMESTAMP_NTZ", datetime(2024, 3, 10, 2, 30), "2024-03-10 02:30:00.000"),
        (
            "TIMESTAMP",
            datetime(2024, 11, 3, 6, 30, 0, 500000, UTC),
            "2024-11-03 06:30:00.500",
        ),
        ("BINARY", b"\x00\xab", "0x00AB"),
        ("ARRAY<INT>", [1, None], "[1,null]"),
    ]
    schema = ", ".join(f"c{index} {case[0]}" for index, case in enumerate(cases))
    df = from_records(spark, [[case[1] for case in cases], [None] * len(cases)], schema)
    assert_rows(
        df.select(*map(format_column, df.schema)),
        [tuple(case[2] for case in cases), (None,) * len(cases)],
    )


def test_rowversion_is_padded_to_sixteen_hex_digits(spark):
    df = from_records(spark, [(b"\x07\xd1",), (None,)], "counter BINARY")
    assert values(df, format_rowversion("counter")) == ["0x00000000000007D1", None]


def test_only_framed_digests_avoid_composite_key_collisions(spark):
    df = from_records(spark, [(1, 23), (12, 3)], "a INT, b INT")
    assert values(df, record_uid(df.schema, DigestStyle.PLAIN)) == [sha1("123")] * 2
    assert values(df, record_uid(df.schema, DigestStyle.WIDE)) == [sha1("123")] * 2
    assert values(df, record_uid(df.schema, DigestStyle.FRAMED)) == [
        sha1("1:12:23"),
        sha1("2:121:3"),
    ]


def test_record_hash_by_digest_style(spark):
    record = (7, None, "", "é\N{GRINNING FACE}", datetime(2020, 1, 2, 3, 4, 5, 7008))
    df = from_records(
        spark,
        [record],
        "id INT, `a.b` STRING, `c``d` STRING, `e f` STRING, at TIMESTAMP_NTZ",
    )
    plain_input = "7é\N{GRINNING FACE}2020-01-02 03:04:05.007"
    assert values(df, record_hash(df.schema, DigestStyle.PLAIN)) == [sha1(plain_input)]
    assert values(df, record_hash(df.schema, DigestStyle.WIDE)) == [
        sha1(plain_input, "utf-16-le")
    ]
    framed_input = "1:7-0:2:é\N{GRINNING FACE}26:2020-01-02 03:04:05.007008"
    assert values(df, record_hash(df.schema, DigestStyle.FRAMED)) == [
        sha1(framed_input)
    ]


def test_narrow_digests_use_cp1252_encoding(spark):
    text = "café – 5 € Ÿ ヌ \N{GRINNING FACE}"
    df = from_records(spark, [(text,)], "note STRING")
    expected = [hashlib.sha1(text.encode("cp1252", errors="replace")).hexdigest()]
    assert values(df, record_hash(df.schema, DigestStyle.NARROW)) == expected
    assert values(df, record_uid(df.schema, DigestStyle.NARROW)) == expected


@pytest.mark.parametrize(
    ("data_type", "length", "cases"),
    [
        (
            LongType(),
            None,
            {
                "007": 7,
                " -3 ": -3,
                "+1": 1,
                "7.5": None,
                "7\n": None,
                "\t7": None,
                "٣": None,
                str(2**63): None,
            },
        ),
        (
            StringType(),
            2,
            {"\N{GRINNING FACE}é": "\N{GRINNING FACE}é", " a": " a", "ab ": None},
        ),
        (
            DecimalType(5, 2),
            None,
            {
                "1.5": Decimal("1.50"),
                "1.500": Decimal("1.50"),
                "1.505": None,
                "1e2": None,
                "1234": None,
            },
        ),
        (
            DateType(),
            None,
            {
                "02/29/2024": date(2024, 2, 29),
                "2024-03-01 00:00:00": date(2024, 3, 1),
                "2024-03-01 08:00:00": None,
            },
        ),
        (
            TimestampNTZType(),
            None,
            {
                " 2024-03-10T02:30:00.5 ": datetime(2024, 3, 10, 2, 30, 0, 500000),
                "2024": None,
                "now": None,
            },
        ),
    ],
)
def test_parse_as_returns_null_for_invalid_values(spark, data_type, length, cases):
    df = from_records(spark, [(text,) for text in cases], "text STRING")
    assert values(df, parse_as("text", data_type, length)) == list(cases.values())


def test_null_markers_match_pandas_na_values():
    assert set(NULL_MARKERS) == STR_NA_VALUES


def test_special_characters_round_trip_through_sql_literal_and_json(spark):
    text = 'it\'s \\ ${spark.master} "[q]" \n\x00 é'
    as_literal, as_json = (
        spark.range(1).selectExpr(literal(text), json_string_sql(literal(text))).first()
    )
    assert as_literal == json.loads(as_json) == text


def test_row_to_json_preserves_nulls_and_microseconds(spark):
    df = from_records(
        spark,
        [(None, b"\x01", datetime(1753, 1, 1, microsecond=5))],
        "a INT, b BINARY, c TIMESTAMP_NTZ",
    )
    assert values(df, row_to_json(df.schema, MICROSECOND_DIGITS)) == [
        '{"a":null,"b":"0x01","c":"1753-01-01T00:00:00.000005"}'
    ]


def test_table_names_match_between_python_and_spark(spark):
    df = from_records(spark, [("Straße", "fills")], "vendor STRING, process STRING")
    assert values(df, table_name_column(STAGE_PREFIX, "vendor", "process")) == [
        "STG_STRASSE_FILLS"
    ]
    assert table_name(STAGE_PREFIX, "Straße", "fills") == "STG_STRASSE_FILLS"


def test_coerce_datetimes_detects_columns_by_type_or_name(spark):
    record = (date(2024, 1, 2), "01/02/2024", "2024-01-02", datetime(9999, 12, 31), 5)
    df = from_records(
        spark,
        [record],
        "born DATE, Paid_Dt STRING, note STRING, closed TIMESTAMP_NTZ, updates INT",
    )
    assert_rows(
        coerce_datetimes(df),
        [(datetime(2024, 1, 2), datetime(2024, 1, 2), "2024-01-02", None, 5)],
    )


def test_normalize_columns_preserves_non_rowversion_binary_columns(spark):
    df = from_records(
        spark,
        [(b"\x01", b"\x01", datetime(1753, 1, 1))],
        "counter BINARY, photo BINARY, at TIMESTAMP_NTZ",
    )
    assert_rows(
        normalize_columns(df, ["counter"]),
        [("0x0000000000000001", b"\x01", "1753-01-01 00:00:00.000")],
    )


def test_conform_to_schema_matches_columns_by_name(spark):
    schema = StructType.fromDDL("id BIGINT, counter STRING, absent DATE")
    assert_rows(
        conform_to_schema(
            from_records(spark, [(b"\xff", 1)], "COUNTER BINARY, Id INT"), schema
        ),
        [(1, "0xFF", None)],
    )
    with pytest.raises(ValueError, match="surplus"):
        conform_to_schema(from_records(spark, [(1, 2)], "id INT, surplus INT"), schema)
