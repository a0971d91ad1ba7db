"""SHA-1 hashes that identify a record, its content and each of its versions."""

from __future__ import annotations

from collections.abc import Iterable
from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from rowkeep.functions.sql import literal, quote_identifier
from rowkeep.functions.text import MICROSECOND_DIGITS, format_value_sql


class DigestStyle(StrEnum):
    """How values are concatenated before hashing.

    FRAMED length-prefixes each value, marks nulls explicitly and keeps microsecond precision, so different rows never
    share a hash. Use it for new history tables.

    PLAIN concatenates the formatted values with no separator and treats null as empty, like HASHBYTES over CONCAT in
    SQL Server. It cannot distinguish (1, 23) from (12, 3), or null from empty, and exists for compatibility with
    history tables that were built that way.

    Both hash UTF-8 bytes, which match SQL Server only for ASCII. The other two are PLAIN in SQL Server's encodings:
    NARROW uses Windows-1252, its usual code page, and WIDE encodes the content as UTF-16, as it does for any table
    with a Unicode column.
    """

    FRAMED = "framed"
    PLAIN = "plain"
    NARROW = "narrow"
    WIDE = "wide"


def _plain_concat_sql(fields: Iterable[StructField]) -> str:
    value_exprs = (
        format_value_sql(quote_identifier(field.name), field.dataType)
        for field in fields
    )
    return f"concat_ws('', {', '.join(value_exprs)})"


def _framed_concat_sql(fields: Iterable[StructField]) -> str:
    value_exprs = (
        format_value_sql(
            quote_identifier(field.name), field.dataType, MICROSECOND_DIGITS
        )
        for field in fields
    )
    prefixed_exprs = (
        f"coalesce(concat(CAST(length({expr}) AS STRING), ':', {expr}), '-')"
        for expr in value_exprs
    )
    return f"concat({', '.join(prefixed_exprs)})"


def digest_input_sql(fields: Iterable[StructField], style: DigestStyle) -> str:
    """Return SQL that concatenates `fields` into the string to be hashed."""
    return (
        _framed_concat_sql(fields)
        if style == DigestStyle.FRAMED
        else _plain_concat_sql(fields)
    )


def _encode_cp1252_sql(expr: str) -> str:
    """Return SQL that encodes `expr` as Windows-1252, replacing unsupported characters with `?`.

    Spark only supports Latin-1, which differs in bytes 0x80 to 0x9F, so those characters are translated first.
    """
    cp1252_chars = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
    latin1_chars = cp1252_chars.encode("cp1252").decode("latin-1")
    translated_expr = (
        f"translate({expr}, {literal(cp1252_chars)}, {literal(latin1_chars)})"
    )
    return rf"encode(regexp_replace({translated_expr}, r'[^\x00-\xFF]', '?'), 'ISO-8859-1')"


def record_hash(fields: Iterable[StructField], style: DigestStyle) -> Column:
    """Return the hash of a row's content as 40 hex digits."""
    input_expr = digest_input_sql(fields, style)
    if style == DigestStyle.NARROW:
        input_expr = _encode_cp1252_sql(input_expr)
    elif style == DigestStyle.WIDE:
        input_expr = f"encode({input_expr}, 'UTF-16LE')"
    return F.expr(f"sha1({input_expr})")


def record_uid(key_fields: Iterable[StructField], style: DigestStyle) -> Column:
    """Return the hash of a row's key columns as 40 hex digits. WIDE falls back to PLAIN for keys."""
    return record_hash(
        key_fields, DigestStyle.PLAIN if style == DigestStyle.WIDE else style
    )


def version_uid(key_fields: Iterable[StructField]) -> Column:
    """Return a version's id, derived from its key, `record_hash`, `load_id` and `load_seq`.

    The id is deterministic, so a retried task assigns the same ids to its rows.
    """
    load_position_sql = "CAST(load_id AS STRING), CAST(load_seq AS STRING)"
    return F.expr(
        f"sha1(concat_ws('/', {_framed_concat_sql(key_fields)}, record_hash, {load_position_sql}))"
    )
