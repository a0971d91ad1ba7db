"""Jobs that hash, cast and serialize source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowkeep.functions.digests import DigestStyle, record_hash, record_uid
from rowkeep.functions.text import MICROSECOND_DIGITS
from rowkeep.jobs import dataset
from rowkeep.jobs import sql_fragments as sql
from rowkeep.operators import columns, envelopes, merge
from rowkeep.operators.audit import key_digest_collisions
from rowkeep.operators.catalog import table_descriptors
from rowkeep.warehouse import Feed, Table, Warehouse

_LINE_KEY = dataset.TRACKED_KEYS["claim_lines"]
_DATE_LIKE_COLUMNS = ["service_date", "received_dt", "closed_dt", "onset_dt"]


def add_history_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim line's version ID, source ID, and plain and framed digests, as computed by an initial load."""
    claim_lines = dataset.read_table(spark, data_dir, "claim_lines")
    spec = merge.RecordSpec(claim_lines.schema, _LINE_KEY, DigestStyle.PLAIN)
    source_id = dataset.create_seeded_warehouse(
        spark, data_dir, "data_sources"
    ).data_sources.id_of(dataset.SOURCE_DATABASE)
    framed_digests = {
        "framed_uid": record_uid(spec.key_fields, DigestStyle.FRAMED),
        "framed_hash": record_hash(spec.columns, DigestStyle.FRAMED),
    }
    versions = merge.add_history_columns(
        claim_lines, spec, load_id=1, data_source_id=source_id
    ).withColumns(framed_digests)
    return versions.selectExpr(
        "version_uid",
        "record_uid",
        "record_hash",
        *framed_digests,
        "data_source_id",
        *_LINE_KEY,
    )


LINE_DIGESTS_SQL = f"""
SELECT sha1(concat_ws('/', framed_key, record_hash, 1, 1)) AS version_uid,
       sha1(concat(claim_id, line_no)) AS record_uid, record_hash, sha1(framed_key) AS framed_uid,
       {sql.framed_digest(sql.LINE_TEXT_EXPRS.values())} AS framed_hash,
       {sql.CAREPLAN_ID} AS data_source_id, claim_id, line_no
FROM (
    SELECT *, {sql.plain_digest(sql.LINE_TEXT_EXPRS.values())} AS record_hash,
           concat(length(claim_id::VARCHAR), ':', claim_id, length(line_no::VARCHAR), ':', line_no) AS framed_key
    FROM claim_lines
)
"""


def find_key_digest_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim lines whose plain key digests collide, such as keys (1, 11) and (11, 1)."""
    return key_digest_collisions(
        dataset.read_table(spark, data_dir, "claim_lines"), _LINE_KEY
    )


KEY_COLLISIONS_SQL = """
SELECT claim_id, line_no, sha1(concat(claim_id, line_no)) AS record_uid,
       count(*) OVER (PARTITION BY record_uid) AS keys_sharing
FROM claim_lines QUALIFY keys_sharing > 1
"""


def coerce_datetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all date-like claim columns to timestamps. Invalid dates and out-of-range sentinel values become null."""
    claims = columns.coerce_datetimes(dataset.read_table(spark, data_dir, "claims"))
    return claims.selectExpr(
        "claim_id",
        *(name for name, data_type in claims.dtypes if data_type == "timestamp_ntz"),
    )


_IN_RANGE_TIMESTAMPS = ", ".join(
    f"if({name}::DATE BETWEEN '1677-09-22' AND '2262-04-10', {name}::TIMESTAMP, NULL) AS {name}"
    for name in _DATE_LIKE_COLUMNS
)
CLAIM_TIMESTAMPS_SQL = rf"""
SELECT claim_id, {_IN_RANGE_TIMESTAMPS}
FROM (
    SELECT * REPLACE (CASE
        WHEN regexp_full_match(typed, '\d\d/\d\d/\d{{4}}') THEN try_strptime(typed, '%m/%d/%Y')
        WHEN regexp_full_match(typed, '\d{{4}}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?)?')
            THEN try_cast(typed AS TIMESTAMP)
    END AS onset_dt)
    FROM (SELECT *, trim(onset_dt, ' ') AS typed FROM claims)
)
"""


def _stage_envelopes(spark: SparkSession, feed: Feed, envelope_df: DataFrame) -> Table:
    stage = Warehouse.scratch(spark).stage(feed.stage_name)
    stage.create(envelopes.ENVELOPE_SCHEMA)
    stage.append(envelope_df)
    return stage


def stage_json_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every claim line as a JSON envelope, and return the staged rows."""
    envelope_df = envelopes.pack_envelopes(
        dataset.read_table(spark, data_dir, "claim_lines")
    )
    return _stage_envelopes(spark, dataset.CLAIM_LINES, envelope_df).read()


def unpack_json_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the claims as JSON envelopes, then deserialize the staged rows using the catalog's column types."""
    envelope_df = envelopes.pack_envelopes(
        dataset.read_table(spark, data_dir, "claims"), MICROSECOND_DIGITS
    )
    stage = _stage_envelopes(spark, dataset.CLAIMS, envelope_df)
    catalog = dataset.read_source_catalog(spark, data_dir)
    descriptors = table_descriptors(
        catalog, dataset.SOURCE_DATABASE, dataset.SOURCE_SCHEMA, "claims"
    )
    return dataset.format_claims(envelopes.unpack_envelopes(stage.read(), descriptors))


FORMATTED_CLAIMS_SQL = f"SELECT {sql.CLAIM_OUTPUT_COLUMNS} FROM claims"
