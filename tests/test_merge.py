import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from rowkeep.functions.digests import DigestStyle
from rowkeep.operators import merge
from rowkeep.operators.merge import RecordSpec
from rowkeep.operators.ordering import SkewAwareWindow
from rowkeep.operators.skew import HOT_KEY_ROWS_CONF
from rowkeep.session import from_records, materialize
from rowkeep.warehouse import MergeCounts, Table, Warehouse
from tests.support.compare import assert_rows, collect_row_counts

COLUMNS = "id INT, name STRING"
BATCHES = [
    ([(1, "A"), (2, "B"), (3, "C")], MergeCounts(3, 0)),
    ([(1, "A"), (2, "X"), (4, "D")], MergeCounts(2, 1)),
    ([(2, "B")], MergeCounts(1, 1)),
    ([(2, "B")], MergeCounts(0, 0)),
    ([], MergeCounts(0, 0)),
]
EXPECTED_VERSIONS = [
    (1, "A", 1, 1),
    (2, "B", 1, 0),
    (3, "C", 1, 1),
    (2, "X", 2, 0),
    (4, "D", 2, 1),
    (2, "B", 3, 1),
]


def create_history(
    warehouse, columns=COLUMNS, keys=("id",), digest=DigestStyle.FRAMED, tags=()
):
    history = warehouse.history("PSA_A_B")
    history.create(RecordSpec(StructType.fromDDL(columns), keys, digest), tags)
    return history


def merge_records(warehouse, history, records):
    with warehouse.log.load("a", "b") as load:
        return history.merge(
            from_records(warehouse.spark, records, history.spec.columns), load
        )


def test_merge_semantics_on_history_table(warehouse):
    history = create_history(warehouse)
    assert [merge_records(warehouse, history, records) for records, _ in BATCHES] == [
        counts for _, counts in BATCHES
    ]
    assert_rows(
        history.read(), EXPECTED_VERSIONS, "id", "name", "load_id", "is_current"
    )
    assert_rows(
        history.current(), [(1, "A"), (2, "B"), (3, "C"), (4, "D")], "id", "name"
    )
    assert len(collect_row_counts(history.read(), "version_uid")) == len(
        EXPECTED_VERSIONS
    )


def test_merge_semantics_on_dataframes(spark):
    spec = RecordSpec(StructType.fromDDL(COLUMNS), ("id",))
    history_df = None
    for load_id, (records, _) in enumerate(BATCHES, 1):
        batch_df = merge.add_history_columns(
            from_records(spark, records, COLUMNS), spec, load_id, None
        )
        history_df = materialize(
            batch_df
            if history_df is None
            else merge.merge_history(history_df, batch_df, spec.keys)
        )
    assert_rows(history_df, EXPECTED_VERSIONS, "id", "name", "load_id", "is_current")


def test_read_is_isolated_from_concurrent_commit(spark, warehouse, monkeypatch):
    history = create_history(warehouse)
    merge_records(warehouse, history, [(1, "A")])
    load = warehouse.log.start("a", "b")
    history.merge(from_records(spark, [(1, "B")], COLUMNS), load)
    original_read = Table.read

    def read_and_commit(table, parts=None):
        df = original_read(table, parts)
        warehouse.log.complete(load)
        return df

    monkeypatch.setattr(Table, "read", read_and_commit)
    assert_rows(history.read(), [("A", 1)], "name", "is_current")
    assert_rows(history.read(), [("A", 0), ("B", 1)], "name", "is_current")


def test_keys_with_colliding_plain_digests_remain_distinct(warehouse):
    history = create_history(
        warehouse, "a INT, b INT, name STRING", ("a", "b"), DigestStyle.PLAIN
    )
    merge_records(warehouse, history, [(1, 11, "same"), (11, 1, "same")])
    assert merge_records(warehouse, history, [(1, 11, "new")]) == MergeCounts(1, 1)
    assert_rows(history.current(), [(1, 11, "new"), (11, 1, "same")], "a", "b", "name")


@pytest.mark.parametrize(
    ("digest", "appended"), [(DigestStyle.FRAMED, 1), (DigestStyle.PLAIN, 0)]
)
def test_only_framed_digest_detects_null_to_empty_string_change(
    warehouse, digest, appended
):
    history = create_history(warehouse, digest=digest)
    merge_records(warehouse, history, [(1, None)])
    assert merge_records(warehouse, history, [(1, "")]).appended == appended


def test_keyless_history_deduplicates_rows(warehouse):
    history = create_history(warehouse, keys=())
    merge_records(warehouse, history, [(None, None), (None, None), (1, "a")])
    assert merge_records(warehouse, history, [(None, None), (1, "b")]) == MergeCounts(
        1, 0
    )
    assert_rows(
        history.read(),
        [(None, None, 1), (1, "a", 1), (1, "b", 1)],
        "id",
        "name",
        "is_current",
    )


@pytest.mark.parametrize(
    ("columns", "keys", "digest"),
    [
        (COLUMNS, ("other",), "framed"),
        ("id INT, Load_Id INT", ("id",), "framed"),
        (COLUMNS, (), "plain"),
    ],
)
def test_invalid_specs_are_rejected(spark, columns, keys, digest):
    with pytest.raises(ValueError):
        RecordSpec(StructType.fromDDL(columns), keys, DigestStyle(digest))


@settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 3), st.sampled_from([None, "", "A"])),
        min_size=8,
        max_size=12,
    ),
    st.booleans(),
)
def test_multi_batch_merge_matches_sequential_merges(
    spark, configure, batches, has_hot_keys
):
    configure(HOT_KEY_ROWS_CONF, 1 if has_hot_keys else 1000)
    versions_by_key = {}
    for batch_no, batch in enumerate(batches):
        for key, name in batch.items():
            if key not in versions_by_key or versions_by_key[key][-1][1] != name:
                versions_by_key.setdefault(key, []).append((batch_no, name))

    warehouse = Warehouse.scratch(spark)
    history = create_history(warehouse, tags=StructType.fromDDL("batch_no INT").fields)
    numbered_batches = list(enumerate(batches))
    for chunk in (numbered_batches[:4], numbered_batches[4:]):
        records = [
            (batch_no, *item) for batch_no, batch in chunk for item in batch.items()
        ]
        df = from_records(spark, records, f"batch_no INT, {COLUMNS}")
        with warehouse.log.load("a", "b") as load:
            history.merge(
                df,
                load,
                batch_order=SkewAwareWindow.fit(df, ["id"], ["batch_no"]),
                key_count=df.count(),
            )

    expected = [
        (key, *version, int(version == versions[-1]))
        for key, versions in versions_by_key.items()
        for version in versions
    ]
    assert_rows(history.read(), expected, "id", "batch_no", "name", "is_current")
