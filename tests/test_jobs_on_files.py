"""Check the vendor file jobs against a reference implementation that reads and loads one file at a time."""

import json
import re
from collections import Counter
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from itertools import combinations

import pytest

from rowkeep.jobs import dataset, file_checks, file_loads, nightly, streams
from rowkeep.jobs import sql_fragments as sql
from tests.support import brute_force
from tests.support.compare import assert_rows, run_sql, read_stored_rows


def read_stored_files(data_dir, feed):
    return read_stored_rows(data_dir, dataset.FILE_TABLES[feed.layout.kind])


def parse_feed_files(data_dir, feed, by_arrival=False):
    return brute_force.read_feed(read_stored_files(data_dir, feed), feed, by_arrival)


def read_feed_records(data_dir, feed):
    return [
        record for file in parse_feed_files(data_dir, feed) for record in file.records
    ]


def get_nightly_config_entries(data_dir, list_name):
    [config] = [
        row
        for row in read_stored_rows(data_dir, "load_configs")
        if row["config_name"] == "nightly"
    ]
    return [
        entry
        for source in json.loads(config["config_json"])["source"]
        for entry in source.get(list_name, [])
    ]


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (file_loads.scan_delimited_folder, dataset.PHARMACY_FILLS),
        (file_loads.scan_headerless_files, dataset.BANK_PAYMENTS),
        (file_loads.scan_files_after_banner, dataset.BROKER_ENROLMENTS),
        (file_loads.scan_workbook_folder, dataset.NETWORK_ROSTERS),
        (file_loads.scan_workbooks_after_titles, dataset.NETWORK_FEES),
        (file_loads.scan_workbooks_without_totals, dataset.FINANCE_INVOICES),
    ],
)
def test_scans(spark, data_dir, job, feed):
    assert_rows(
        job(spark, data_dir),
        [
            (file.name, *record)
            for file in parse_feed_files(data_dir, feed)
            for record in file.records
        ],
    )


@pytest.mark.parametrize(
    ("job", "feed", "by_arrival"),
    [
        (file_loads.load_delimited_feed, dataset.PHARMACY_FILLS, False),
        (file_loads.load_keyless_feed, dataset.LAB_RESULTS, False),
        (file_loads.load_workbook_feed, dataset.NETWORK_ROSTERS, False),
        (streams.stream_delimited_files, dataset.PHARMACY_FILLS, True),
        (streams.stream_workbooks, dataset.FINANCE_INVOICES, True),
    ],
)
def test_loads(spark, data_dir, job, feed, by_arrival):
    versions, _ = brute_force.load_sequentially(
        parse_feed_files(data_dir, feed, by_arrival), feed
    )
    assert_rows(job(spark, data_dir), versions)


def test_quarantined_records(spark, data_dir):
    feed, expected = dataset.PHARMACY_FILLS, []
    for file in parse_feed_files(data_dir, feed):
        groups = brute_force.group_records_by_key(file, feed)
        for record in file.records:
            if None in (key := brute_force.parse_key(record, feed)):
                expected.append(
                    (
                        file.name,
                        "NULL_KEY" if record[0] is None else "NOT_A_NUMBER",
                        *record,
                    )
                )
            elif len(set(groups[key])) > 1:
                expected.append((file.name, "CONFLICTING_KEY", *record))
    assert_rows(file_loads.list_quarantined_records(spark, data_dir), expected)


def test_resumed_load_processes_each_file_once(spark, data_dir):
    feed = dataset.BROKER_ENROLMENTS
    stored_files = [
        file
        for file in read_stored_files(data_dir, feed)
        if file["folder"] == feed.path
    ]
    run_by_file = {
        file["file_name"]: 1 + (file["arrived_at"] >= datetime(2024, 3, 15))
        for file in stored_files
    }
    files = sorted(
        parse_feed_files(data_dir, feed), key=lambda file: run_by_file[file.name]
    )
    version_counts = Counter(
        version[2] for version in brute_force.load_sequentially(files, feed)[0]
    )
    expected = {name: (name, "LANDING", None, 0) for name in run_by_file}
    for file in files:
        archived_row = (
            file.name,
            "ARCHIVED",
            run_by_file[file.name],
            version_counts[file.name],
        )
        expected[file.name] = (
            (file.name, "REJECTED", None, 0) if file.fault else archived_row
        )
    assert_rows(file_loads.resume_file_load(spark, data_dir), expected.values())


def test_nightly_run(spark, data_dir):
    expected = []
    for entry in get_nightly_config_entries(data_dir, "tables"):
        exists = entry["name"].lower() in dataset.TABLES
        row_count = (
            len(read_stored_rows(data_dir, entry["name"].lower())) if exists else 0
        )
        expected.append(
            (
                "CAREPLAN",
                entry["name"].upper(),
                "mssql",
                "LOADED" if exists else "MISSING",
                0,
                row_count,
                0,
                row_count,
                row_count,
            )
        )
    for feed in dataset.FILE_FEEDS:
        files = parse_feed_files(data_dir, feed)
        versions, quarantined = brute_force.load_sequentially(files, feed)
        files_rejected = sum(bool(file.fault) for file in files)
        rows_read = sum(len(file.records) for file in files)
        counts = (
            files_rejected,
            rows_read,
            quarantined,
            len(versions),
            sum(version[-1] for version in versions),
        )
        expected.append(
            (
                feed.vendor.upper(),
                feed.process.upper(),
                feed.layout.kind,
                "LOADED",
                *counts,
            )
        )
    assert_rows(nightly.run_configured_load(spark, data_dir), expected)


def split_files_by_arrival(data_dir, feed, cutoff):
    """Split the feed's files into those that arrived before the cutoff and those that arrived at or after it."""
    stored_files = read_stored_files(data_dir, feed)
    return [
        brute_force.read_feed(
            [
                file
                for file in stored_files
                if (file["arrived_at"] >= cutoff) == is_late
            ],
            feed,
        )
        for is_late in (False, True)
    ]


def get_expected_history_counts(files, feed):
    versions, _ = brute_force.load_sequentially(files, feed)
    return len(versions), sum(version[-1] for version in versions)


def get_merged_table_counts(data_dir):
    statement = f"""
        WITH {sql.claim_merge_ctes(sql.EXTRACTED_CLAIMS)}
        SELECT (SELECT count(*) FROM {sql.EXTRACTED_CLAIMS}), added, versions, flagged, versions + added,
               stayed + added, (SELECT count(*) FROM {sql.EXTRACTED_LINES}), (SELECT count(*) FROM claim_lines)
        FROM (
            SELECT (SELECT count(*) FROM appended) AS added, count(*) AS versions,
                   count(*) FILTER (is_current = 1) AS flagged, flagged - count(*) FILTER (is_expired) AS stayed
            FROM kept
        )
    """
    return [column[0].as_py() for column in run_sql(data_dir, statement).columns]


def test_stage_only_run_does_not_affect_final_history(spark, data_dir):
    feed = dataset.PHARMACY_FILLS
    counts = get_merged_table_counts(data_dir)
    early, late = split_files_by_arrival(data_dir, feed, datetime(2024, 3, 10))
    before = [
        ("CLAIMS", *counts[2:4]),
        ("FILLS", *get_expected_history_counts(early, feed)),
    ]
    after = [
        ("CLAIMS", *counts[4:6]),
        ("FILLS", *get_expected_history_counts(early + late, feed)),
    ]
    expected = [
        (run_no, *sizes)
        for run_no, state in enumerate((before, before, after), 1)
        for sizes in state
    ]
    assert_rows(nightly.promote_after_stage_only_run(spark, data_dir), expected)


def test_restored_files_load_only_once(spark, data_dir):
    early, late = split_files_by_arrival(
        data_dir, dataset.BANK_PAYMENTS, datetime(2024, 3, 15)
    )
    run_by_file = {
        file.name: run_no
        for run_no, files in enumerate((early, late), 1)
        for file in files
    }
    versions, _ = brute_force.load_sequentially(early + late, dataset.BANK_PAYMENTS)
    expected = [
        (*version[:-1], run_by_file[version[1]], version[-1]) for version in versions
    ]
    assert_rows(file_loads.load_retained_files(spark, data_dir), expected)


def test_file_validation_results(spark, data_dir):
    expected = {
        (kind, file["folder"], file["file_name"]): ("IGNORED", None, None, None)
        for kind, table in dataset.FILE_TABLES.items()
        for file in read_stored_rows(data_dir, table)
    }
    for feed in dataset.FILE_FEEDS:
        for file in parse_feed_files(data_dir, feed):
            result = (file.fault, None, None, None)
            if not file.fault:
                names = [name.lower() for name in file.header]
                missing = ",".join(
                    name for name in feed.layout.columns if name not in names
                )
                result = (
                    "OK",
                    len(file.records),
                    missing,
                    names != sorted(names, key=feed.layout.columns.index),
                )
            expected[feed.layout.kind, feed.path, file.name] = result
    assert_rows(
        file_checks.validate_inbound_files(spark, data_dir),
        [file + result for file, result in expected.items()],
    )


def test_file_column_metadata(spark, data_dir):
    expected = []
    for entry in get_nightly_config_entries(data_dir, "files"):
        [feed] = [feed for feed in dataset.FILE_FEEDS if feed.path == entry["path"]]
        key_metadata = {
            key["column_name"].lower(): (key["data_type"], key["length"], 0, 0, ordinal)
            for ordinal, key in enumerate(entry.get("primary_key", []), 1)
        }
        for file in [
            file for file in parse_feed_files(data_dir, feed) if not file.fault
        ][:1]:
            for column_id, name in enumerate(["SOURCE_FILE_NAME", *file.header], 1):
                metadata = key_metadata.get(name.lower(), ("varchar", 0, 0, 0, None))
                expected.append(
                    (
                        feed.vendor.upper(),
                        feed.process.upper(),
                        column_id,
                        name,
                        *metadata,
                    )
                )
    assert_rows(file_checks.describe_file_columns(spark, data_dir), expected)


def test_key_casting(spark, data_dir):
    expected = []
    for file in parse_feed_files(data_dir, dataset.BROKER_ENROLMENTS):
        for record in file.records:
            member_id, plan_code = brute_force.parse_key(
                record, dataset.BROKER_ENROLMENTS
            )
            failures = {
                "NULL_KEY": None in record[:2],
                "NOT_A_NUMBER": member_id is None,
                "TOO_LONG": plan_code is None,
            }
            status = next((name for name, failed in failures.items() if failed), "OK")
            expected.append((file.name, *record[:2], member_id, plan_code, status))
    assert_rows(file_checks.cast_file_keys(spark, data_dir), expected)


def test_conflicting_keys(spark, data_dir):
    expected = [
        (file.name, *key, len(records), len(set(records)), len(set(records)) > 1)
        for file in parse_feed_files(data_dir, dataset.PHARMACY_FILLS)
        for key, records in brute_force.group_records_by_key(
            file, dataset.PHARMACY_FILLS
        ).items()
        if len(records) > 1
    ]
    assert_rows(file_checks.find_conflicting_keys(spark, data_dir), expected)


def test_control_totals(spark, data_dir):
    def parse_amount(text):
        return (
            Decimal(text)
            if re.fullmatch(r"-?[0-9]{1,12}\.[0-9]{2}", text or "")
            else None
        )

    feed, expected = dataset.BANK_PAYMENTS, []
    for file in parse_feed_files(
        data_dir, replace(feed, layout=replace(feed.layout, skip_rows=0))
    ):
        if file.fault:
            continue
        trailer = (
            file.records.pop()
            if file.records and file.records[-1][0] == "TOTAL"
            else None
        )
        declared_records = (
            int(trailer[1])
            if trailer and re.fullmatch("[0-9]{1,18}", trailer[1] or "")
            else None
        )
        declared_sum = trailer and parse_amount(trailer[2])
        amount_sum = sum(parse_amount(record[2]) or 0 for record in file.records)
        failures = {
            "NO_TOTAL": not trailer,
            "COUNT_DIFFERS": declared_records != len(file.records),
            "SUM_DIFFERS": declared_sum != amount_sum,
        }
        status = next((name for name, failed in failures.items() if failed), "OK")
        expected.append(
            (
                file.name,
                len(file.records),
                declared_records,
                amount_sum,
                declared_sum,
                status,
            )
        )
    assert_rows(file_checks.check_control_totals(spark, data_dir), expected)


def test_column_profiles(spark, data_dir):
    expected = []
    for feed in (feed for feed in dataset.FILE_FEEDS if feed.layout.kind == "csv"):
        records = read_feed_records(data_dir, feed)
        for index, name in enumerate(feed.layout.columns):
            values = [record[index] for record in records if record[index] is not None]
            lengths = [agg(map(len, values), default=None) for agg in (min, max)]
            numeric_counts = [
                sum(bool(re.fullmatch(pattern, value)) for value in values)
                for pattern in ("[+-]?[0-9]{1,18}", "0[0-9]+")
            ]
            counts = (len(records), len(records) - len(values), len(set(values)))
            expected.append(
                (
                    f"{feed.vendor}/{feed.process}",
                    name,
                    *counts,
                    *lengths,
                    *numeric_counts,
                )
            )
    assert_rows(file_checks.profile_feed_columns(spark, data_dir), expected)


def test_candidate_keys(spark, data_dir):
    names = dataset.LAB_RESULTS.layout.columns
    records = set(read_feed_records(data_dir, dataset.LAB_RESULTS))
    candidates = {}
    for indices in (
        indices for width in range(1, 5) for indices in combinations(range(4), width)
    ):
        distinct_count = len(
            {tuple(record[index] for index in indices) for record in records}
        )
        if (
            records
            and distinct_count * 10 >= len(records) * 9
            and not any(set(key) < set(indices) for key in candidates)
        ):
            candidates[indices] = (
                ",".join(names[index] for index in indices),
                len(indices),
                distinct_count,
                len(records),
            )
    assert_rows(
        file_checks.discover_candidate_keys(spark, data_dir), candidates.values()
    )


def test_orphan_references(spark, data_dir):
    def read_ids(table, column):
        return [row[column] for row in read_stored_rows(data_dir, table)]

    paid_claim_ids = [
        brute_force.parse_bigint(record[1])
        for record in read_feed_records(data_dir, dataset.BANK_PAYMENTS)
    ]
    checks = {
        "line_claim": (
            read_ids("claim_lines", "claim_id"),
            {None, *read_ids("claims", "claim_id")},
        ),
        "claim_member": (
            read_ids("claims", "member_id"),
            {None, *read_ids("member_snapshots", "member_id")},
        ),
        "payment_claim": (paid_claim_ids, {None, *read_ids("claims", "claim_id")}),
    }
    expected = [
        (name, key, count)
        for name, (foreign_keys, parent_keys) in checks.items()
        for key, count in Counter(foreign_keys).items()
        if key not in parent_keys
    ]
    assert_rows(file_checks.find_orphan_references(spark, data_dir), expected)
