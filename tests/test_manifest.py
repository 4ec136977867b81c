"""Test download manifest tracking. Rows, hashes, tokens and corrupt files are synthetic."""

import hashlib
from datetime import date

import pytest

from fareloom.functions.periods import YearSpan
from fareloom.plans.manifest import changes, events, forms, registry
from fareloom.plans.quality import coverage
from tests.building import (
    append_input_file,
    make_fetch_row,
    time_after_start,
    make_support_file_row,
    make_df,
)
from tests.comparing import to_sorted_tuples


def test_late_arriving_event_does_not_override_newer_invalidation(spark, out_dir):
    manifest = events.get_manifest_table(spark, out_dir)
    assert events.read_manifest_entries(manifest).isEmpty()
    newer_events = [
        {"url": "gone", "log_id": 2, "event_kind": "invalidate"},
        {"url": "kept", "log_id": 3, "logged_at": time_after_start(seconds=1.9)},
    ]
    older_events = [
        {"url": "gone", "log_id": 1},
        {"url": "kept", "log_id": 4, "sha256": "abc"},
    ]
    for batch in (newer_events, older_events, older_events):
        events.apply_events(manifest, make_df(spark, "manifest_log", *batch))
    entries = events.read_manifest_entries(manifest).select(
        "url", "sha256", "downloaded_at"
    )
    assert to_sorted_tuples(entries) == [("kept", None, "2020-06-01T00:00:01Z")]


def test_change_detection_rerun_finds_no_new_changes(spark, out_dir):
    manifest = events.get_manifest_table(spark, out_dir)
    log_events = [
        {
            "url": "revised",
            "sha256": "",
            "size_bytes": 3,
            "logged_at": time_after_start(days=5),
        },
        {
            "url": "invalidated",
            "event_kind": "invalidate",
            "logged_at": time_after_start(days=5),
        },
        {"url": "lost"},
    ]
    events.apply_events(manifest, make_df(spark, "manifest_log", *log_events))
    archives = make_df(
        spark,
        "source_archives",
        *(make_fetch_row("x", url, b"abc") for url in ("revised", "invalidated")),
    )

    def run_change_detection():
        return to_sorted_tuples(
            changes.detect_changes(archives, manifest).select("status", "same_size")
        )

    assert run_change_detection() == [
        ("changed", True),
        ("missing", False),
        ("new", False),
    ]
    assert run_change_detection() == [
        ("missing", False),
        ("unchanged", True),
        ("unchanged", True),
    ]


def test_registry_import_skips_missing_or_malformed_files(spark, tmp_path, caplog):
    file_contents = {
        "twice": '{"u": {"path": "old"}, "u": {"local": "new", "size": 5000000000}, "v": {}}',
        "cut inside": '{"u": {"path": "p"}, "v": {"pa',
        "cut at the end": '{"u": {"path": "p"}',
        "trailing text": '{"u": {"path": "p"}} more',
        "trailing entry": '{"u": {"path": "p"}}, "x": {"path": "q"}',
        "second object": '{"u": {}}, "entries": {"v": {}}',
        "closed early": '{"u": {"path": "p"}}, "complete": true} {',
        "single quotes": "{'u': {'path': 'p'}}",
        "a list": "[1]",
        "empty": "",
        "not fetched": None,
    }
    rows = [
        make_support_file_row(name, "registry", text)
        for name, text in file_contents.items()
    ]
    append_input_file(tmp_path, "support_files", rows)
    entries = registry.run_registry_import(spark, str(tmp_path))
    assert (
        f"{len(file_contents) - 1} registry files are missing or corrupt" in caplog.text
    )
    assert to_sorted_tuples(
        entries.select("file_name", "url", "local_path", "size_bytes")
    ) == [
        ("twice", "u", "new", 5_000_000_000),
        ("twice", "v", None, None),
    ]


def test_token_extraction_allows_empty_value_but_requires_value_directly_after_id(
    spark,
):
    html = 'id="__VIEWSTATE"\n value="" id="__VIEWSTATEGENERATOR" x="1" value="b"'
    pages = make_df(spark, "form_pages", {"form_id": 1, "html": html}, {"form_id": 2})
    assert to_sorted_tuples(forms.extract_form_tokens(pages)) == [
        (1, "", None, None, "__VIEWSTATEGENERATOR"),
        (2, None, None, None, "__VIEWSTATE"),
    ]


@pytest.mark.parametrize(
    ("as_of", "n_due"),
    [
        (date(2020, 3, 31), [0, 0, 0]),
        (date(2020, 4, 1), [1, 1, 0]),
        (date(2021, 1, 1), [4, 1, 1]),
    ],
)
def test_expected_periods_follow_publication_schedule(as_of, n_due):
    due_datasets = [
        dataset
        for dataset, _, _ in coverage.iter_expected_periods(YearSpan(2020, 2020), as_of)
    ]
    assert [
        due_datasets.count(dataset) for dataset in ("coupon", "segment", "p1")
    ] == n_due
