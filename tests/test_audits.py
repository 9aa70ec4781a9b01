"""Audits and log-hygiene jobs against the same results stated in SQL."""

from __future__ import annotations

import pytest
from comparison import assert_same_rows, data_dir

from chorus.plans import audits as au

STAR_AUDITS = [
    (au.audit_primary_keys, au.AUDIT_PRIMARY_KEYS_SQL),
    (au.audit_foreign_keys, au.AUDIT_FOREIGN_KEYS_SQL),
    (au.audit_required_columns, au.AUDIT_REQUIRED_COLUMNS_SQL),
    (au.unmatched_plays, au.UNMATCHED_PLAYS_SQL),
]

LOG_AUDITS = [
    (au.audit_long_text, au.AUDIT_LONG_TEXT_SQL),
    (au.profile_log_columns, au.PROFILE_LOG_COLUMNS_SQL),
    (au.duplicate_log_records, au.DUPLICATE_LOG_RECORDS_SQL),
    (au.late_log_records, au.LATE_LOG_RECORDS_SQL),
    (au.session_id_conflicts, au.SESSION_ID_CONFLICTS_SQL),
]


def _ids(jobs):
    return [job.__name__ for job, _ in jobs]


@pytest.mark.parametrize("job, sql", STAR_AUDITS, ids=_ids(STAR_AUDITS))
def test_star_audits(spark, job, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(job(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", LOG_AUDITS, ids=_ids(LOG_AUDITS))
def test_log_audits(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


def test_required_columns_report_odd_nulls(spark):
    rows = au.audit_required_columns(spark, data_dir("odd")).collect()
    failing = {(r.table_name, r.column_name) for r in rows if r.fails_insert}
    assert ("users", "first_name") in failing
    assert ("songplay", "location") in failing
    assert len(rows) == sum(len([c for c in s.required if c not in s.generated]) for s in au.STAR_TABLES)
