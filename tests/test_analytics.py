"""Analytics jobs against the same results stated in SQL."""

from __future__ import annotations

import pytest
from comparison import assert_same_rows, data_dir

from chorus.plans import analytics as a

FACT_JOBS = [
    (a.top_songs_by_plays, a.TOP_SONGS_BY_PLAYS_SQL),
    (a.top_artists_by_plays, a.TOP_ARTISTS_BY_PLAYS_SQL),
    (a.plays_by_weekday_hour, a.PLAYS_BY_WEEKDAY_HOUR_SQL),
    (a.plays_by_level, a.PLAYS_BY_LEVEL_SQL),
    (a.plays_by_release_decade, a.PLAYS_BY_RELEASE_DECADE_SQL),
    (a.artist_catalog_summary, a.ARTIST_CATALOG_SUMMARY_SQL),
]

LOG_JOBS = [
    (a.daily_active_users, a.DAILY_ACTIVE_USERS_SQL),
    (a.listening_time_per_user_month, a.LISTENING_TIME_PER_USER_MONTH_SQL),
    (a.user_first_last_seen, a.USER_FIRST_LAST_SEEN_SQL),
    (a.top_users_by_plays, a.TOP_USERS_BY_PLAYS_SQL),
    (a.conversion_funnel, a.CONVERSION_FUNNEL_SQL),
    (a.session_summary, a.SESSION_SUMMARY_SQL),
    (a.churned_users, a.CHURNED_USERS_SQL),
    (a.advert_exposure, a.ADVERT_EXPOSURE_SQL),
    (a.error_rate_by_agent, a.ERROR_RATE_BY_AGENT_SQL),
    (a.plays_by_region, a.PLAYS_BY_REGION_SQL),
    (a.new_users_per_week, a.NEW_USERS_PER_WEEK_SQL),
    (a.repeat_listens, a.REPEAT_LISTENS_SQL),
    (a.weekly_retention, a.WEEKLY_RETENTION_SQL),
]


def _ids(jobs):
    return [job.__name__ for job, _ in jobs]


@pytest.mark.parametrize("job, sql", FACT_JOBS, ids=_ids(FACT_JOBS))
def test_fact_analytics(spark, job, sql):
    folder = data_dir("sf0.01")
    assert_same_rows(job(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", LOG_JOBS, ids=_ids(LOG_JOBS))
def test_log_analytics(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), sql, folder)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_song_feedback(spark, scale):
    folder = data_dir(scale)
    assert_same_rows(a.song_feedback(spark, folder), a.SONG_FEEDBACK_SQL, folder)
