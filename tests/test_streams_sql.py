"""The event-time word count stream against its reference SQL (per-line watermark)."""

from conftest import assert_same, duck

from eventflow.plans import streams as P
from eventflow.plans import streams_sql as Q


def test_word_count_stream_matches_sql(spark, small_dir):
    assert_same(P.windowed_word_count_stream(spark, small_dir), duck(small_dir),
                Q.WINDOWED_WORD_COUNT_STREAM, ["word", "window_start"])


def test_word_count_stream_on_odd_rows(spark, odd_dir):
    assert_same(P.windowed_word_count_stream(spark, odd_dir), duck(odd_dir),
                Q.WINDOWED_WORD_COUNT_STREAM, ["word", "window_start"])
