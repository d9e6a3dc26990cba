"""Window joins, the sequence pattern and the text jobs against their reference SQL."""

import pytest
from conftest import assert_same, duck

from eventflow.plans import pairs as P
from eventflow.plans import pairs_sql as PQ
from eventflow.plans import text as X
from eventflow.plans import text_sql as XQ

CASES = [
    (P, PQ, "tumbling_window_join", ["grade_seq", "salary_seq"]),
    (P, PQ, "sliding_window_join", ["grade_seq", "salary_seq", "window_start"]),
    (P, PQ, "pattern_pairs", ["first_seq", "then_seq"]),
    (X, XQ, "tokenize_lines", ["line_id", "position"]),
    (X, XQ, "word_totals", ["word"]),
    (X, XQ, "windowed_word_count", ["word", "window_start"]),
    (X, XQ, "token_length_routing", ["line_id", "position"]),
    (X, XQ, "trending_words", ["window_start", "rank"]),
    (X, XQ, "approx_heavy_hitter_words", ["word"]),
]


@pytest.mark.parametrize("jobs,sql,name,key", CASES, ids=[c[2] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, jobs, sql, name, key):
    base = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, base), duck(base), getattr(sql, name.upper()), key)
