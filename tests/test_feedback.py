import itertools
import unicodedata

import duckdb
import regex

from ridelake.plans import feedback as fb
from tests.conftest import assert_matches_sql, spark_rows

EMAIL = regex.compile(r"[^\s\p{Z}]*@[^\s\p{Z}]*\.[^\s\p{Z}]*")
PHONE = regex.compile(r"(?=[+0-9])(?:[ +\-()]*[0-9]){7,}")
SPACE = regex.compile(r"[\s\p{Z}]+")
NON_WORD = regex.compile(r"[^\p{L}\p{Nd}]+")


def _clean(text):
    if text is None:
        return None
    t = unicodedata.normalize("NFC", text)
    t = EMAIL.sub("[email]", t)
    t = PHONE.sub("[phone]", t)
    return SPACE.sub(" ", t).strip(" ")


def _words(text):
    return [w for w in NON_WORD.split(unicodedata.normalize("NFC", text).lower()) if w]


def test_clean_brute_force(spark, odd):
    rows = duckdb.sql(f"SELECT feedback_id, trip_id, stars, lang, comment "
                      f"FROM '{odd}/feedback.parquet'").fetchall()
    expected = []
    for fid, tid, stars, lang, comment in rows:
        c = _clean(comment)
        if c:
            expected.append((fid, tid, stars, lang.strip(" ").lower() if lang is not None else None,
                             c, len(c.split(" "))))
    got = sorted(tuple(r) for r in spark_rows(fb.feedback_clean(spark, odd)))
    assert got == sorted(expected)


def test_clean_masks_contacts(spark):
    # Made-up comment text with a contact e-mail and phone number.
    df = spark.createDataFrame(
        [(1, "Call me at +99 555 123 4567 or (555) 123-4567, mail jo.doe@mail.test now\n"),
         (2, "   \n "), (3, "Café 12 34")], "feedback_id long, comment string")
    got = {r.feedback_id: r.c for r in df.select("feedback_id",
                                                 fb.clean_comment(df.comment).alias("c")).collect()}
    assert got[1] == "Call me at [phone] or ([phone], mail [email] now"
    assert got[2] == "" and got[3] == "Café 12 34"


def test_word_counts_matches_sql(spark, sf01):
    assert_matches_sql(fb.feedback_word_counts(spark, sf01), fb.FEEDBACK_WORD_COUNTS_SQL, sf01)


def test_word_counts_on_odd_rows(spark, odd):
    assert_matches_sql(fb.feedback_word_counts(spark, odd), fb.FEEDBACK_WORD_COUNTS_SQL, odd)


def _shingles(text):
    w = _words(text)
    if not w:
        return None
    return set(" ".join(w[i:i + 3]) for i in range(len(w) - 2)) if len(w) >= 3 else set(w)


def test_near_duplicates_bounds(spark, sf01):
    rows = duckdb.sql(f"SELECT feedback_id, comment FROM '{sf01}/feedback.parquet' "
                      f"WHERE comment IS NOT NULL").fetchall()
    sets = {fid: s for fid, c in rows if (s := _shingles(c))}
    exact = {}
    for (a, sa), (b, sb) in itertools.combinations(sorted(sets.items()), 2):
        j = len(sa & sb) / len(sa | sb)
        if j >= 0.7:
            exact[(a, b)] = j
    rows_out = fb.feedback_near_duplicates(spark, sf01).collect()
    got = {(r[0], r[1]): r[2] for r in rows_out}
    assert len(got) == len(rows_out)
    for k, j in got.items():
        assert k in exact and abs(exact[k] - j) < 1e-9
    strong = [k for k, j in exact.items() if j >= 0.8]
    assert strong and sum(k in got for k in strong) >= 0.9 * len(strong)


def test_near_duplicates_gather_no_table_in_the_driver(spark, sf001):
    pairs = fb.feedback_near_duplicates(spark, sf001)
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan, plan
