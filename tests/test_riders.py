import re

import duckdb
import pytest

from ridelake.plans import riders as rd
from tests.conftest import assert_matches_sql, spark_rows

CASES = [
    (rd.riders_pii_masked, rd.RIDERS_PII_MASKED_SQL),
    (rd.riders_with_feedback, rd.RIDERS_WITH_FEEDBACK_SQL),
    (rd.shared_contacts, rd.SHARED_CONTACTS_SQL),
    (rd.rider_cohort_retention, rd.RIDER_COHORT_RETENTION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rider_job_matches_sql(spark, sf01, fn, sql):
    assert_matches_sql(fn(spark, sf01), sql, sf01)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_rider_job_matches_sql_on_odd_rows(spark, odd, fn, sql):
    assert_matches_sql(fn(spark, odd), sql, odd)


class UnionFind:
    def __init__(self):
        self.p = {}

    def find(self, x):
        self.p.setdefault(x, x)
        while self.p[x] != x:
            self.p[x] = self.p[self.p[x]]
            x = self.p[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.p[max(ra, rb)] = min(ra, rb)


def _phone_key(phone):
    if phone is None:
        return None
    d = re.sub(r"[^0-9]", "", phone)
    if len(d) < 7:
        return None
    return d[2:] if len(d) == 12 and d.startswith("99") else d


def test_duplicate_accounts_brute_force(spark, sf01):
    rows = duckdb.sql(f"SELECT rider_id, email, phone FROM '{sf01}/riders.parquet'").fetchall()
    uf, by_key = UnionFind(), {}
    for rid, email, phone in rows:
        uf.find(rid)
        e = email.strip().lower() if email is not None else ""
        for k in ([("e", e)] if e else []) + ([("p", _phone_key(phone))] if _phone_key(phone) else []):
            if k in by_key:
                uf.union(rid, by_key[k])
            else:
                by_key[k] = rid
    groups = {}
    for rid, *_ in rows:
        groups.setdefault(uf.find(rid), []).append(rid)
    expected = sorted((r, min(g), len(g)) for g in groups.values() if len(g) >= 2 for r in g)
    got = sorted(tuple(r) for r in spark_rows(rd.rider_duplicate_accounts(spark, sf01)))
    assert got == expected and len(expected) > 0


def _chains(pairs):
    ids = {r for r, _ in pairs}
    parent = {r: (p if p is not None and p != r and p in ids else None) for r, p in pairs}
    out, down = {}, {r: 0 for r in ids}
    for r in ids:
        seen, x, d = {r}, r, 0
        while parent[x] is not None:
            x = parent[x]
            d += 1
            if x in seen:
                x, d = None, None
                break
            seen.add(x)
        out[r] = (x, d)
    for r in ids:
        if out[r][0] is None:
            continue
        x = parent[r]
        while x is not None:
            down[x] += 1
            x = parent[x]
    return sorted((r, out[r][0], out[r][1], down[r]) for r in ids)


def test_referral_chains_brute_force(spark, sf01):
    pairs = duckdb.sql(f"SELECT rider_id, referred_by FROM '{sf01}/riders.parquet'").fetchall()
    got = sorted(tuple(r) for r in spark_rows(rd.referral_chain_depth(spark, sf01)))
    assert got == _chains(pairs)


def test_referral_chains_with_cycles_and_bad_links(spark):
    # Made-up referral links: a cycle 4 -> 5 -> 6 -> 4 with 7 leading into it,
    # a self-referral, a link to an unknown rider and a plain chain 3 -> 2 -> 1.
    pairs = [(1, None), (2, 1), (3, 2), (4, 5), (5, 6), (6, 4), (7, 4), (8, 8), (9, 999)]
    df = spark.createDataFrame(pairs, "rider_id long, referred_by long")
    got = sorted(tuple(r) for r in spark_rows(rd.referral_chains(df)))
    assert got == _chains(pairs)
    assert (7, None, None, 0) in got and (1, 1, 0, 2) in got


def test_card_rings_brute_force(spark, sf01):
    links = duckdb.sql(f"""
        SELECT DISTINCT t.rider_id, p.card_hash FROM '{sf01}/payments.parquet' p
        JOIN (SELECT DISTINCT trip_id, rider_id FROM '{sf01}/trips.parquet'
              WHERE rider_id IS NOT NULL) t USING (trip_id)""").fetchall()
    pays = duckdb.sql(f"SELECT card_hash, chargeback FROM '{sf01}/payments.parquet'").fetchall()
    uf = UnionFind()
    for r, c in links:
        uf.union(("r", r), ("c", c))
    comp_riders, comp_cards = {}, {}
    for r, c in links:
        comp_riders.setdefault(uf.find(("r", r)), set()).add(r)
        comp_cards.setdefault(uf.find(("c", c)), set()).add(c)
    card_comp = {c: uf.find(("c", c)) for _, c in links}
    cb = {}
    for c, v in pays:
        if c in card_comp:
            cb[card_comp[c]] = cb.get(card_comp[c], 0) + (v or 0)
    expected = sorted((r, min(rs), len(rs), len(comp_cards[k]), cb.get(k, 0))
                      for k, rs in comp_riders.items() if len(rs) >= 2 for r in rs)
    got = sorted(tuple(r) for r in spark_rows(rd.card_sharing_rings(spark, sf01)))
    assert got == expected and len(expected) > 0
