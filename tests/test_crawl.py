"""Crawl assembly against a plain-Python, row-by-row statement of its rules."""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd

from rankscope.operators import crawl as C
from rankscope.sources.tables import read_table


def _responses(spark, data_dir) -> pd.DataFrame:
    return read_table(spark, data_dir, "crawl_responses").toPandas()


def resolve_by_loop(rows: pd.DataFrame, max_retries=5):
    out = {}
    for key, g in rows.groupby(["run_id", "kind", "request_key", "page"]):
        g = g.sort_values(["attempt", "response_id"])
        chosen = None
        stop = None
        for r in g.itertuples():
            if stop is not None and r.attempt > stop:
                break
            if not 1 <= r.attempt <= 1 + max_retries:
                continue
            ok = r.status == 200 and isinstance(r.content_type, str) and \
                r.content_type.strip().lower().startswith("application/json")
            if ok and chosen is None:
                chosen = r
            if isinstance(r.error, str) and r.error != "timeout" and stop is None:
                stop = r.attempt
        if chosen is None:
            out[key] = (None, None, "failed", None)
        else:
            body = chosen.body
            empty = body is None or body.strip() in ("", "{}")
            out[key] = (chosen.attempt, chosen.response_id, "empty" if empty else "ok", body)
    return out


def test_resolve_attempts_matches_loop(spark, small_dir):
    expected = resolve_by_loop(_responses(spark, small_dir))
    got = C.resolve_attempts(read_table(spark, small_dir, "crawl_responses")).collect()
    assert len(got) == len(expected)
    for r in got:
        e = expected[(r.run_id, r.kind, r.request_key, r.page)]
        assert (r.attempt, r.response_id, r.outcome) == e[:3]


def search_by_loop(resolved):
    pages = defaultdict(dict)
    for (run, kind, key, page), v in resolved.items():
        if kind == "search":
            pages[(run, key)][page] = v
    hits = {}
    for (run, q), by_page in pages.items():
        seq, out, p = 0, [], 1
        while True:
            v = by_page.get(p)
            if v is None or v[2] == "failed":
                out = None
                break
            body = json.loads(v[3]) if v[2] == "ok" else {}
            for h in body.get("productsList") or []:
                seq += 1
                out.append((seq, h.get("productId")))
            if body.get("cursor") is None:
                break
            p += 1
        if out is not None:
            hits[(run, q)] = out
    return hits


def test_search_pages_and_ranks_match_loop(spark, small_dir):
    resolved = resolve_by_loop(_responses(spark, small_dir))
    hits = search_by_loop(resolved)
    r = C.resolved_requests(read_table(spark, small_dir, "crawl_responses"))
    got_hits = C.assemble_search_pages(r).collect()
    assert sorted((h.run_id, h.query, h.hit_seq, h.productId) for h in got_hits) == sorted(
        (run, q, s, pid) for (run, q), lst in hits.items() for s, pid in lst)
    expected_rank = []
    for (run, q), lst in hits.items():
        seen, pos = set(), 0
        for _, pid in lst:
            if pid in (None, "") or pid in seen:
                continue
            seen.add(pid)
            pos += 1
            expected_rank.append((run, q, pos, pid))
    got_rank = C.rank_hits(C.assemble_search_pages(r)).collect()
    assert sorted(tuple(x) for x in got_rank) == sorted(expected_rank)


def reviews_by_loop(resolved, cap=200):
    pages = defaultdict(dict)
    for (run, kind, key, page), v in resolved.items():
        if kind == "reviews":
            pages[(run, key)][page] = v
    out = []
    for (run, pid), by_page in pages.items():
        seq, p = 0, 1
        while True:
            v = by_page.get(p)
            if v is None or v[2] == "failed":
                break
            body = json.loads(v[3]) if v[2] == "ok" else {}
            for item in body.get("items") or []:
                seq += 1
                if cap < 0 or seq <= cap:
                    out.append((run, pid, seq, item.get("rating"), item.get("title")))
            if not (body.get("hasMorePages") and body.get("nextPageNumber") == p + 1):
                break
            p += 1
    return out


def test_assemble_reviews_matches_loop(spark, small_dir):
    resolved = resolve_by_loop(_responses(spark, small_dir))
    expected = reviews_by_loop(resolved)
    r = C.resolved_requests(read_table(spark, small_dir, "crawl_responses"))
    got = C.assemble_reviews(r).select("run_id", "productId", "review_seq", "rating", "title").collect()
    norm = lambda rows: sorted((a, b, c, -1.0 if d is None or d != d else d, e or "") for a, b, c, d, e in rows)
    assert norm([tuple(x) for x in got]) == norm(expected)


def _resp(rid, run, kind, key, page, attempt, status=200, ctype="application/json", error=None, body="{}"):
    return (rid, run, kind, key, page, attempt, status, ctype, error, body)


RESP_SCHEMA = ("response_id long, run_id long, kind string, request_key string, page int, "
               "attempt int, status int, content_type string, error string, body string")


def test_resolve_edge_rules(spark):
    rows = [
        # retried after a timeout, then succeeded
        _resp(1, 1, "product", "A", 1, 1, None, None, "timeout", None),
        _resp(2, 1, "product", "A", 1, 2, body='{"title": "x"}'),
        # a fatal error ends the request; the later success does not count
        _resp(3, 1, "product", "B", 1, 1, None, None, "connection reset", None),
        _resp(4, 1, "product", "B", 1, 2, body='{"title": "y"}'),
        # HTML on 200 is not a success; the 7th attempt is past the retry budget
        _resp(5, 1, "product", "C", 1, 1, 200, "text/html", body="<html>"),
        _resp(6, 1, "product", "C", 1, 7, body='{"title": "z"}'),
        # an empty object is an empty outcome; a repeated delivery counts once
        _resp(7, 1, "product", "D", 1, 1, body="{}"),
        _resp(8, 1, "product", "D", 1, 1, body="{}"),
    ]
    df = spark.createDataFrame(rows, RESP_SCHEMA)
    got = {r.request_key: (r.attempt, r.response_id, r.outcome)
           for r in C.resolve_attempts(df).collect()}
    assert got == {"A": (2, 2, "ok"), "B": (None, None, "failed"),
                   "C": (None, None, "failed"), "D": (1, 7, "empty")}


def test_search_and_rank_edge_rules(spark):
    page1 = json.dumps({"productsList": [{"productId": "A"}, {"productId": None},
                                         {"productId": "B"}], "cursor": "c1"})
    page2 = json.dumps({"productsList": [{"productId": "A"}, {"productId": "C"}], "cursor": None})
    rows = [
        _resp(1, 1, "search", "q1", 1, 1, body=page1),
        _resp(2, 1, "search", "q1", 2, 1, body=page2),
        # page 2 failed: the whole query is void
        _resp(3, 1, "search", "q2", 1, 1, body=page1),
        _resp(4, 1, "search", "q2", 2, 1, 500, "application/json", body=None),
    ]
    df = spark.createDataFrame(rows, RESP_SCHEMA)
    ranked = C.rank_hits(C.assemble_search_pages(C.resolved_requests(df))).collect()
    assert sorted((r.query, r.productId, r.position) for r in ranked) == [
        ("q1", "A", 1), ("q1", "B", 2), ("q1", "C", 3)]


def test_outcomes_read_no_more_of_a_body_than_whether_it_is_empty(spark, tiny_dir):
    summary = C.attempt_summary(read_table(spark, tiny_dir, "crawl_responses"), keep_body=False)
    assert summary.schema["_first"].dataType.fieldNames() == ["attempt", "response_id", "empty"]
