"""Operators without a SQL statement, checked against brute force on small
rows the tests build, or against laws the output must obey."""

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.text import title_case
from ledgerline.operators.identity import identity_clusters
from ledgerline.operators.listing import with_position
from ledgerline.operators.quality import DataQualityError, enforce
from ledgerline.operators.sampling import stratified_sample
from ledgerline.plans import jobs, reports
from ledgerline.plans.models import Book
from portfolio import build


def test_title_case_breaks_on_every_non_alphanumeric(spark):
    # made-up names for the test
    rows = [("mary-jane o'NEIL",), ("  sam  LEE",), ("ÉLODIE d'ARC-3rd",), (None,), ("",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(title_case(F.col("s"))).collect()]
    assert got == ["Mary-Jane O'Neil", "  Sam  Lee", "Élodie D'Arc-3rd", None, ""]


def _union_find(pairs, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}


def test_identity_clusters_match_union_find(spark):
    # made-up contacts: a chain through email and phone, a shared household
    # phone in different formats, case/space variants, and unlinked rows
    rows = [
        ("C5", "a@x.test", "+1 (555) 000-1111"), ("C3", " A@X.TEST ", None), ("C9", None, "5550001111"),
        ("C1", "b@x.test", "555-000-2222"), ("C7", "c@x.test", "555 000 2222"), ("C2", "", ""),
        ("C4", None, None), ("C8", "c@x.test", None), ("C6", "d@x.test", "+1 555 000 1111"),
    ]
    schema = "id string, email string, phone_number string"
    got = {r.customer_id: (r.cluster_id, r.cluster_size)
           for r in identity_clusters(spark.createDataFrame(rows, schema)).collect()}
    keyed = defaultdict(list)
    for cid, email, phone in rows:
        if email and email.strip():
            keyed["e" + email.strip().lower()].append(cid)
        digits = "".join(ch for ch in (phone or "") if ch.isdigit())
        if digits:
            keyed["p" + digits].append(cid)
    pairs = [(g[0], other) for g in keyed.values() for other in g[1:]]
    root = _union_find(pairs, [r[0] for r in rows])
    sizes = defaultdict(int)
    for r in root.values():
        sizes[r] += 1
    assert got == {cid: (root[cid], sizes[root[cid]]) for cid in root}


def test_positions_are_consecutive_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 13).alias("k"), (F.col("id") * 7919 % 5000).alias("v"))
    rows = with_position(df, [F.desc("k"), F.asc("v")]).collect()
    assert sorted(r.position for r in rows) == list(range(1, 5001))
    ordered = [(r.k, r.v) for r in sorted(rows, key=lambda r: r.position)]
    assert ordered == sorted(ordered, key=lambda kv: (-kv[0], kv[1]))


def test_stratified_sample_bounds_and_reproducibility(spark):
    df = spark.range(0, 20000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 5).alias("s"),
                                      F.when(F.col("id") < 3, F.lit(9)).otherwise(F.col("id") % 2).alias("t"))
    a = stratified_sample(df, "k", ["s", "t"], 0.05, 11)
    b = stratified_sample(df, "k", ["s", "t"], 0.05, 11)
    assert sorted(r.k for r in a.collect()) == sorted(r.k for r in b.collect())
    sizes = {(r.s, r.t): r["count"] for r in df.groupBy("s", "t").count().collect()}
    picked = {(r.s, r.t): r["count"] for r in a.groupBy("s", "t").count().collect()}
    for stratum, n in sizes.items():
        got = picked.get(stratum, 0)
        assert got >= 1
        half_width = 3.29 * math.sqrt(n * 0.05 * 0.95)
        assert got <= max(1, n * 0.05 + half_width + 1)
        assert got >= 1 if n * 0.05 - half_width < 1 else got >= n * 0.05 - half_width - 1


def test_cash_allocation_matches_brute_force(spark):
    book = Book(build(spark, payments=[
        ("K1", 200, "01-01", 2, "settled"), ("K1", 150, "01-20", 1, "Settled "), ("K1", -50, "02-01", 2, "settled"),
        ("K1", 300, "03-01", 2, "settled"), ("K1", 999, "03-02", 2, "failed"), ("K2", 1600, "01-05", 2, "settled"),
    ]))
    rows = {(r.contract_id, r.cycle_number): r for r in reports.cycle_cash_allocation(book).collect()}
    cash = {"K1": [(dt.date(2024, 1, 1), 200), (dt.date(2024, 1, 20), 150), (dt.date(2024, 2, 1), -50),
                   (dt.date(2024, 3, 1), 300)], "K2": [(dt.date(2024, 1, 5), 1600)]}
    for k, pays in cash.items():
        total = sum(a for _, a in pays)
        for c in range(1, 13):
            need = 300 + 100 * (c - 1)
            cum, paid = 0, None
            for d, a in pays:
                cum += a
                if cum >= need and paid is None:
                    paid = d
            r = rows[(k, c)]
            assert r.paid_date == paid, (k, c)
            assert r.allocated_amount == Decimal(min(300 if c == 1 else 100, max(0, total - (need - (300 if c == 1 else 100)))))


def test_load_sources_law(spark, data_dir):
    out = jobs.load_sources(spark, os.path.join(data_dir, "odd")).collect()
    assert {r.table_name for r in out} == {"regions", "reps", "customers", "deals", "contracts", "payments"}
    assert all(r.rows_read == r.rows_loaded + r.rows_rejected for r in out)


def test_refresh_resumes_and_counts(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    first = {r.model: (r.layer, r.rows_written) for r in jobs.refresh_models(spark, base, "2025-06-30").collect()}
    again = {r.model: (r.layer, r.rows_written) for r in jobs.refresh_models(spark, base, "2025-06-30").collect()}
    assert first == again and len(first) == 12
    assert first["stg_payments"][0] == "staging" and first["fct_billing_cycle"][0] == "analytics"
    assert first["payment_log"][1] == jobs.payment_log(spark, base).count()


def test_approximate_sketches_within_bounds(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    book = Book.read(spark, base)
    approx = {r.month: r.payers for r in reports.approx_distinct_payers_monthly(book).collect()}
    exact = {r.month: r.n for r in reports.cash_rows(book).groupBy(
        F.date_format("payment_date", "yyyy-MM").alias("month")).agg(
        F.count_distinct("contract_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * max(exact[m], 1) for m in exact)
    q = reports.approx_payment_delay_quantiles(book).collect()
    values = defaultdict(list)
    region = {r.contract_id: r.region_id for r in book.dim_contracts.select("contract_id", "region_id").collect()}
    for r in book.fct_billing_cycle.filter("payment_date is not null and due_date is not null").collect():
        values[region.get(r.contract_id)].append(r.days_from_due_date)
    for r in q:
        v = sorted(values[r.region_id])
        assert r.cycles == len(v)
        for qq, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(rank / len(v) - qq) <= 0.01 for rank in ranks) or len(v) < 100


def test_identity_clusters_long_chain(spark):
    # made-up contacts: 300 records in one chain, neighbours alternately
    # sharing a phone (0-1, 2-3, ...) and an email (1-2, 3-4, ...)
    rows = [(f"C{i:04d}", f"e{(i + 1) // 2}@x.test", f"{i // 2}") for i in range(300)]
    out = identity_clusters(spark.createDataFrame(rows, "id string, email string, phone_number string")).collect()
    assert {r.cluster_id for r in out} == {"C0000"} and {r.cluster_size for r in out} == {300}
