"""Claim follow-up reports against plain Python over the same rows."""

import math
import os
import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from medledger.operators.history import current_rows
from medledger.plans import remittances, research
from medledger.plans.bronze import tagged_claims
from medledger.plans.silver import Silver
from medledger.sources.feeds import read_feed
from tests.conftest import rows_of

HOSPITALS = {"hosa": "hos_a", "hosb": "hos_b"}


def chains_by_hand(rows):
    """Links by looking back from every claim of a transaction."""
    def day(text):
        try:
            return date.fromisoformat(text) if text and re.fullmatch(r"\d{4}-\d\d-\d\d", text) else None
        except ValueError:
            return None

    sent, gone = {}, {}
    for r in rows:
        if None in (r.hospital_source, r.TransactionID, r.ClaimID):
            continue
        key = (r.hospital_source, r.TransactionID, r.ClaimID)
        for found, when in ((sent, day(r.ClaimDate)),
                            (gone, day(r.ModifiedDate) if (r.ClaimStatus or "").strip().lower() == "denied" else None)):
            if when:
                found[key] = min(when, found.get(key, when))
    groups = defaultdict(list)
    for key, when in sent.items():
        groups[key[:2]].append((when, key[2]))
    out = []
    for group, claims in groups.items():
        path = {}
        claims.sort()
        for at, (when, claim) in enumerate(claims):
            back = [(w, c) for w, c in claims[:at] if gone.get((*group, c), date.max) <= when]
            if back:
                first, length = path.get(back[-1][1], (back[-1][1], 1))
                path[claim] = (first, length + 1)
                out.append((*group, claim, back[-1][1], first, length + 1, when, (when - back[-1][0]).days))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_resubmission_chains(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    rows = [r for feed in ("claim_feed", "claim_update_feed") for r in tagged_claims(read_feed(spark, root, feed)).collect()]
    assert rows_of(remittances.claim_resubmission_chains_job(spark, root)) == chains_by_hand(rows)


def test_long_resubmission_chain_with_ties(spark):
    schema = "hospital_source string, TransactionID string, ClaimID string, ClaimDate string, ModifiedDate string, ClaimStatus string"
    rows = [("H", "T", f"C{k:02}", f"2024-01-{k // 2 + 1:02}", f"2024-01-{k // 2 + 1 + k % 3:02}", " DENIED ") for k in range(20)]
    rows += [("H", "T", "D", "2024-01-05", "2023-12-01", "denied"), ("H", "T", "E", "2024-02-30", "2024-01-01", "denied")]
    given = spark.createDataFrame(rows, schema)
    assert rows_of(remittances.claim_resubmission_chains(given)) == chains_by_hand(given.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_remittances_are_posted_once(spark, data_dir, scale, tmp_path):
    root = os.path.join(data_dir, scale)
    low = lambda v: (v is not None, v if v is not None else 0)
    latest = {}
    for r in read_feed(spark, root, "remit_feed").collect():
        rank = tuple(map(low, (r.batch_ts, r.ClaimID, r.PaidAmount, r.AdjustedAmount)))
        key = (r.datasource, r.RemitID)
        if r.RemitID is not None and (key not in latest or rank > latest[key][0]):
            latest[key] = rank, r
    claims = {(c.hospital_source, c.srcClaimID): c.ClaimAmount for c in current_rows(Silver(spark, root).claims).collect()}
    lines = defaultdict(list)
    for _, r in latest.values():
        key = (HOSPITALS.get(r.datasource), r.ClaimID)
        if None not in key and key in claims:
            lines[key].append(r)
    cents = lambda v: None if v is None else float(v.quantize(Decimal("0.01"), ROUND_HALF_UP))
    want = []
    for key, rows in lines.items():
        paid, adjusted = (sum((Decimal(repr(getattr(r, c) or 0.0)) for r in rows), Decimal(0)) for c in ("PaidAmount", "AdjustedAmount"))
        billed = Decimal(claims[key]) if re.fullmatch(r"\s*-?\d+(\.\d+)?\s*", claims[key]) else None
        want.append((*key, len(rows), cents(billed), cents(paid), cents(adjusted),
                     None if billed is None else cents(billed - paid - adjusted)))
    for _ in range(2):
        got = rows_of(remittances.remittance_posting_job(spark, root, str(tmp_path)))
        assert got == sorted(want, key=repr)
    reasons = {r.reason for r in spark.read.parquet(f"{tmp_path}/lines").select("reason").distinct().collect()}
    assert reasons == {None, "no remittance id", "no current claim"}


def test_denial_reasons(spark, sf001):
    reasons = defaultdict(set)
    for r in read_feed(spark, sf001, "remit_feed").collect():
        if (r.ReasonCode or "").strip():
            reasons[HOSPITALS.get(r.datasource), r.ClaimID].add(r.ReasonCode.strip().upper())
    counts, totals = defaultdict(int), defaultdict(int)
    for c in current_rows(Silver(spark, sf001).claims).collect():
        if c.hospital_source and (c.ClaimStatus or "").strip().lower() == "denied":
            totals[c.PayorID] += 1
            for reason in reasons.get((c.hospital_source, c.srcClaimID), {None}):
                counts[c.PayorID, reason] += 1
    got = remittances.denial_reasons_by_payor_job(spark, sf001).collect()
    assert {(r.PayorID, r.reason_code): r.denied_claims for r in got} == counts
    assert all(abs(r.share_pct - 100 * r.denied_claims / totals[r.PayorID]) <= 0.00501 for r in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_claims_without_a_remittance(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    answered = {(HOSPITALS.get(r.datasource), r.ClaimID) for r in read_feed(spark, root, "remit_feed").collect()}
    decided, missing, amounts = defaultdict(int), defaultdict(int), defaultdict(Decimal)
    for c in current_rows(Silver(spark, root).claims).collect():
        day = c.srcModifiedDate or ""
        if c.hospital_source and (c.ClaimStatus or "").strip().lower() in ("approved", "denied") and re.fullmatch(
                r"\d{4}-\d\d-\d\d", day) and day <= "2024-05-16":
            key = (c.PayorID, date.fromisoformat(day).replace(day=1))
            decided[key] += 1
            if (c.hospital_source, c.srcClaimID) not in answered:
                missing[key] += 1
                if re.fullmatch(r"\s*[-+]?\d+(\.\d*)?\s*", c.ClaimAmount or ""):
                    amounts[key] += Decimal(c.ClaimAmount.strip())
    cents = lambda x: float(x.quantize(Decimal("0.01"), ROUND_HALF_UP))
    got = remittances.remittance_gaps_by_payor_job(spark, root).collect()
    assert {(r.PayorID, r.month): tuple(r)[2:] for r in got} == {
        k: (n, missing[k], cents(amounts[k]) if k in amounts else None, cents(Decimal(100 * missing[k]) / n)) for k, n in decided.items()}


def test_contract_variance(spark, sf001):
    shares, rows = defaultdict(list), []
    for t in current_rows(Silver(spark, sf001).transactions).collect():
        if None not in (t.PayorID, t.ProcedureCode, t.ServiceDate) and t.Amount > 0 and t.PaidAmount >= 0:
            shares[t.PayorID, t.ProcedureCode].append(t.PaidAmount / t.Amount)
            rows.append(t)
    usual = {k: sorted(v)[math.ceil(len(v) / 2) - 1] for k, v in shares.items()}
    expected = defaultdict(float)
    for t in rows:
        expected[t.PayorID] += t.Amount * usual[t.PayorID, t.ProcedureCode]
    got = defaultdict(float)
    report = remittances.payor_contract_variance_job(spark, sf001).collect()
    for r in report:
        got[r.PayorID] += r.expected
    assert got.keys() == expected.keys() and all(math.isclose(got[k], expected[k]) for k in got)
    assert sum(r.transactions for r in report) == len(rows)


def test_patient_tokens_depend_on_the_secret_only(spark, sf0001, capsys):
    silver = Silver(spark, sf0001)
    # The secrets are made up for this test.
    first, again, other = (research.deidentified_encounters(silver.patients, silver.encounters, s)
                           for s in ("owl-river", "owl-river", "fox-hill"))
    tokens = lambda df: {r.patient_token for r in df.collect()}
    assert rows_of(first) == rows_of(again) and not tokens(first) & tokens(other)
    assert max(r.age for r in first.collect()) <= research.HIGHEST_AGE
    first.explain(True)
    assert "owl-river" not in capsys.readouterr().out
