"""Queries against their reference SQL run by DuckDB over the same feed tables."""

import math
import os

import duckdb
import pytest

from medledger.plans import analytics, bronze, gold, ingest, silver
from medledger.plans.oracle import ORACLE_SQL
from medledger.sources.feeds import FEED_TABLES

JOBS = {
    "claims_to_bronze": bronze.claims_to_bronze_job,
    "cpt_to_bronze": bronze.cpt_to_bronze_job,
    "silver_providers": silver.silver_providers_job,
    "silver_departments": silver.silver_departments_job,
    "load_watermarks": ingest.load_watermarks_job,
    "missing_load_days": ingest.missing_load_days_job,
    "patient_id_collisions": analytics.patient_id_collisions_job,
    "claim_text_parse_errors": analytics.claim_text_parse_errors_job,
    "silver_patients_history": silver.silver_patients_history_job,
    "silver_encounters_history": silver.silver_encounters_history_job,
    "silver_transactions_history": silver.silver_transactions_history_job,
    "silver_claims_load": silver.silver_claims_load_job,
    "payor_claims_summary": gold.payor_claims_summary_job,
    "payor_claims_summary_reference": gold.payor_claims_summary_reference_job,
    "financial_metrics": gold.financial_metrics_job,
    "department_performance_summary": gold.department_performance_summary_job,
    "provider_charge_summary": gold.provider_charge_summary_job,
    "monthly_revenue_by_department": analytics.monthly_revenue_by_department_job,
    "patient_balance_statements": analytics.patient_balance_statements_job,
    "encounter_volume_by_type_month": analytics.encounter_volume_by_type_month_job,
    "provider_top_procedures": analytics.provider_top_procedures_job,
    "unbilled_encounters": analytics.unbilled_encounters_job,
    "provider_reference_gaps": analytics.provider_reference_gaps_job,
    "ar_aging_buckets": analytics.ar_aging_buckets_job,
    "collection_rate_by_provider": analytics.collection_rate_by_provider_job,
    "referential_integrity_report": analytics.referential_integrity_report_job,
    "active_load_plan": ingest.active_load_plan_job,
    "load_audit_reconciliation": ingest.load_audit_reconciliation_job,
    "claim_status_transitions": analytics.claim_status_transitions_job,
    "late_arriving_rows": analytics.late_arriving_rows_job,
    "denial_rate_by_payor_month": analytics.denial_rate_by_payor_month_job,
    "days_to_payment_by_payor": analytics.days_to_payment_by_payor_job,
    "payor_procedure_yield": analytics.payor_procedure_yield_job,
    "top_denied_payors": analytics.top_denied_payors_job,
    "financial_metrics_reference": gold.financial_metrics_reference_job,
    "department_performance_reference": gold.department_performance_reference_job,
    "provider_charge_summary_reference": gold.provider_charge_summary_reference_job,
    "provider_performance_summary": gold.provider_performance_summary_job,
    "silver_cptcodes_load": silver.silver_cptcodes_load_job,
    "revenue_by_procedure_category": analytics.revenue_by_procedure_category_job,
    "unknown_procedure_codes": analytics.unknown_procedure_codes_job,
    "payer_mix_by_department": analytics.payer_mix_by_department_job,
    "provider_rank_in_department": analytics.provider_rank_in_department_job,
    "charge_lag_by_department": analytics.charge_lag_by_department_job,
    "care_episodes": analytics.care_episodes_job,
    "readmissions_30d": analytics.readmissions_30d_job,
    "charge_outliers_by_procedure": analytics.charge_outliers_by_procedure_job,
    "patients_as_of": analytics.patients_as_of_job,
    "patient_change_events": analytics.patient_change_events_job,
    "quarantine_summary": analytics.quarantine_summary_job,
    "patient_history": gold.patient_history_job,
    "transaction_claim_gaps": analytics.transaction_claim_gaps_job,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None) if v.utcoffset() is None else (v - v.utcoffset()).replace(tzinfo=None)
    return v


def _multiset(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_reference_sql(spark, data_dir, name, scale):
    root = os.path.join(data_dir, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    got = JOBS[name](spark, root).collect()
    assert _multiset(got) == _multiset(expected)
