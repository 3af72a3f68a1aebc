"""Reference SQL by query name, for comparing queries with DuckDB over the feed tables."""

from medledger.plans.analytics import (
    CLAIM_TEXT_PARSE_ERRORS_SQL, ENCOUNTER_VOLUME_BY_TYPE_MONTH_SQL, MONTHLY_REVENUE_BY_DEPARTMENT_SQL,
    PATIENT_BALANCE_STATEMENTS_SQL, PATIENT_ID_COLLISIONS_SQL, PROVIDER_TOP_PROCEDURES_SQL, AR_AGING_BUCKETS_SQL,
    COLLECTION_RATE_BY_PROVIDER_SQL, PROVIDER_REFERENCE_GAPS_SQL, REFERENTIAL_INTEGRITY_REPORT_SQL,
    UNBILLED_ENCOUNTERS_SQL, CLAIM_STATUS_TRANSITIONS_SQL, LATE_ARRIVING_ROWS_SQL, DENIAL_RATE_BY_PAYOR_MONTH_SQL,
    DAYS_TO_PAYMENT_BY_PAYOR_SQL, PAYOR_PROCEDURE_YIELD_SQL, TOP_DENIED_PAYORS_SQL, REVENUE_BY_PROCEDURE_CATEGORY_SQL,
    UNKNOWN_PROCEDURE_CODES_SQL, PAYER_MIX_BY_DEPARTMENT_SQL, PROVIDER_RANK_IN_DEPARTMENT_SQL,
    CHARGE_LAG_BY_DEPARTMENT_SQL, CARE_EPISODES_SQL, READMISSIONS_30D_SQL, CHARGE_OUTLIERS_BY_PROCEDURE_SQL,
    PATIENTS_AS_OF_SQL, PATIENT_CHANGE_EVENTS_SQL, QUARANTINE_SUMMARY_SQL, TRANSACTION_CLAIM_GAPS_SQL,
)
from medledger.plans.bronze import CLAIMS_TO_BRONZE_SQL, CPT_TO_BRONZE_SQL
from medledger.plans.ingest import (
    ACTIVE_LOAD_PLAN_SQL, LOAD_AUDIT_RECONCILIATION_SQL, LOAD_WATERMARKS_SQL, MISSING_LOAD_DAYS_SQL,
)
from medledger.plans.gold import (
    DEPARTMENT_PERFORMANCE_REFERENCE_SQL, DEPARTMENT_PERFORMANCE_SUMMARY_SQL, FINANCIAL_METRICS_REFERENCE_SQL,
    FINANCIAL_METRICS_SQL, PAYOR_CLAIMS_SUMMARY_REFERENCE_SQL, PAYOR_CLAIMS_SUMMARY_SQL,
    PROVIDER_CHARGE_SUMMARY_REFERENCE_SQL, PROVIDER_CHARGE_SUMMARY_SQL, PROVIDER_PERFORMANCE_SUMMARY_SQL,
    PATIENT_HISTORY_SQL,
)
from medledger.plans.silver import (
    SILVER_CLAIMS_LOAD_SQL, SILVER_CPTCODES_LOAD_SQL, SILVER_DEPARTMENTS_SQL, SILVER_ENCOUNTERS_HISTORY_SQL, SILVER_PATIENTS_HISTORY_SQL,
    SILVER_PROVIDERS_SQL, SILVER_TRANSACTIONS_HISTORY_SQL,
)

ORACLE_SQL = {
    "claims_to_bronze": CLAIMS_TO_BRONZE_SQL,
    "cpt_to_bronze": CPT_TO_BRONZE_SQL,
    "silver_providers": SILVER_PROVIDERS_SQL,
    "silver_departments": SILVER_DEPARTMENTS_SQL,
    "load_watermarks": LOAD_WATERMARKS_SQL,
    "missing_load_days": MISSING_LOAD_DAYS_SQL,
    "patient_id_collisions": PATIENT_ID_COLLISIONS_SQL,
    "claim_text_parse_errors": CLAIM_TEXT_PARSE_ERRORS_SQL,
    "silver_patients_history": SILVER_PATIENTS_HISTORY_SQL,
    "silver_encounters_history": SILVER_ENCOUNTERS_HISTORY_SQL,
    "silver_transactions_history": SILVER_TRANSACTIONS_HISTORY_SQL,
    "silver_claims_load": SILVER_CLAIMS_LOAD_SQL,
    "payor_claims_summary": PAYOR_CLAIMS_SUMMARY_SQL,
    "payor_claims_summary_reference": PAYOR_CLAIMS_SUMMARY_REFERENCE_SQL,
    "financial_metrics": FINANCIAL_METRICS_SQL,
    "department_performance_summary": DEPARTMENT_PERFORMANCE_SUMMARY_SQL,
    "provider_charge_summary": PROVIDER_CHARGE_SUMMARY_SQL,
    "monthly_revenue_by_department": MONTHLY_REVENUE_BY_DEPARTMENT_SQL,
    "patient_balance_statements": PATIENT_BALANCE_STATEMENTS_SQL,
    "encounter_volume_by_type_month": ENCOUNTER_VOLUME_BY_TYPE_MONTH_SQL,
    "provider_top_procedures": PROVIDER_TOP_PROCEDURES_SQL,
    "unbilled_encounters": UNBILLED_ENCOUNTERS_SQL,
    "provider_reference_gaps": PROVIDER_REFERENCE_GAPS_SQL,
    "ar_aging_buckets": AR_AGING_BUCKETS_SQL,
    "collection_rate_by_provider": COLLECTION_RATE_BY_PROVIDER_SQL,
    "referential_integrity_report": REFERENTIAL_INTEGRITY_REPORT_SQL,
    "active_load_plan": ACTIVE_LOAD_PLAN_SQL,
    "load_audit_reconciliation": LOAD_AUDIT_RECONCILIATION_SQL,
    "claim_status_transitions": CLAIM_STATUS_TRANSITIONS_SQL,
    "late_arriving_rows": LATE_ARRIVING_ROWS_SQL,
    "denial_rate_by_payor_month": DENIAL_RATE_BY_PAYOR_MONTH_SQL,
    "days_to_payment_by_payor": DAYS_TO_PAYMENT_BY_PAYOR_SQL,
    "payor_procedure_yield": PAYOR_PROCEDURE_YIELD_SQL,
    "top_denied_payors": TOP_DENIED_PAYORS_SQL,
    "financial_metrics_reference": FINANCIAL_METRICS_REFERENCE_SQL,
    "department_performance_reference": DEPARTMENT_PERFORMANCE_REFERENCE_SQL,
    "provider_charge_summary_reference": PROVIDER_CHARGE_SUMMARY_REFERENCE_SQL,
    "provider_performance_summary": PROVIDER_PERFORMANCE_SUMMARY_SQL,
    "silver_cptcodes_load": SILVER_CPTCODES_LOAD_SQL,
    "revenue_by_procedure_category": REVENUE_BY_PROCEDURE_CATEGORY_SQL,
    "unknown_procedure_codes": UNKNOWN_PROCEDURE_CODES_SQL,
    "payer_mix_by_department": PAYER_MIX_BY_DEPARTMENT_SQL,
    "provider_rank_in_department": PROVIDER_RANK_IN_DEPARTMENT_SQL,
    "charge_lag_by_department": CHARGE_LAG_BY_DEPARTMENT_SQL,
    "care_episodes": CARE_EPISODES_SQL,
    "readmissions_30d": READMISSIONS_30D_SQL,
    "charge_outliers_by_procedure": CHARGE_OUTLIERS_BY_PROCEDURE_SQL,
    "patients_as_of": PATIENTS_AS_OF_SQL,
    "patient_change_events": PATIENT_CHANGE_EVENTS_SQL,
    "quarantine_summary": QUARANTINE_SUMMARY_SQL,
    "patient_history": PATIENT_HISTORY_SQL,
    "transaction_claim_gaps": TRANSACTION_CLAIM_GAPS_SQL,
}
