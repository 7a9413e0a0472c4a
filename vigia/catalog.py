"""Catalog of the named jobs, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vigia.plans import (budget, budget_fetch, commitments, daily, history, landing, notify, payment_fetch, payments, reconciliation,
                         sheets)
from vigia.streaming import incremental, ingest

Job = Callable[..., DataFrame]

# Jobs by name; each takes (spark, root) and optional keyword parameters.
JOBS: dict[str, Job] = {
    # budget snapshots and their change report
    "budget_change_report": budget.budget_change_report,
    "budget_change_history": budget.budget_change_history,
    "latest_budget_rows": budget.latest_budget_rows,
    "normalized_budget_snapshot": budget.normalized_budget_snapshot,
    "aligned_budget_lines": budget.aligned_budget_lines,
    "budget_lines_added": budget.budget_lines_added,
    "budget_lines_modified": budget.budget_lines_modified,
    "change_details": budget.change_details_job,
    "budget_measure_changes": budget.budget_measure_changes,
    "budget_key_churn": budget.budget_key_churn,
    "budget_balance": budget.budget_balance_job,
    "acronym_lookups": budget.acronym_lookups,
    "budget_line_acronyms": budget.budget_line_acronyms,
    "money_display": budget.money_display,
    "budget_line_keys": budget.budget_line_keys,
    "latest_budget_baseline": budget.latest_budget_baseline,
    # commitment snapshots and their change report
    "commitment_change_report": commitments.commitment_change_report,
    "commitment_change_history": commitments.commitment_change_history,
    "commitment_diff_keys": commitments.commitment_diff_keys,
    "latest_commitment_items": commitments.latest_commitment_items,
    "commitment_items_added": commitments.commitment_items_added,
    "commitment_cell_changes": commitments.commitment_cell_changes,
    "commitment_key_churn": commitments.commitment_key_churn,
    "approx_commitments_per_creditor": commitments.approx_commitments_per_creditor,
    "unmasked_process_numbers": commitments.unmasked_process_numbers,
    # landed responses
    "response_triage": landing.response_triage,
    "run_counts": landing.run_counts_job,
    "run_periods": landing.run_periods_job,
    "unanswered_budget_lines": landing.unanswered_budget_lines,
    "unpack_budget_records": landing.unpack_budget_records,
    "unpack_commitment_records": landing.unpack_commitment_records,
    "unpack_nested_records": landing.unpack_nested_records,
    "parse_br_amounts": landing.parse_br_amounts,
    "numeric_column_profile": landing.numeric_column_profile,
    "budget_request_table": landing.budget_request_table,
    "commitment_page_requests": landing.commitment_page_requests,
    "commitment_budget_keys": landing.commitment_budget_keys,
    "masked_process_numbers": landing.masked_process_numbers,
    "commitment_acronyms": landing.commitment_acronyms,
    "commitment_attachments": landing.commitment_attachments,
    "attachment_key_census": landing.attachment_key_census,
    "budget_snapshot_run": landing.budget_snapshot_run,
    "commitment_snapshot_run": landing.commitment_snapshot_run,
    "publish_snapshots": landing.publish_snapshots,
    "fetch_api_responses": budget_fetch.fetch_api_responses,
    "budget_fetch_resumed": budget_fetch.budget_fetch_resumed,
    "daily_monitoring_run": daily.daily_monitoring_run,
    # payment chain
    "normalized_codes": payments.normalized_codes,
    "commitment_code_keys": payments.commitment_code_keys,
    "settlements_for_commitments": payments.settlements_for_commitments,
    "payables_by_creditor": payments.payables_by_creditor,
    "payables_by_settlement": payments.payables_by_settlement,
    "payables_by_commitment": payments.payables_by_commitment,
    "payables_by_process": payments.payables_by_process,
    "payables_for_commitments": payments.payables_for_commitments,
    "distinct_payables": payments.distinct_payables,
    "payment_chain": payments.payment_chain,
    "payment_requests": payments.payment_requests,
    "payment_fetch_run": payment_fetch.payment_fetch_run,
    "payment_chain_by_run": reconciliation.payment_chain_by_run,
    "commitment_payment_balance": reconciliation.commitment_payment_balance,
    "payable_change_history": history.payable_change_history,
    "budget_line_periods": history.budget_line_periods,
    "contract_position_report": history.contract_position_report,
    # notification
    "valid_recipients": notify.valid_recipients,
    "recipient_salutations": notify.recipient_salutations,
    "run_report_dates": notify.run_report_dates,
    "report_freshness": notify.report_freshness,
    "delivery_gate": notify.delivery_gate,
    "change_digest_rows": notify.change_digest_rows,
    "change_digest_html": notify.change_digest_html,
    "addressed_messages": notify.addressed_messages,
    "notification_outbox": notify.notification_outbox,
    "change_report_sheets": sheets.change_report_sheets,
    # streaming
    "streaming_run_counts": ingest.streaming_run_counts,
    "streaming_snapshot_ingest": ingest.streaming_snapshot_ingest,
    "incremental_budget_changes": incremental.incremental_budget_changes,
    "incremental_commitment_changes": incremental.incremental_commitment_changes,
}


def run(spark: SparkSession, name: str, root: str, **params) -> DataFrame:
    """Run a named job over the tables in ``root``."""
    try:
        job = JOBS[name]
    except KeyError:
        raise KeyError(f"unknown job {name!r}; known: {', '.join(sorted(JOBS))}") from None
    return job(spark, root, **params)
