"""Column expressions (scalar functions) used across the jobs.

Each function takes and returns `pyspark.sql.Column` objects so that the
work stays inside Spark's generated code instead of Python.
"""

from vigia.functions.text import WHITESPACE, clean_text, salutation, strip_ws
from vigia.functions.codes import (
    budget_key,
    commitment_budget_key,
    commitment_code,
    digits_only,
    item_key,
    key_segment,
    mask_process,
    normalize_code,
    unmask_process,
    zero_pad,
)
from vigia.functions.money import (
    MONEY,
    amount_from_json,
    amount_or_zero,
    format_brl,
    format_brl_text,
    parse_br_number,
    to_money,
)
from vigia.functions.dates import (
    local_wall_clock,
    parse_report_date,
    run_id_stamp,
    sao_paulo_parts,
    to_day_first_stamp,
)

__all__ = [
    "WHITESPACE",
    "clean_text",
    "salutation",
    "strip_ws",
    "budget_key",
    "commitment_budget_key",
    "commitment_code",
    "digits_only",
    "item_key",
    "key_segment",
    "mask_process",
    "normalize_code",
    "unmask_process",
    "zero_pad",
    "MONEY",
    "amount_from_json",
    "amount_or_zero",
    "format_brl",
    "format_brl_text",
    "parse_br_number",
    "to_money",
    "local_wall_clock",
    "parse_report_date",
    "run_id_stamp",
    "sao_paulo_parts",
    "to_day_first_stamp",
]
