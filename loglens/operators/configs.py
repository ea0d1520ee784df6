"""Checking run configurations of the daily report job before any work starts.

Configurations arrive as raw text from config files: N as written, the
corrupt-output flag as written, the list of status codes to leave out of the
URL report, and the input location. Validation is a projection over the table
of configurations, so any number of them is checked in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from loglens.functions import strip_controls

# Words accepted for the corrupt-output flag, case-sensitive.
TRUE_WORDS = ("true", "yes", "on")
FALSE_WORDS = ("false", "no", "off")

MAX_TOP_N = 2147483647  # largest 32-bit integer


def _is_true(cond):
    return F.coalesce(cond, F.lit(False))


def validate_job_configs(configs: DataFrame) -> DataFrame:
    """One row per configuration: `config_id`, `accepted`, `n`, `write_corrupt`, `codes`.

    A configuration is accepted when N, less surrounding blanks, is a decimal
    integer from 1 to 2147483647; the flag is exactly one of true, yes, on,
    false, no, off; the status list is present (it may be empty); and the
    input location is neither null nor empty. `n` and `write_corrupt` are null
    for rejected configurations; `codes` is the list as given.
    """
    n_text = strip_controls(F.col("number_of_results"))
    n_value = F.when(n_text.rlike(r"^\+?[0-9]+$"), n_text.try_cast("bigint"))
    n_ok = _is_true(n_value.between(1, MAX_TOP_N))
    flag = F.col("write_corrupt")
    flag_ok = _is_true(flag.isin(*TRUE_WORDS, *FALSE_WORDS))
    codes_ok = F.col("filter_response_codes").isNotNull()
    location_ok = _is_true(F.length(F.col("gz_location")) > 0)
    accepted = n_ok & flag_ok & codes_ok & location_ok
    return configs.select(
        F.col("config_id").cast("bigint"),
        accepted.alias("accepted"),
        F.when(accepted, n_value.cast("int")).alias("n"),
        F.when(accepted, flag.isin(*TRUE_WORDS)).alias("write_corrupt"),
        F.col("filter_response_codes").cast("array<string>").alias("codes"),
    )
