"""Running the daily reports once per accepted run configuration.

Configurations differ only in N, the status codes left out of the URL report,
whether corrupt lines are written, and where outputs go. So the input is
parsed and aggregated once (`daily_aggregates`: hits per (visitor, date) and
per (url, date, status), and the corrupt lines). One more plan ranks every configuration's reports from
those two tables at once, and each configuration's files are then filtered
reads of that result. Rejected configurations are found before any of this
starts and get nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from loglens.operators.configs import validate_job_configs
from loglens.operators.reports import (
    report_order, top_levels, top_n_per_day,
)
from loglens.plans.job import (
    OutputPaths, corrupt_texts, daily_aggregates, url_status_counts, visitor_counts,
)
from loglens.sinks.csv import write_corrupt_lines, write_report
from loglens.workdir import join_path, new_run_id, remove_dir, shared_dir

RESULT_SCHEMA = (
    "config_id bigint, report string, key string, date string, count bigint, dense_rank int"
)


def _output_dir(output_dir: str | None, output_base: str | None) -> str:
    out = output_dir or ""
    return join_path(output_base, out) if output_base else out


def _codes_literal(codes) -> Column:
    return F.array(*[F.lit(str(c)) for c in codes]).cast("array<string>")


def per_config_reports(
    visitor_counts: DataFrame, url_status: DataFrame, settings: list[tuple[int, int, list[str]]]
) -> DataFrame:
    """Every configuration's report rows, in one plan.

    `settings` holds (config_id, n, codes) per configuration. Visitor counts
    are ranked once, up to the largest N, and each row goes to every
    configuration whose N reaches its rank. URL counts are summed and ranked
    once per distinct list of excluded codes, and handed on the same way.
    """
    lists = sorted({tuple(sorted(set(map(str, codes)))) for _cid, _n, codes in settings})
    cfgs = F.array(*[
        F.struct(
            F.lit(cid).cast("bigint").alias("config_id"),
            F.lit(n).cast("int").alias("n"),
            F.lit(lists.index(tuple(sorted(set(map(str, codes)))))).alias("list_id"),
        )
        for cid, n, codes in settings
    ])
    largest = max(n for _cid, n, _codes in settings)

    def hand_out(top: DataFrame, report: str, key: str, same_list: Column) -> DataFrame:
        # A plain explode and filter stay in generated code.
        rows = top.select("*", F.explode(cfgs).alias("cfg"))
        return rows.filter(same_list & (F.col("cfg.n") >= F.col("dense_rank"))).select(
            F.col("cfg.config_id").alias("config_id"), F.lit(report).alias("report"),
            F.col(key).alias("key"), "date", "count", "dense_rank",
        )

    top_visitors = top_n_per_day(visitor_counts, "visitor", largest, ordered=False)
    visitors = hand_out(top_visitors, "visitors", "visitor", F.lit(True))

    exclusions = F.array(*[
        F.struct(F.lit(i).alias("list_id"), _codes_literal(codes).alias("codes"))
        for i, codes in enumerate(lists)
    ])
    codes = F.col("excluded.codes")
    off_list = F.coalesce(~F.array_contains(codes, F.col("responseCode")), F.lit(False))
    url_counts = (
        url_status.select("*", F.explode(exclusions).alias("excluded"))
        .filter((F.size(codes) == 0) | off_list)
        .groupBy(F.col("excluded.list_id").alias("list_id"), "url", "date")
        .agg(F.sum("count").alias("count"))
    )
    top_urls = top_levels(url_counts, largest, ["list_id", "date"])
    urls = hand_out(top_urls, "urls", "url", F.col("cfg.list_id") == F.col("list_id"))
    return visitors.unionByName(urls)


def daily_reports_per_config(
    spark: SparkSession,
    configs: DataFrame,
    lines: DataFrame,
    output_base: str | None = None,
    run_id: str | None = None,
    work_dir: str | None = None,
    column: str = "value",
    single_file: bool = True,
    parallel_writes: int = 8,
) -> DataFrame:
    """Write each accepted configuration's outputs and return all its report rows.

    Returns `config_id`, `report` ('visitors' or 'urls'), `key`, `date`,
    `count`, `dense_rank`. Each configuration writes under its `output_dir`
    (placed under `output_base` when one is given) the folders
    `top_<n>_visitors_<run_id>_<config_id>`, `top_<n>_urls_...` and, only where
    its flag is on, `corrupt_lines_...`.
    """
    checked = validate_job_configs(configs).join(
        configs.select(F.col("config_id").cast("bigint"), "output_dir"), "config_id"
    )
    # One row per accepted configuration: run settings, not data.
    accepted = checked.filter("accepted").orderBy("config_id").collect()
    if not accepted:
        return spark.createDataFrame([], RESULT_SCHEMA)

    run_id = run_id or new_run_id()
    scratch = join_path(work_dir or shared_dir(spark), f"loglens_configs_{run_id}_{uuid4().hex}")
    daily_aggregates(lines, column).write.mode("overwrite").parquet(join_path(scratch, "aggregates"))
    table = spark.read.parquet(join_path(scratch, "aggregates"))

    settings = [(c.config_id, c.n, list(c.codes)) for c in accepted]
    combined_path = join_path(scratch, "reports")
    per_config_reports(visitor_counts(table), url_status_counts(table), settings).write.mode(
        "overwrite"
    ).parquet(combined_path)
    combined = spark.read.parquet(combined_path)
    corrupt = corrupt_texts(table)

    def report_of(cfg, report: str, key: str) -> DataFrame:
        rows = combined.filter((F.col("config_id") == cfg.config_id) & (F.col("report") == report))
        rows = rows.select(F.col("key").alias(key), "date", "count", "dense_rank")
        return rows.orderBy(*report_order(key))

    def write_outputs(cfg) -> None:
        # The configuration id keeps two configurations with one folder apart.
        paths = OutputPaths.under(
            _output_dir(cfg.output_dir, output_base), cfg.n, f"{run_id}_{cfg.config_id}"
        )
        write_report(report_of(cfg, "visitors", "visitor"), paths.visitors, single_file)
        write_report(report_of(cfg, "urls", "url"), paths.urls, single_file)
        if cfg.write_corrupt:
            write_corrupt_lines(corrupt, paths.corrupt, single_file)

    # Each configuration's files are small filtered reads of the combined
    # table; submitting them from a few threads keeps the cluster busy.
    with ThreadPoolExecutor(max_workers=min(parallel_writes, len(accepted))) as pool:
        for done in [pool.submit(write_outputs, cfg) for cfg in accepted]:
            done.result()
    remove_dir(spark, join_path(scratch, "aggregates"))
    return combined
