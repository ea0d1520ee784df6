"""Named jobs over a folder of tables, each a function of (spark, data_dir).

`data_dir` holds the tables as `<name>.parquet`:

* `log_lines` (`source_file`, `line_no`, `value`): the lines of every log file;
* `log_files` (`source_file`, `server`, `compression`, `received_at`): the files;
* `access_records` (`visitor`, `date`, `method`, `url`, `responseCode`): hits
  that callers parsed themselves, any column possibly null;
* `job_configs`: raw run configurations of the daily report job.

Jobs that write files put them under the session's shared folder
(`spark.checkpoint.dir`), in a folder named after the job, and overwrite it
on every run. Settings are the shipped ones: N = 10, statuses '304' and '400'
left out of the URL report, corrupt-line output on.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import DataFrame, SparkSession

from loglens.operators import approx, configs, deliveries, parsing, reports, site, summaries, visits
from loglens.plans.incremental import run_incremental_report, table_lines
from loglens.plans.job import OutputPaths, run_daily_reports
from loglens.plans.per_config import daily_reports_per_config
from loglens.plans.visits import run_visit_report
from loglens.schema import DEFAULT_EXCLUDED_STATUSES, DEFAULT_TOP_N
from loglens.sinks import csv as csv_sink
from loglens.sinks import tables as table_sink
from loglens.sinks.shareable import share_logs
from loglens.sources.logs import read_table, without_opening_marks
from loglens.workdir import join_path, new_run_id, shared_dir

#: Setting with the secret text that pseudonyms are made with. Spark's logs hide settings of such names.
PSEUDONYM_KEY = "spark.loglens.pseudonyms.secret"
N = DEFAULT_TOP_N
EXCLUDED = list(DEFAULT_EXCLUDED_STATUSES)
ID = ["source_file", "line_no"]
#: From the front page to the news and on to the catalogue.
STEPS = ("/index.html", "/news/index.html", "/catalog/index.html")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines with their ids, for jobs that return or write per-line rows."""
    return read_table(spark, data_dir, "log_lines").select("source_file", "line_no", "value")


def _values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line texts alone, for jobs that only count: the scan reads one column."""
    return read_table(spark, data_dir, "log_lines").select("value")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access records for counting: visitor, date, method, url, responseCode."""
    return parsing.parse_records(_values(spark, data_dir))


def _timed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access records with their ids, times and sizes."""
    return parsing.parse_records(_lines(spark, data_dir), timed=True)


def _server_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access records of listed files with the server that wrote them."""
    files = read_table(spark, data_dir, "log_files").select("source_file", "server")
    return _timed(spark, data_dir).join(files, "source_file")


def _caller_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_records")


def _out(spark: SparkSession, data_dir: str, name: str) -> str:
    """Output folder of a job, one for each data folder, so results of two don't mix."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return join_path(shared_dir(spark), "loglens_outputs", f"{name}_{tag}")


# --- lines: tokens, classes, records and lines set aside -------------------

def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line and their number."""
    return parsing.tokenize_lines(_lines(spark, data_dir)).select(*ID, "token_count", "tokens")


def classify_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every line: short, overlong, invalid or parsed."""
    return parsing.classify_lines(_lines(spark, data_dir)).select(*ID, "token_count", "line_class")


def line_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per class, four rows."""
    return parsing.line_class_counts(_values(spark, data_dir))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """An access record per parsed line, both layouts."""
    return parsing.parse_records(_lines(spark, data_dir))


def parse_with_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access records of parsed 10-token lines."""
    return parsing.parse_with_protocol(_lines(spark, data_dir))


def parse_without_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access records of parsed 9-token lines."""
    return parsing.parse_without_protocol(_lines(spark, data_dir))


def corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines too short to parse, as corrupt-line text."""
    return parsing.corrupt_lines(_lines(spark, data_dir))


def overlong_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with more than ten tokens, unchanged."""
    return parsing.overlong_lines(_lines(spark, data_dir))


def invalid_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """9- and 10-token lines that cannot be parsed, kept apart unchanged."""
    return parsing.invalid_lines(_lines(spark, data_dir))


# --- counts, ranks and reports over log lines ------------------------------

def daily_visitor_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per visitor per day."""
    return reports.daily_visitor_hits(_records(spark, data_dir))


def daily_url_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per URL per day, statuses 304 and 400 left out."""
    return reports.daily_url_hits(_records(spark, data_dir), EXCLUDED)


def daily_url_hits_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per URL per day over all statuses."""
    return reports.daily_url_hits(_records(spark, data_dir), [])


def daily_visitor_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visitor's dense rank within its day."""
    return reports.daily_dense_rank(reports.daily_visitor_hits(_records(spark, data_dir)))


def top_visitors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 visitors per day, ties kept."""
    return reports.top_visitors(_records(spark, data_dir), N)


def top_visitors_per_day_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 visitors per day, days in calendar order (unreadable dates last)."""
    return reports.top_visitors(_records(spark, data_dir), N, chronological=True)


def top_urls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 URLs per day, statuses 304 and 400 left out, ties kept."""
    return reports.top_urls(_records(spark, data_dir), N, EXCLUDED)


def top_urls_per_day_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 URLs per day over all statuses, ties kept."""
    return reports.top_urls(_records(spark, data_dir), N, [])


def top_visitors_per_day_case_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 visitors per day, host names compared without case or byte-order marks."""
    return reports.top_visitors(_records(spark, data_dir), N, fold_case=True)


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits per status per day: what each excluded status takes from the URL report."""
    return reports.daily_counts(_records(spark, data_dir), "responseCode").select(
        "date", "responseCode", "count"
    )


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, distinct visitors and distinct URLs of each day."""
    return reports.daily_traffic(_records(spark, data_dir))


def redelivered_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every log file, the first delivery of the same lines; copies name another file."""
    return deliveries.first_deliveries(
        read_table(spark, data_dir, "log_files"), _lines(spark, data_dir)
    )


def approx_top_visitors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top 10 visitors per day."""
    return approx.approx_top_n_per_day(_records(spark, data_dir), "visitor", N)


def approx_top_urls_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate top 10 URLs per day, statuses 304 and 400 left out."""
    return approx.approx_top_n_per_day(_records(spark, data_dir), "url", N, EXCLUDED)


# --- visits, and the site as visitors find it ------------------------------

def request_times_and_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each request came in, in UTC, and the size of its response."""
    return _timed(spark, data_dir).select(*ID, "requested_at", "bytes")


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each visitor's sessions, which end after 30 idle minutes."""
    return visits.visitor_sessions(_timed(spark, data_dir)).select("visitor", "started_at", "ended_at", "hits")


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most sessions each server had open at once on each day, and when first."""
    sessions = visits.visitor_sessions(_server_records(spark, data_dir), by=("server", "visitor"))
    return visits.peak_sessions(sessions)


def log_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of over an hour for which a server's log has no request."""
    return visits.coverage_gaps(_server_records(spark, data_dir), read_table(spark, data_dir, "log_files"))


def visits_through_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far visitors get along a path of pages within half an hour."""
    return visits.visits_through_steps(_timed(spark, data_dir), STEPS)


def last_full_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each 304 answer, the visitor's last full download of that URL."""
    return site.last_full_responses(_timed(spark, data_dir))


def broken_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs that answered 404 and haven't worked since."""
    return site.broken_urls(_timed(spark, data_dir))


def busy_url_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deepest folders with at least 5% of a day's hits, statuses 304 and 400 left out."""
    return site.busy_folders(_records(spark, data_dir), exclude=EXCLUDED)


def returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's visitors had come in the 7 or 28 days before, from stored daily sketches."""
    path = join_path(_out(spark, data_dir, "visitor_days"), new_run_id())
    summaries.add_visitor_days(spark, _timed(spark, data_dir), path)
    return summaries.returning_visitors(spark.read.parquet(path))


def response_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response sizes of each URL by day and week, weeks put together from stored days."""
    path = _out(spark, data_dir, "response_size_days")
    summaries.size_days(_timed(spark, data_dir)).write.mode("overwrite").parquet(path)
    return summaries.size_percentiles(spark.read.parquet(path))


# --- records that callers built ---------------------------------------------

def exclude_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller-built records less statuses 304 and 400 and null statuses."""
    return reports.exclude_statuses(_caller_records(spark, data_dir), EXCLUDED)


def top_visitors_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 visitors per day over caller-built records."""
    return reports.top_visitors(_caller_records(spark, data_dir), N)


def top_urls_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 URLs per day over caller-built records, 304 and 400 left out."""
    return reports.top_urls(_caller_records(spark, data_dir), N, EXCLUDED)


def top_urls_from_records_unfiltered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 URLs per day over caller-built records, nothing left out."""
    return reports.top_urls(_caller_records(spark, data_dir), N, [])


# --- configurations -----------------------------------------------------------

def validate_job_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which run configurations are accepted, with their settings."""
    return configs.validate_job_configs(read_table(spark, data_dir, "job_configs"))


def daily_report_per_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both reports for every accepted configuration, written under its output folder."""
    return daily_reports_per_config(
        spark,
        read_table(spark, data_dir, "job_configs"),
        _values(spark, data_dir),
        output_base=_out(spark, data_dir, "daily_report_per_config"),
        run_id="latest",
    )


# --- files written and read back ----------------------------------------------

def top_visitors_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 10 visitors report written as one CSV file and read back."""
    path = _out(spark, data_dir, "top_visitors_report_csv")
    csv_sink.write_report(reports.top_visitors(_records(spark, data_dir), N), path)
    return csv_sink.read_report(spark, path, "visitor")


def top_urls_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 10 URLs report written as one CSV file and read back."""
    path = _out(spark, data_dir, "top_urls_report_csv")
    csv_sink.write_report(reports.top_urls(_records(spark, data_dir), N, EXCLUDED), path)
    return csv_sink.read_report(spark, path, "url")


def corrupt_lines_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrupt-line texts written as one CSV file and read back."""
    path = _out(spark, data_dir, "corrupt_lines_csv")
    csv_sink.write_corrupt_lines(parsing.corrupt_lines(_values(spark, data_dir)), path)
    return csv_sink.read_corrupt_lines(spark, path)


def write_records_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access records written once as a Parquet table and read back."""
    path = _out(spark, data_dir, "access_records_table")
    table_sink.write_records_table(_lines(spark, data_dir), path)
    return table_sink.read_records_table(spark, path).select(
        *ID, "visitor", "date", "method", "url", "responseCode"
    )


# --- whole jobs ---------------------------------------------------------------

def daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report job over all log lines; returns lines per class."""
    return run_daily_reports(
        spark, without_opening_marks(_lines(spark, data_dir)), _out(spark, data_dir, "daily_report_job"),
        n=N, exclude=EXCLUDED, write_corrupt=True, run_id="latest",
    )


def daily_report_job_outputs(spark: SparkSession, data_dir: str) -> OutputPaths:
    """Where `daily_report_job` writes its three outputs."""
    return OutputPaths.under(_out(spark, data_dir, "daily_report_job"), N, "latest")


def incremental_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 10 visitors report kept current batch by batch of arriving files."""
    state = _out(spark, data_dir, "incremental_daily_report")
    return run_incremental_report(
        spark,
        read_table(spark, data_dir, "log_files").select("source_file", "received_at"),
        table_lines(_lines(spark, data_dir)),
        state,
        n=N,
    )


def visit_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sessions written as a table, and each day's visits as CSV."""
    lines = without_opening_marks(_lines(spark, data_dir))
    return run_visit_report(spark, lines, _out(spark, data_dir, "visit_report_job"))


def shareable_log_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the log folder with pseudonyms for visitors; returns the lines written.

    Copies made with the same key (`spark.loglens.pseudonyms.secret`) share their
    pseudonyms. Without one, a new key is drawn and forgotten.
    """
    secret = spark.conf.get(PSEUDONYM_KEY, None)
    key = secret.encode() if secret else secrets.token_bytes(32)
    files = read_table(spark, data_dir, "log_files").select("source_file", "compression")
    folder = join_path(_out(spark, data_dir, "shareable_log_copy"), new_run_id())
    return share_logs(files, _lines(spark, data_dir), key, folder)
