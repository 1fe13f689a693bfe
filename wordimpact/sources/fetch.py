"""Fetching feeds over HTTP on the executors, with bounded retries.

Each configured source is one task's work item: the task GETs the URL until
it answers HTTP 200 or the try budget is spent, and returns one row per
attempt in the same layout as a recorded fetch log (``source_name,
category, page, url, run_started, attempt, requested_at, http_status,
error, body``).  The outcome of each page is then decided by
``payloads.page_outcomes`` exactly as for recorded attempts.

Fetching has side effects and Spark may run a task again, so callers write
the attempt log once (``land_fetch``) and read it back before using it.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ATTEMPT_SCHEMA = (
    "source_name string, category string, page bigint, url string, run_started timestamp, attempt int, "
    "requested_at timestamp, http_status int, error string, body string"
)


class TransportFailure(RuntimeError):
    """A fetch failed without an HTTP status and the run stops on errors."""


def _get(url: str, timeout: float):
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return status, None, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp is not None else ""
        return err.code, None, body
    except Exception as err:
        return None, f"{type(err).__name__}: {err}", None


def _fetcher(max_tries: int, timeout: float, backoff: float, stop_if_error: bool, run_started: dt.datetime):
    def fetch(batches):
        import time

        for pdf in batches:
            rows = []
            for name, category, url in zip(pdf["name"], pdf["category"], pdf["url"]):
                if url is None:
                    continue
                for attempt in range(1, max_tries + 1):
                    requested = dt.datetime.now(dt.timezone.utc)
                    status, error, body = _get(url, timeout)
                    rows.append((name, category, 0, url, run_started, attempt, requested, status, error, body))
                    if status is None and stop_if_error:
                        raise TransportFailure(f"{url}: {error}")
                    if status == 200:
                        break
                    if backoff:
                        time.sleep(backoff * attempt)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in ATTEMPT_SCHEMA.split(", ")])

    return fetch


def fetch_sources(
    sources: DataFrame,
    max_tries: int = 20,
    timeout: float = 30.0,
    backoff: float = 0.0,
    stop_if_error: bool = False,
    run_started: dt.datetime | None = None,
) -> DataFrame:
    """One row per HTTP attempt for every source with a URL (sources spread over tasks)."""
    started = run_started or dt.datetime.now(dt.timezone.utc)
    spread = sources.select("name", "category", "url").repartition(F.col("url"))
    return spread.mapInPandas(_fetcher(max_tries, timeout, backoff, stop_if_error, started), ATTEMPT_SCHEMA)


def land_fetch(spark: SparkSession, attempts: DataFrame, path: str) -> DataFrame:
    """Write the attempt log once (appending this run) and return it read back."""
    attempts.write.mode("append").partitionBy("source_name", "category").parquet(path)
    return spark.read.parquet(path)
