"""Fetching manifest URLs into the landing area.

The manifest is spread over tasks and each task fetches its URLs; one row per
URL records the body or the error.  Spark may run a task more than once, so
the fetched rows are written once as a landing table and read back, never
used lazily.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorlake.session import written

FETCH_SCHEMA = ("url string, file_name string, fetched_at timestamp, http_status int, "
                "content binary, error string")

# (status, body, error) for one URL.
Fetcher = Callable[[str], tuple[int | None, bytes | None, str | None]]


def http_fetch(url: str, timeout: float = 30.0) -> tuple[int | None, bytes | None, str | None]:
    """GET ``url``; the body on status 200, else the status and an error text."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = response.status
            body = response.read()
            return status, (body if status == 200 else None), None
    except urllib.error.HTTPError as exc:
        return exc.code, None, f"HTTP {exc.code} {exc.reason}"
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as exc:
        return None, None, f"{type(exc).__name__}: {exc}"


def patient(fetch: Fetcher, attempts: int = 4, wait: float = 1.0) -> Fetcher:
    """Ask again after ``wait`` seconds, then twice that and so on, while an address may still answer.

    That is after no answer at all, too many requests (429) or a fault of the server (5xx).
    """
    def ask(url: str) -> tuple[int | None, bytes | None, str | None]:
        for attempt in range(attempts):
            if attempt:
                time.sleep(wait * 2 ** (attempt - 1))
            status, body, error = fetch(url)
            if status is not None and status != 429 and status < 500:
                break
        return status, body, error

    return ask


class FetchError(RuntimeError):
    """A manifest URL could not be fetched and ``on_error`` is 'raise'."""


def fetch_files(manifest: DataFrame, fetch: Fetcher = http_fetch, partitions: int | None = None,
                on_error: str = "record", attempts: int = 1, pause: float = 0.0) -> DataFrame:
    """Fetch each (url, file_name) of ``manifest``; one row per URL.

    ``on_error='record'`` keeps a row with the status and error text for a
    failed URL; ``'raise'`` fails the job on the first failure.  The manifest
    is spread over ``partitions`` tasks (four per core if not given), each of which holds one
    body at a time.  An address that doesn't answer is asked up to ``attempts`` times (see
    ``patient``).  With a ``pause``, one task asks all addresses of a host, with so many seconds
    between them.  The result has the columns that the ingestion of landed files reads.
    """
    if on_error not in ("record", "raise"):
        raise ValueError(f"on_error must be 'record' or 'raise', not {on_error!r}")

    asked = patient(fetch, attempts)

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url, name in zip(batch["url"], batch["file_name"]):
                status, body, error = asked(url)
                time.sleep(pause)
                if on_error == "raise" and (status != 200 or body is None):
                    raise FetchError(f"{url}: {error or status}")
                yield pd.DataFrame({
                    "url": [url], "file_name": [name], "fetched_at": [pd.Timestamp.now(tz="UTC")],
                    "http_status": pd.array([status], "Int32"), "content": [body], "error": [error]})

    spread = manifest.select("url", "file_name").distinct()
    # An explicit number: addresses are so short that Spark would put them in one task.
    tasks = partitions or 4 * manifest.sparkSession.sparkContext.defaultParallelism
    host = F.regexp_extract("url", "^[^/]*//[^/]*", 0)
    fetched = spread.repartition(tasks, host if pause else F.col("url")).mapInPandas(per_batch, FETCH_SCHEMA)
    return fetched.select(F.xxhash64("url", "fetched_at").alias("file_id"), *fetched.columns)


def fetch_from_mirror(manifest: DataFrame, mirror: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take the manifest's files from a table of stored answers instead of the web.

    ``mirror`` has (mirror_id, url, http_status, content); the row with the largest
    mirror_id answers for its address.  Returns the landed files and the failed
    addresses.  Of several addresses that answer with a file of one name, the smallest
    lands.  Only ids and statuses are shuffled; the bodies meet the few chosen ids.
    """
    answer = F.max(F.struct("mirror_id", "http_status", F.col("content").isNotNull().alias("has_body")))
    answers = mirror.groupBy("url").agg(answer.alias("a")).select("url", "a.*")
    asked = written(manifest.select("url", "file_name").distinct().join(answers, "url", "left"), "asked-addresses")
    answered = F.coalesce((F.col("http_status") == 200) & F.col("has_body"), F.lit(False))
    failed = asked.filter(~answered).select(
        "url", "file_name", "http_status",
        F.when(F.col("mirror_id").isNull(), "no answer").when(F.col("http_status") == 200, "no body")
         .otherwise(F.concat(F.lit("HTTP "), F.coalesce(F.col("http_status").cast("string"), F.lit("unknown"))))
         .alias("error"))
    chosen = written(asked.filter(answered).groupBy("file_name")
                     .agg(F.min(F.struct("url", "mirror_id")).alias("c"))
                     .select("file_name", "c.mirror_id"), "chosen-addresses")
    landed = mirror.join(chosen, "mirror_id").select(
        # Two names can share an address, so its id alone wouldn't tell the files apart.
        F.xxhash64("mirror_id", "file_name").alias("file_id"), "url", "file_name",
        F.current_timestamp().alias("fetched_at"), "http_status", "content",
        F.lit(None).cast("string").alias("error"))
    return landed, failed
