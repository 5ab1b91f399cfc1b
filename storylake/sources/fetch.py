"""Live item fetching: look up listed IDs with a caller-supplied fetcher, spread over the cluster.

Fetching is the one step that needs Python per row (network I/O). IDs are split into a fixed
number of partitions and each task runs a small thread pool, so at most ``max_concurrency`` calls
are in flight across the whole cluster however large it is. Every ID gives exactly one record:
a failure (exception, timeout, non-2xx status) is a row with an ``error`` and a null body, never a
failed task. The result should be landed (written) once and read back: a DataFrame is recomputed
by every action, and a fetch has side effects.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, functions as F

# A fetcher takes an item ID and returns (http_status, body text or None, error text or None).
Fetcher = Callable[[int], tuple]

FETCHED_SCHEMA = ("run_id long, run_date string, item_id long, http_status int, error string, body string, "
                  "fetched_at timestamp")


def http_fetcher(url_template: str, timeout: float = 10.0) -> Fetcher:
    """A fetcher doing one HTTP GET per ID on ``url_template.format(id=...)``, with a timeout."""

    def fetch(item_id: int) -> tuple:
        try:
            with urllib.request.urlopen(url_template.format(id=item_id), timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8"), None
        except urllib.error.HTTPError as e:
            return e.code, None, f"HTTPError: {e.code}"
        except Exception as e:  # timeouts and connection errors become rows, not failed tasks
            return None, None, f"{type(e).__name__}: {e}"

    return fetch


def _fetch_partition(fetcher: Fetcher, threads: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def one(item_id):
            try:
                status, body, error = fetcher(int(item_id))
            except Exception as e:
                status, body, error = None, None, f"{type(e).__name__}: {e}"
            if body is not None and not isinstance(body, str):
                body = json.dumps(body)
            return status, body, error, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

        with ThreadPoolExecutor(max_workers=threads) as pool:
            for pdf in batches:
                results = list(pool.map(one, pdf["item_id"].tolist()))
                yield pd.DataFrame({
                    "run_id": pdf["run_id"].astype("int64"),
                    "run_date": pdf["run_date"],
                    "item_id": pdf["item_id"].astype("int64"),
                    "http_status": pd.array([r[0] for r in results], dtype="Int32"),
                    "error": [r[2] for r in results],
                    "body": [r[1] for r in results],
                    "fetched_at": [r[3] for r in results],
                })

    return run


def fetch_listed(listed: DataFrame, fetcher: Fetcher, max_concurrency: int = 20,
                 threads_per_task: int = 10) -> DataFrame:
    """Fetch every ``(run_id, run_date, item_id)`` row once with ``fetcher``.

    ``max_concurrency`` bounds the calls in flight across the cluster: the IDs are split into
    ``max_concurrency // threads_per_task`` partitions of ``threads_per_task`` threads each.
    """
    threads = max(1, min(threads_per_task, max_concurrency))
    tasks = max(1, max_concurrency // threads)
    ids = listed.select("run_id", "run_date", "item_id").where(F.col("item_id").isNotNull())
    return ids.repartition(tasks).mapInPandas(_fetch_partition(fetcher, threads), FETCHED_SCHEMA)
