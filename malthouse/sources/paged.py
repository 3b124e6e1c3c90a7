"""The paged directory service as a Spark data source: pages are fetched on executors.

The driver reads the announced total (or takes it as an option), plans pages
1..ceil(total / per_page) and splits them into contiguous ranges, one input
partition each. Executors fetch their pages with a timeout and bounded
retries, reject a status other than 200 or a body that is not a JSON array,
and emit one row per record: (page, position, per_page, record), the record
as JSON text, unchanged.

URLs: http(s)://host/path answers path/meta and path?page=N&per_page=M. A
file: URL names a recorded mirror of the service: a folder holding page=0/
(the count response) and page=N/ folders, each with one text file, the layout
Spark writes for a text table partitioned by page.

Register once per session with register(spark), then
spark.read.format("paged_directory").option("url", ...).load().

Many services are one read as well: the option services takes a JSON array of
[url, per_page] pairs, and each row names its service by the place in that list.
Their pages are numbered through and split together, so the number of tasks
follows the pages and not the services.
"""

from __future__ import annotations

import bisect
import glob
import http.client
import json
import math
import os
import re
import time
import urllib.parse
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from malthouse.shipping import ship_by_value

SCHEMA = "page int, position int, per_page int, record string"
# Without max_partitions a read has up to 64 tasks, and more only where each has this many pages.
MIN_TASKS, PAGES_PER_TASK = 64, 500
COUNT_REQUESTS_AT_ONCE = 16


class FetchError(RuntimeError):
    """A page or count request that failed after its retries."""


def _read_file_url(url: str, part: str) -> tuple[int, str]:
    root = urllib.parse.urlparse(url).path
    matches = sorted(glob.glob(os.path.join(root, part, "part-*")))
    if not matches:
        return 404, ""
    with open(matches[0], encoding="utf-8") as handle:
        return 200, handle.read()


def _get(url: str, timeout: float) -> tuple[int, str]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")
    except (OSError, http.client.HTTPException) as err:  # refused, reset, cut short or timed out
        return 0, str(err)


def fetch_text(url: str, kind: str, page: int | None, per_page: int | None, timeout: float, retries: int) -> str:
    """The body of a count (kind='meta') or page request; retried, then FetchError."""
    scheme = urllib.parse.urlparse(url).scheme
    last = None
    for attempt in range(retries + 1):
        if scheme == "file":
            status, body = _read_file_url(url, "page=0" if kind == "meta" else f"page={page}")
        else:
            target = f"{url.rstrip('/')}/meta" if kind == "meta" else f"{url}?page={page}&per_page={per_page}"
            status, body = _get(target, timeout)
        if status == 200:
            return body
        last = (status, body[:200])
        time.sleep(min(2 ** attempt, 30) * 0.1)
    raise FetchError(f"{kind} request {page or ''} failed: {last}")


def announced_total(body: str) -> int:
    """The integer `total` of a count response; an error when absent or not a number."""
    meta = json.loads(body)
    if not isinstance(meta, dict) or "total" not in meta:
        raise FetchError("count response has no total")
    total = meta["total"]
    if isinstance(total, str) and total.strip().lstrip("+-").isdigit():
        return int(total.strip())
    if isinstance(total, (int, float)) and not isinstance(total, bool) and float(total).is_integer():
        return int(total)
    raise FetchError(f"count response total is not a number: {total!r}")


_SPACE = re.compile(r"[ \t\n\r]*")


def element_texts(body: str) -> list[str]:
    """The elements of a JSON array, each exactly as written; ValueError for any other text."""
    scan, after = json.JSONDecoder().raw_decode, lambda at: _SPACE.match(body, at).end()
    at = after(0)
    if body[at : at + 1] != "[":
        raise ValueError("no array")
    found, at = [], after(at + 1)
    more = body[at : at + 1] != "]"
    while more:
        _, end = scan(body, at)
        found.append(body[at:end])
        at = after(end)
        more = body[at : at + 1] == ","
        at = after(at + 1) if more else at
    if body[at : at + 1] != "]" or after(at + 1) != len(body):
        raise ValueError("the array does not end with the text")
    return found


class PageRange(InputPartition):
    def __init__(self, first: int, last: int):
        self.first, self.last = first, last


def plan_ranges(pages: int, max_partitions: int) -> list[PageRange]:
    """Split pages 1..pages into at most max_partitions contiguous ranges."""
    if pages <= 0:
        return []
    n = max(1, min(max_partitions, pages))
    size = math.ceil(pages / n)
    return [PageRange(start, min(start + size - 1, pages)) for start in range(1, pages + 1, size)]


class PagedDirectoryReader(DataSourceReader):
    def __init__(self, options: dict):
        self.many = "services" in options
        self.services = json.loads(options["services"]) if self.many else [(options["url"], int(options.get("per_page", 100)))]
        self.timeout = float(options.get("timeout", 30))
        self.retries = int(options.get("retries", 3))
        if "total" in options and not self.many:
            totals = [int(options["total"])]
        else:
            with ThreadPoolExecutor(COUNT_REQUESTS_AT_ONCE) as pool:
                totals = list(pool.map(self._total, [url for url, _ in self.services]))
        # The pages of all services are numbered through from 1; ends holds each service's last number.
        self.ends = list(accumulate(math.ceil(max(n, 0) / size) for n, (_, size) in zip(totals, self.services)))
        pages = self.ends[-1] if self.ends else 0
        self.max_partitions = int(options.get("max_partitions", max(MIN_TASKS, pages // PAGES_PER_TASK)))

    def _total(self, url: str) -> int:
        return announced_total(fetch_text(url, "meta", None, None, self.timeout, self.retries))

    def partitions(self):
        return plan_ranges(self.ends[-1] if self.ends else 0, self.max_partitions)

    def read(self, partition: PageRange | None) -> Iterator[tuple]:
        if partition is None:
            # No pages were planned (a total of 0): Spark still reads once.
            return
        for number in range(partition.first, partition.last + 1):
            service = bisect.bisect_left(self.ends, number)
            url, per_page = self.services[service]
            page = number - (self.ends[service - 1] if service else 0)
            body = fetch_text(url, "page", page, per_page, self.timeout, self.retries)
            try:
                records = element_texts(body)
            except ValueError as err:
                raise FetchError(f"page {page} is not a JSON array: {err}") from err
            for position, record in enumerate(records):
                row = (page, position, per_page, record)
                yield (*row, service) if self.many else row


class PagedDirectorySource(DataSource):
    """Spark data source `paged_directory` (options: url, per_page, total or services; timeout, retries, max_partitions)."""

    @classmethod
    def name(cls) -> str:
        return "paged_directory"

    def schema(self) -> str:
        return f"{SCHEMA}, service int" if "services" in self.options else SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedDirectoryReader(self.options)


def register(spark: SparkSession) -> None:
    """Make format("paged_directory") available in this session (executors need not have the package)."""
    ship_by_value(__name__)
    spark.dataSource.register(PagedDirectorySource)
