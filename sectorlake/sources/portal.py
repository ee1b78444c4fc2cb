"""File links on the fetched portal index pages.

The register portal lists its annual-report archives in the first ``div``
after the heading "Majandusaasta aruande andmed"; the tax portal lists its
quarterly files in the ``div`` with id "tasutud-maksud-failid".  Pages are
parsed one per row on executors with the standard-library HTML parser, which
tolerates unclosed tags; the manifest and first-seen times are then Spark
aggregates over the extracted links.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from sectorlake.functions import values as V
from sectorlake.sources import decoders as D

# Heading above the register's file list and id of the tax portal's file list.
REGISTER_HEADING = "Majandusaasta aruande andmed"
TAX_CONTAINER_ID = "tasutud-maksud-failid"

INDEX_LINK_SCHEMA = "page_id bigint, kind string, position int, href string"


def fetched_pages(pages: DataFrame) -> DataFrame:
    """Successful fetches: status 200 with a page body; each fetch stands on its own."""
    return pages.filter((F.col("http_status") == 200) & F.col("html").isNotNull())


def index_links(pages: DataFrame, heading: str = REGISTER_HEADING,
                container_id: str = TAX_CONTAINER_ID) -> DataFrame:
    """Register and tax file links of every fetched page, each page parsed once.

    kind 'register': links in the first div after the exact heading; kind
    'tax': links in the div with the tax container id.  position is the
    0-based document order within the page and kind.
    """
    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page_id, html in zip(batch["page_id"], batch["html"]):
                events = D.html_events(html)
                for kind, hrefs in (
                        ("register", D.links_after_heading(events, heading)),
                        ("tax", D.links_in_container(events, "div", container_id))):
                    out += [(page_id, kind, position, href)
                            for position, href in enumerate(hrefs)]
            yield pd.DataFrame(out, columns=["page_id", "kind", "position", "href"])

    return (fetched_pages(pages).select("page_id", "html")
            .mapInPandas(per_batch, INDEX_LINK_SCHEMA))


def register_index_links(pages: DataFrame, heading: str = REGISTER_HEADING) -> DataFrame:
    """Links under the annual-report heading of every fetched page, in document order."""
    return (index_links(pages, heading=heading).filter(F.col("kind") == "register")
            .select("page_id", "position", "href"))


def tax_index_links(pages: DataFrame, container_id: str = TAX_CONTAINER_ID) -> DataFrame:
    """Links inside the tax-file container of every fetched page, in document order."""
    return (index_links(pages, container_id=container_id).filter(F.col("kind") == "tax")
            .select("page_id", "position", "href"))


def resolved(base: str | None, href: str | None) -> str | None:
    """The address that a link on a page leads to; a link that is no valid address stays as it is."""
    if base is None or href is None:
        return None
    try:
        return urljoin(base, href)
    except ValueError:
        return href


@pandas_udf(StringType())
def resolve_url(base: pd.Series, href: pd.Series) -> pd.Series:
    """RFC 3986 resolution of ``href`` against ``base`` (absolute, root-relative, '../')."""
    return pd.Series([resolved(b, h) for b, h in zip(base, href)], dtype=object)


def manifest_links(pages: DataFrame) -> DataFrame:
    """Kept file links with their page: page_url, fetched_at, kind, url, file_name.

    Register links must end with '.zip' and tax links contain '.csv'
    (case-sensitive).  URL resolution runs once per distinct (page_url, href).
    """
    page_info = fetched_pages(pages).select("page_id", "page_url", "fetched_at")
    keep = (((F.col("kind") == "register") & F.col("href").endswith(".zip"))
            | ((F.col("kind") == "tax") & F.col("href").contains(".csv")))
    links = index_links(pages).filter(keep).join(page_info, "page_id")
    resolved = (links.select("page_url", "href").distinct()
                     .withColumn("url", resolve_url("page_url", "href")))
    return (links.join(resolved, ["page_url", "href"])
                 .select("page_url", "fetched_at", "kind", "url",
                         V.file_name_of("href").alias("file_name")))


def download_manifest(pages: DataFrame) -> DataFrame:
    """Distinct (url, file_name, kind) of every register archive and tax CSV link."""
    return manifest_links(pages).select("url", "file_name", "kind").distinct()


def link_first_seen(pages: DataFrame) -> DataFrame:
    """When each manifest link first appeared on each portal page.

    The minimum fetch time is order-independent, so batches of fetches can be
    folded in any order (the stored result merged with a new batch by the
    same minimum) and give the same rows.
    """
    return (manifest_links(pages).groupBy("page_url", "url", "kind")
                                 .agg(F.min("fetched_at").alias("first_seen")))
