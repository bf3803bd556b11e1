"""Index membership from fetched member-list web pages.

Only the first ``<table>`` of a page is the member list (a later table lists
changes).  Its first row holds the headers; every later row is one member,
its cells matched to the headers by position.  Table, row and cell
extraction are built-in regular-expression functions; only HTML entity
decoding, which has no built-in, runs as a vectorised helper on cells.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.columns import normalize_symbol

EXPECTED_HEADERS = ["Symbol", "Security", "GICS Sector", "GICS Sub-Industry",
                    "Date added", "CIK"]

_FIRST_TABLE = r"(?is)<table[^>]*>(.*?)</table>"
_ROW = r"(?is)<tr[^>]*>(.*?)</tr>"
_CELL = r"(?is)<t[hd][^>]*>(.*?)</t[hd]>"


@F.pandas_udf(T.StringType())
def unescape_html(text: pd.Series) -> pd.Series:
    """Decode HTML character references (named and numeric)."""
    return text.map(lambda s: _html.unescape(s) if isinstance(s, str) and "&" in s else s)


def clean_text(c) -> F.Column:
    """Cell text: tags removed, entities decoded, space collapsed and trimmed;
    an empty result becomes NULL."""
    no_tags = F.regexp_replace(c, r"<[^>]*>", "")
    decoded = unescape_html(no_tags)
    collapsed = F.trim(F.regexp_replace(decoded, r"(?U)\s+", " "))
    return F.when(collapsed != "", collapsed)


def clean_header(c) -> F.Column:
    """Header text with built-ins only (usable inside array lambdas)."""
    no_tags = F.regexp_replace(c, r"<[^>]*>", "")
    amp = F.regexp_replace(F.regexp_replace(no_tags, "&nbsp;", " "), "&amp;", "&")
    return F.trim(F.regexp_replace(amp, r"(?U)\s+", " "))


def first_tables(pages: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of every page, the raw cells of its first table by row, and the
    table's headers (no headers without a table)."""
    rows = F.regexp_extract_all(F.regexp_extract("html", _FIRST_TABLE, 1), F.lit(_ROW), 1)
    cells = F.transform(rows, lambda r: F.regexp_extract_all(r, F.lit(_CELL), 1))
    headers = F.coalesce(F.transform(F.get("table", F.lit(0)), clean_header), F.array().cast("array<string>"))
    return pages.select(*columns, cells.alias("table")).select(*columns, "table", headers.alias("headers"))


def _headered(pages: DataFrame) -> DataFrame:
    rows = first_tables(pages, "page_id", "fetched_at")
    return rows.select("page_id", "fetched_at", "headers", F.posexplode("table").alias("pos", "cells")).where(F.col("pos") > 0)


def _cell(name: str) -> F.Column:
    idx = F.array_position("headers", F.lit(name)).cast("int")
    return F.when(idx > 0, F.try_element_at("cells", idx))


def member_rows(pages: DataFrame) -> DataFrame:
    """One row per member row of every page, cleaned, with page provenance."""
    rows = _headered(pages)
    raw = rows.select(
        "page_id", "fetched_at",
        *[clean_text(_cell(h)).alias(h) for h in EXPECTED_HEADERS],
    )
    sector = F.initcap(F.lower(F.col("GICS Sector")))
    return raw.select(
        "page_id", "fetched_at",
        normalize_symbol("Symbol").alias("ticker"),
        F.col("Security").alias("security"),
        sector.alias("sector"),
        F.col("GICS Sub-Industry").alias("sub_industry"),
        F.try_to_date("Date added", "yyyy-MM-dd").alias("date_added"),
        F.regexp_replace("CIK", r"\D", "").try_cast("bigint").alias("cik"),
    ).where(F.col("ticker").isNotNull() & (F.col("ticker") != ""))


def parse_constituent_pages(pages: DataFrame) -> DataFrame:
    """Members table C: one row per ticker; the latest fetched page wins."""
    members = member_rows(pages)
    payload = F.struct("security", "sector", "sub_industry", "date_added", "cik")
    return (members.groupBy("ticker")
            .agg(F.max_by(payload, F.struct("fetched_at", "page_id")).alias("m"))
            .select("ticker", "m.*"))


def pages_missing_headers(pages: DataFrame) -> DataFrame:
    """Pages whose first table lacks one of the expected headers."""
    missing = F.array_except(F.array(*[F.lit(h) for h in EXPECTED_HEADERS]), F.col("headers"))
    return (first_tables(pages, "page_id", "url", "fetched_at")
            .select("page_id", "url", "fetched_at", missing.alias("missing_headers"))
            .where(F.size("missing_headers") > 0))
