"""Reference data jobs: index members, factor and index series, company
profiles and statement items.

Each ``*_query(spark, root)`` reads the raw tables below ``root`` and
returns a DataFrame.  All of these tables are small next to the bars (one
row per member, month or session), but none of the jobs assumes that: they
are plain aggregates and joins that Spark sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.plans.prices import prices as price_table
from tickframe.session import run_folder
from tickframe.sources import fundamentals, listings, market, store
from tickframe.sources.tables import read_table

MEMBERS_TABLE = "members"


def members(spark: SparkSession, root: str) -> DataFrame:
    """The members table C parsed from the fetched member-list pages."""
    return listings.parse_constituent_pages(read_table(spark, root, "listing_pages"))


def parse_constituent_pages_query(spark: SparkSession, root: str) -> DataFrame:
    """Parse the pages, write the members table and a report of pages whose
    first table lacks an expected header; return the stored members."""
    pages = read_table(spark, root, "listing_pages")
    target = run_folder(spark, MEMBERS_TABLE)
    path = store.replace_table(listings.parse_constituent_pages(pages), target)
    store.replace_table(listings.pages_missing_headers(pages), f"{target}-header-report")
    return spark.read.parquet(path)


def member_page_report_query(spark: SparkSession, root: str) -> DataFrame:
    """Fetched member pages whose first table lacks an expected header, with
    the missing headers, for follow-up with the page source."""
    return listings.pages_missing_headers(read_table(spark, root, "listing_pages"))


def sector_member_counts(constituents: DataFrame, prices: DataFrame) -> DataFrame:
    """Members per (sector, sub-industry), NULL sector kept as its own group,
    and how many of them have any price row."""
    priced = prices.select("ticker").distinct().withColumn("has_prices", F.lit(True))
    joined = constituents.join(priced, "ticker", "left")
    return (joined.groupBy("sector", "sub_industry")
            .agg(F.count(F.lit(1)).alias("members"),
                 F.count("has_prices").alias("with_prices")))


def sector_member_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Members per sector and sub-industry and how many have prices."""
    return sector_member_counts(members(spark, root), price_table(spark, root))


def index_daily_returns_query(spark: SparkSession, root: str) -> DataFrame:
    """The main index's daily series with its simple return."""
    return market.index_daily_returns(read_table(spark, root, "index_levels"))


def company_info_fields_query(spark: SparkSession, root: str) -> DataFrame:
    """Valuation fields of each ticker's latest usable profile snapshot."""
    return fundamentals.company_info_fields(read_table(spark, root, "company_info"))


def latest_statement_items_query(spark: SparkSession, root: str) -> DataFrame:
    """Assets, liabilities and net income of each ticker's newest annual statements."""
    return fundamentals.latest_statement_items(read_table(spark, root, "financials"))


def per_share(spark: SparkSession, root: str) -> DataFrame:
    """Book value and earnings per share of every ticker with statements and
    a usable profile."""
    return fundamentals.per_share_values(
        fundamentals.latest_statement_items(read_table(spark, root, "financials")),
        fundamentals.company_info_fields(read_table(spark, root, "company_info")))


def per_share_values_query(spark: SparkSession, root: str) -> DataFrame:
    """Book value and earnings per share of every ticker with statements and a profile."""
    return per_share(spark, root)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return, over the raw tables.
# ---------------------------------------------------------------------------

LOAD_FACTOR_TABLE_SQL = """
SELECT last_day(strptime(period, '%Y%m'))::DATE AS date,
       CASE WHEN mkt_rf <> -99.99 THEN mkt_rf / 100 END AS mkt_rf,
       CASE WHEN smb <> -99.99 THEN smb / 100 END AS smb,
       CASE WHEN hml <> -99.99 THEN hml / 100 END AS hml,
       CASE WHEN rmw <> -99.99 THEN rmw / 100 END AS rmw,
       CASE WHEN cma <> -99.99 THEN cma / 100 END AS cma
FROM factor_returns WHERE regexp_full_match(period, '[0-9]{6}')
"""

INDEX_DAILY_RETURNS_SQL = """
WITH s AS (SELECT DISTINCT date, close, adj_close FROM index_levels WHERE symbol = '^QCX500')
SELECT date, close, adj_close, adj_close / lag(adj_close) OVER (ORDER BY date) - 1 AS daily_return
FROM s
"""

# A JSON number, or a string that reads fully as a finite decimal number.
_JSON_NUMBER = """CASE json_type(info, '$.{key}')
         WHEN 'DOUBLE' THEN CAST(json_extract(info, '$.{key}') AS DOUBLE)
         WHEN 'BIGINT' THEN CAST(json_extract(info, '$.{key}') AS DOUBLE)
         WHEN 'UBIGINT' THEN CAST(json_extract(info, '$.{key}') AS DOUBLE)
         WHEN 'VARCHAR' THEN CASE WHEN regexp_full_match(trim(json_extract_string(info, '$.{key}')),
                                      '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                                  THEN TRY_CAST(trim(json_extract_string(info, '$.{key}')) AS DOUBLE) END
       END"""


def _finite_json_number(key: str) -> str:
    expr = _JSON_NUMBER.format(key=key)
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


COMPANY_INFO_FIELDS_SQL = f"""
WITH usable AS (
  SELECT replace(upper(trim(ticker)), '.', '-') AS ticker, fetched_at, info
  FROM company_info
  WHERE json_valid(info) AND json_type(info) = 'OBJECT' AND len(json_keys(info)) > 0
), latest AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY fetched_at DESC) = 1
)
SELECT ticker, fetched_at,
       {_finite_json_number('trailingPE')} AS pe,
       {_finite_json_number('priceToBook')} AS pb,
       {_finite_json_number('returnOnEquity')} AS roe,
       {_finite_json_number('marketCap')} AS market_cap,
       {_finite_json_number('sharesOutstanding')} AS shares_outstanding,
       json_extract_string(info, '$.sector') AS sector,
       json_extract_string(info, '$.industry') AS industry
FROM latest
"""

LATEST_STATEMENT_ITEMS_SQL = """
WITH annual AS (
  SELECT replace(upper(trim(ticker)), '.', '-') AS ticker, statement, period_end, item, value,
         currency, filed_at
  FROM financials WHERE period_type = 'annual'
), newest AS (
  SELECT * FROM annual
  QUALIFY period_end = max(period_end) OVER (PARTITION BY ticker, statement)
), current AS (
  SELECT * FROM newest
  QUALIFY row_number() OVER (PARTITION BY ticker, statement, period_end, item
                             ORDER BY filed_at DESC) = 1
)
SELECT ticker,
       max(value) FILTER (WHERE statement = 'balance_sheet' AND item = 'Total Assets') AS total_assets,
       max(value) FILTER (WHERE statement = 'balance_sheet'
                          AND item = 'Total Liabilities Net Minority Interest') AS total_liabilities,
       max(value) FILTER (WHERE statement = 'income_statement' AND item = 'Net Income') AS net_income,
       any_value(currency) AS currency
FROM current GROUP BY ticker
"""

PER_SHARE_VALUES_SQL = f"""
WITH items AS ({LATEST_STATEMENT_ITEMS_SQL}), info AS ({COMPANY_INFO_FIELDS_SQL})
SELECT i.ticker, i.total_assets - i.total_liabilities AS book_value,
       f.shares_outstanding AS shares,
       CASE WHEN f.shares_outstanding <> 0
            THEN (i.total_assets - i.total_liabilities) / f.shares_outstanding END AS book_value_per_share,
       CASE WHEN f.shares_outstanding <> 0 THEN i.net_income / f.shares_outstanding END AS eps
FROM items i JOIN info f USING (ticker)
"""
