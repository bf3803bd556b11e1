"""Company fundamentals: profile snapshots and reported statements.

Profiles arrive as JSON snapshots with optional keys and loosely typed
values; statements arrive long (one line item per row) with restatements.
Both resolve to one row per ticker with plain window and aggregate
expressions; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.columns import normalize_symbol, parse_number, safe_div

# Profile keys read as numbers, with the column each one becomes.
PROFILE_NUMBERS = [
    ("trailingPE", "pe"),
    ("priceToBook", "pb"),
    ("returnOnEquity", "roe"),
    ("marketCap", "market_cap"),
    ("sharesOutstanding", "shares_outstanding"),
]
PROFILE_TEXT = [("sector", "sector"), ("industry", "industry")]

# Statement line items used for book value and earnings.
STATEMENT_ITEMS = [
    ("balance_sheet", "Total Assets", "total_assets"),
    ("balance_sheet", "Total Liabilities Net Minority Interest", "total_liabilities"),
    ("income_statement", "Net Income", "net_income"),
]

_AS_MAP = T.MapType(T.StringType(), T.StringType())
# JSON as profile APIs write it: bare NaN and Infinity tokens are read (and
# later rejected as values), single-quoted text is not JSON, and a malformed
# snapshot parses to NULL and is unusable.
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
               "allowNonNumericNumbers": "true", "allowUnquotedControlChars": "false"}


def company_info_fields(company_info: DataFrame) -> DataFrame:
    """Valuation fields from each ticker's latest usable profile snapshot.

    A snapshot is usable when it parses as a JSON object with at least one
    key.  Values are parsed leniently: a JSON number or a string that reads
    fully as a finite decimal; anything else becomes NULL.
    """
    parsed = company_info.select(
        normalize_symbol("ticker").alias("ticker"), "fetched_at",
        F.from_json("info", _AS_MAP, STRICT_JSON).alias("m"), "info",
    ).where(F.col("m").isNotNull() & (F.size("m") > 0))
    fields = [parse_number(F.try_element_at("m", F.lit(k))).alias(c) for k, c in PROFILE_NUMBERS]
    # the map holds every value as text; only a quoted one was a string
    fields += [F.when(F.col("info").rlike(rf'"{k}"\s*:\s*"'), F.try_element_at("m", F.lit(k))).alias(c)
               for k, c in PROFILE_TEXT]
    snapshot = parsed.select("ticker", "fetched_at", *fields)
    payload = F.struct("fetched_at", *[c for _, c in PROFILE_NUMBERS + PROFILE_TEXT])
    return (snapshot.groupBy("ticker")
            .agg(F.max_by(payload, "fetched_at").alias("s"))
            .select("ticker", "s.*"))


def latest_statement_items(financials: DataFrame) -> DataFrame:
    """Assets, liabilities and net income of each ticker's newest annual
    statements; the latest filing of an item wins over earlier ones."""
    annual = (financials.where(F.col("period_type") == "annual")
              .select(normalize_symbol("ticker").alias("ticker"), "statement",
                      "period_end", "item", "value", "currency", "filed_at"))
    # Copies and restatements collapse first, in an aggregate that combines
    # map-side; the window then sees a few rows per (ticker, statement).
    filings = (annual.groupBy("ticker", "statement", "period_end", "item")
               .agg(F.max_by(F.struct("value", "currency"), "filed_at").alias("v"))
               .select("ticker", "statement", "period_end", "item", "v.value", "v.currency"))
    newest = filings.withColumn(
        "newest", F.max("period_end").over(Window.partitionBy("ticker", "statement")))
    current = newest.where(F.col("period_end") == F.col("newest"))
    picks = []
    wanted = F.lit(False)
    for statement, item, name in STATEMENT_ITEMS:
        hit = (F.col("statement") == statement) & (F.col("item") == item)
        wanted = wanted | hit
        picks.append(F.max(F.when(hit, F.col("value"))).alias(name))
    currency = F.coalesce(F.max(F.when(wanted, F.col("currency"))), F.max("currency"))
    return current.groupBy("ticker").agg(*picks, currency.alias("currency"))


def per_share_values(items: DataFrame, info: DataFrame) -> DataFrame:
    """Book value and earnings per reported share; NULL for a missing or
    zero share count.  Negative values are kept."""
    joined = items.join(info.select("ticker", "shares_outstanding"), "ticker")
    book = F.col("total_assets") - F.col("total_liabilities")
    shares = F.col("shares_outstanding")
    return joined.select(
        "ticker",
        book.alias("book_value"),
        shares.alias("shares"),
        safe_div(book, shares).alias("book_value_per_share"),
        safe_div("net_income", shares).alias("eps"),
    )
