"""What the reported statements said at the time: valuation ratios from what was filed
by each day, and the history of restatements.

The correlation study applies today's statements to every past day. Here a filing
counts from the day after it, so a later filing changes no earlier day. Filings join
the daily rows as events on one timeline per ticker, and running maxima carry the
newest known values forward; no range join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.columns import finite, normalize_symbol, safe_div
from tickframe.plans import prices as pp
from tickframe.plans.prices import PRICE_TABLE_SQL
from tickframe.sources.tables import read_table

VALUATION_ITEMS = {
    "assets": ("balance_sheet", "Total Assets"),
    "liabilities": ("balance_sheet", "Total Liabilities Net Minority Interest"),
    "shares": ("balance_sheet", "Ordinary Shares Number"),
    "net_income": ("income_statement", "Net Income"),
}


def with_known_statements(days: DataFrame, financials: DataFrame, items: dict[str, tuple[str, str]]) -> DataFrame:
    """``days`` (date, ticker, ...) with the annual statement items known on each day.

    Per statement the newest period filed on an earlier day counts, and of each item its
    latest filing (of equal ones the greatest value). Adds a column for every entry of
    ``items`` and, for every statement, the period in use as ``<statement>_period``. An
    item that the period in use lacks is NULL.
    """
    statements = sorted({statement for statement, _ in items.values()})
    filings = (financials.where((F.col("period_type") == "annual") & F.col("statement").isin(statements))
               .select(F.date_add(F.to_date("filed_at"), 1).alias("date"), normalize_symbol("ticker").alias("ticker"),
                       "statement", "period_end", "item", "filed_at", finite("value").alias("value")))
    entry = F.struct("period_end", "filed_at", "value")
    # Filings of one day and item collapse first, which also removes copies.
    events = filings.groupBy("ticker", "date").agg(
        *[F.max(F.when(F.col("statement") == s, F.col("period_end"))).alias(f"{s}_period") for s in statements],
        *[F.max(F.when((F.col("statement") == s) & (F.col("item") == item), entry)).alias(name)
          for name, (s, item) in items.items()])
    kept = F.struct(*[c for c in days.columns if c not in ("date", "ticker")]).alias("_day")
    timeline = days.select("date", "ticker", kept, F.lit(True).alias("_is_day")).unionByName(events, allowMissingColumns=True)
    so_far = Window.partitionBy("ticker").orderBy("date").rangeBetween(Window.unboundedPreceding, 0)
    known = timeline.select("date", "ticker", "_day", "_is_day", *[F.max(c).over(so_far).alias(c)
                                                                  for c in (*(f"{s}_period" for s in statements), *items)])
    values = [F.when(F.col(f"{name}.period_end") == F.col(f"{s}_period"), F.col(f"{name}.value")).alias(name)
              for name, (s, _) in items.items()]
    return known.where("_is_day").select("date", "ticker", "_day.*", *[f"{s}_period" for s in statements], *values)


def valuation_history(prices: DataFrame, financials: DataFrame) -> DataFrame:
    """Daily P/B and P/E from the statements filed before each day; NULL before the first
    filing and where the per-share value is not positive."""
    known = with_known_statements(prices.select("date", "ticker", "close"), financials, VALUATION_ITEMS)
    per_share = known.select("date", "ticker", "close", F.col("balance_sheet_period").alias("period_end"),
                             safe_div(F.col("assets") - F.col("liabilities"), "shares").alias("book_value_per_share"),
                             safe_div("net_income", "shares").alias("eps"))

    def ratio(value: str) -> F.Column:
        return F.when(F.col(value) > 0, F.col("close") / F.col(value))

    return per_share.select("date", "ticker", "period_end", "book_value_per_share", "eps",
                            ratio("book_value_per_share").alias("pb"), ratio("eps").alias("pe"))


def statement_revisions(financials: DataFrame) -> DataFrame:
    """Every distinct value reported for an item and period, in the order of its first
    filing, with its change from the one before. One item has few distinct values."""
    key = ["ticker", "statement", "period_type", "period_end", "item"]
    values = financials.withColumn("ticker", normalize_symbol("ticker")).withColumn("value", finite("value"))
    first = values.where(F.col("value").isNotNull()).groupBy(*key, "value").agg(F.min("filed_at").alias("first_filed_at"))
    order = Window.partitionBy(*key).orderBy("first_filed_at", "value")
    before = F.col("previous_value")
    return (first.withColumn("revision", F.row_number().over(order)).withColumn("previous_value", F.lag("value").over(order))
            .select(*key, "revision", "first_filed_at", "value", "previous_value",
                    F.try_divide(F.col("value") - before, F.abs(before)).alias("change")))


# ---------------------------------------------------------------------------
# Query functions over a folder of raw tables
# ---------------------------------------------------------------------------

def valuation_history_query(spark: SparkSession, root: str) -> DataFrame:
    """Daily valuation ratios from the statements known on each day."""
    return valuation_history(pp.prices(spark, root), read_table(spark, root, "financials"))


def statement_revisions_query(spark: SparkSession, root: str) -> DataFrame:
    """The restatement history of every reported item."""
    return statement_revisions(read_table(spark, root, "financials"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs return, over the raw tables.
# ---------------------------------------------------------------------------

VALUATION_HISTORY_SQL = f"""
WITH p AS ({PRICE_TABLE_SQL}),
filings AS (
  SELECT replace(upper(trim(ticker)), '.', '-') AS ticker, statement, period_end, item, filed_at,
         CASE WHEN isfinite(value) THEN value END AS value
  FROM financials WHERE period_type = 'annual'
), known AS (
  SELECT p.date, f.* FROM p JOIN filings f ON f.ticker = p.ticker AND CAST(f.filed_at AS DATE) < p.date
  QUALIFY period_end = max(period_end) OVER (PARTITION BY p.date, f.ticker, statement)
), latest AS (
  SELECT * FROM known
  QUALIFY row_number() OVER (PARTITION BY date, ticker, statement, item
                             ORDER BY filed_at DESC, value DESC NULLS LAST) = 1
), items AS (
  SELECT date, ticker, max(period_end) FILTER (WHERE statement = 'balance_sheet') AS period_end,
         max(value) FILTER (WHERE statement = 'balance_sheet' AND item = 'Total Assets')
         - max(value) FILTER (WHERE statement = 'balance_sheet'
                              AND item = 'Total Liabilities Net Minority Interest') AS book,
         max(value) FILTER (WHERE statement = 'balance_sheet' AND item = 'Ordinary Shares Number') AS shares,
         max(value) FILTER (WHERE statement = 'income_statement' AND item = 'Net Income') AS net_income
  FROM latest GROUP BY date, ticker
), ratios AS (
  SELECT p.date, p.ticker, p.close, period_end, CASE WHEN shares <> 0 THEN book / shares END AS book_value_per_share,
         CASE WHEN shares <> 0 THEN net_income / shares END AS eps
  FROM p LEFT JOIN items USING (date, ticker)
)
SELECT date, ticker, period_end, book_value_per_share, eps,
       CASE WHEN book_value_per_share > 0 THEN close / book_value_per_share END AS pb,
       CASE WHEN eps > 0 THEN close / eps END AS pe
FROM ratios
"""

STATEMENT_REVISIONS_SQL = """
WITH first AS (
  SELECT replace(upper(trim(ticker)), '.', '-') AS ticker, statement, period_type, period_end, item,
         value, min(filed_at) AS first_filed_at
  FROM financials WHERE isfinite(value) GROUP BY ALL
)
SELECT ticker, statement, period_type, period_end, item, row_number() OVER w AS revision, first_filed_at, value,
       lag(value) OVER w AS previous_value,
       (value - previous_value) / nullif(abs(previous_value), 0) AS change
FROM first WINDOW w AS (PARTITION BY ticker, statement, period_type, period_end, item ORDER BY first_filed_at, value)
"""
