"""Runnable jobs: each takes a Spark session and the folder holding the landed tables
(``export_rows``, ``legacy_export_rows``, ``export_files``, ``rule_terms`` as Parquet) and
returns a lazy DataFrame. Run-date parameters default to the day after the newest order
in the data, so reruns over the same files give the same answers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.functions.rules import RuleBook
from orderwell.plans import buyers, insights, reports
from orderwell.plans.warehouse import Warehouse
from orderwell.sources import tables


def load_rules(spark: SparkSession, data_dir: str) -> RuleBook:
    """The classification rule book of ``data_dir``."""
    return RuleBook.from_dataframe(tables.rule_terms(spark, data_dir))


def warehouse(spark: SparkSession, data_dir: str, as_of: dt.date | None = None, many: bool = False,
              **options: bool) -> Warehouse:
    """The warehouse over the current-layout export rows of ``data_dir``. To take ``many``
    tables from it, its lines and fact are written once below the checkpoint folder. More
    ``options`` are those of ``Warehouse``."""
    return Warehouse(tables.export_rows(spark, data_dir), load_rules(spark, data_dir),
                     as_of=as_of, materialize_lines=many, materialize_fact=many, **options)


# ------------------------------------------------------------------ warehouse tables

def bronze_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).bronze_orders


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir, whole_lines=True).silver_orders


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).silver_customers


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).silver_products


def silver_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).silver_dates


def dim_customer(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return warehouse(spark, data_dir, as_of).dim_customer


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_product


def dim_date(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return warehouse(spark, data_dir, as_of).dim_date


def dim_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_shipping


def dim_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).dim_payment


def fact_orders(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    wh = warehouse(spark, data_dir, as_of)
    # The fact's lookups read the lines many times; the fact itself is only handed on.
    wh.materialize_lines = True
    return wh.fact_orders


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return warehouse(spark, data_dir).daily_sales


def customer_summary(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return warehouse(spark, data_dir, as_of).customer_summary


def product_performance(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return warehouse(spark, data_dir, as_of).product_performance


# ------------------------------------------------------------------ reports

def gmv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gmv_summary(warehouse(spark, data_dir).silver_orders)


def orders_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.orders_from_lines(warehouse(spark, data_dir).facts())


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.headline_kpis(warehouse(spark, data_dir).facts())


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_share(warehouse(spark, data_dir).facts("main_category"))


def monthly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_gmv(warehouse(spark, data_dir).facts())


def region_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.region_share(dim_customer(spark, data_dir))


def sale_event_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sale_event_revenue(warehouse(spark, data_dir).facts())


def payment_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.payment_mix_by_region(warehouse(spark, data_dir).facts("region"))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.segment_summary(dim_customer(spark, data_dir))


def carrier_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_delivery_performance(warehouse(spark, data_dir).facts())


def approx_daily_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_daily_distinct(warehouse(spark, data_dir).silver_orders)


def export_mart_reports(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the marts as report files in the new folder ``path``: newest day, biggest
    spender and best seller first. Returns every entry's position and amount."""
    wh = warehouse(spark, data_dir, share_mart_input=True)
    return reports.export_mart_reports({name: wh.table(name) for name in reports.REPORT_ORDER},
                                       _fresh_root(spark, "reports", path))


# ------------------------------------------------------------------ analyses

def order_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of an order line's status, return and delivery, with its period."""
    return insights.order_line_history(warehouse(spark, data_dir).bronze_orders)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products in one order: how often, and how much more than by chance."""
    return insights.products_bought_together(warehouse(spark, data_dir).silver_orders)


def forecast_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each product expected in the next 28 days, with a test on the last 28."""
    return insights.forecast_product_demand(warehouse(spark, data_dir).silver_orders)


def match_guest_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers known only by phone, with the buyer who uses the same phone."""
    return buyers.match_guest_buyers(warehouse(spark, data_dir).silver_orders)


def daily_gmv_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's orders and GMV changed as later exports arrived."""
    return insights.daily_gmv_revisions(warehouse(spark, data_dir).bronze_orders)


def allocate_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's total and net revenue split over its products."""
    return insights.allocate_order_amounts(warehouse(spark, data_dir).facts())


def delivery_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Punctuality and median delivery days per province and carrier group."""
    return reports.delivery_by_province(warehouse(spark, data_dir).facts())


def link_buyer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer accounts in groups that share phones or addresses."""
    return buyers.link_buyer_accounts(warehouse(spark, data_dir).silver_orders)


def repeat_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of the days between a buyer's orders, per buyer segment."""
    wh = warehouse(spark, data_dir)
    return buyers.repeat_purchase_interval(reports.orders_from_lines(wh.facts()), wh.customer_summary)


def predict_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each buyer is to order again within 90 days, with a test on past days."""
    return buyers.predict_repeat_buyers(reports.orders_from_lines(warehouse(spark, data_dir).facts()))


# ------------------------------------------------------------------ landing and refresh

def quarantine_bad_exports(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write clean and malformed export rows as two tables below the new folder ``path``;
    every bad cell with its reason."""
    from orderwell.plans import quarantine
    return quarantine.quarantine_bad_exports(tables.export_rows(spark, data_dir), _fresh_root(spark, "quarantine", path))


def _fresh_root(spark: SparkSession, job: str, root: str | None) -> str:
    from orderwell.plans.pipelines import new_run_id
    from orderwell.session import workspace_root
    return root or f"{workspace_root(spark)}/{job}-{new_run_id()}"


def full_load_exports(spark: SparkSession, data_dir: str, landing_path: str | None = None) -> DataFrame:
    """Replace the landing table with every current-layout export row; rows per load."""
    from orderwell.sources import landing
    path = landing_path or _fresh_root(spark, "landing", None)
    return landing.full_load(tables.export_rows(spark, data_dir), path)


def incremental_load_requests(spark: SparkSession, data_dir: str,
                              landing_path: str | None = None) -> DataFrame:
    """Serve every load request in order, appending served files to the landing table."""
    from orderwell.sources import landing
    path = landing_path or _fresh_root(spark, "landing", None)
    return landing.serve_requests(tables.export_files(spark, data_dir), tables.export_rows(spark, data_dir),
                                  tables.legacy_export_rows(spark, data_dir), path)


def conform_legacy_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each legacy export header maps onto the standard column names."""
    from orderwell.sources.headers import header_report
    return header_report(spark, tables.legacy_export_rows(spark, data_dir))


def full_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                 as_of: dt.date | None = None) -> DataFrame:
    """Land all exports and rebuild every table; rows written per table."""
    from orderwell.plans import pipelines
    covered = tables.export_files(spark, data_dir).filter("layout = 'current'")
    return pipelines.full_refresh(spark, tables.export_rows(spark, data_dir), load_rules(spark, data_dir),
                                  _fresh_root(spark, "warehouse", root), as_of, requests=covered)


def incremental_refresh(spark: SparkSession, data_dir: str, root: str | None = None,
                        request_id: int | None = None, as_of: dt.date | None = None) -> DataFrame:
    """Append a requested export file, rebuild every table over the landed rows and run
    the declared checks.

    On an existing ``root`` only request ``request_id`` is appended (matched against the
    whole request log), again if it was before; without one, every request that no
    earlier run has served. On a new root every request up to ``request_id`` is served.
    """
    from orderwell.plans import pipelines
    requests = tables.export_files(spark, data_dir)
    if request_id is not None:
        bound = requests.filter(F.col("request_id") == request_id).select("requested_at", "request_id").first()
        if bound is None:
            raise ValueError(f"no load request {request_id}")
        requests = requests.filter((F.col("requested_at") < bound[0])
                                   | ((F.col("requested_at") == bound[0]) & (F.col("request_id") <= bound[1])))
    only = request_id if root is not None and pipelines.TableStore(spark, root).published() else None
    return pipelines.incremental_refresh(spark, requests, tables.export_rows(spark, data_dir),
                                         tables.legacy_export_rows(spark, data_dir),
                                         load_rules(spark, data_dir),
                                         _fresh_root(spark, "warehouse", root), as_of, only_request=only)


def run_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 declared checks over the warehouse tables built from the export rows (the
    same tables a full refresh publishes)."""
    from orderwell.plans import quality
    from orderwell.plans.warehouse import TABLES
    wh = warehouse(spark, data_dir, many=True)
    return quality.run_checks({name: wh.table(name) for name in TABLES})


def check_freshness(spark: SparkSession, data_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Age of the newest landed export against the 24 and 48 hour limits."""
    from orderwell.plans import quality
    return quality.check_freshness(tables.export_rows(spark, data_dir), now)


def merge_exports(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge current and legacy export rows by column name into CSV files in the new folder
    ``path``, and return the files' rows as text, each with its file as ``merged_file``."""
    from orderwell.sources import landing, workbooks
    merged = landing.union_exports([tables.export_rows(spark, data_dir), tables.legacy_export_rows(spark, data_dir)])
    path = _fresh_root(spark, "merged-exports", path)
    workbooks.write_csv(merged.select(*[F.col(c).cast("string") for c in merged.columns]), path)
    return workbooks.read_csv_exports(spark, path, file_column="merged_file")


# ------------------------------------------------------------------ profiling

def _profiling():
    from orderwell.plans import profiling
    return profiling


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling().top_values(tables.export_rows(spark, data_dir))


def null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling().null_key_rows(tables.export_rows(spark, data_dir))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling().repeated_keys(tables.export_rows(spark, data_dir))


def key_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling().key_column_profile(tables.export_rows(spark, data_dir))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling().table_overview(tables.export_rows(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling().describe_columns(tables.export_rows(spark, data_dir))


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling().missing_report(tables.export_rows(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling().duplicate_count(tables.export_rows(spark, data_dir))


def coerce_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling().coerce_date_columns(warehouse(spark, data_dir).bronze_orders)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling().iqr_outliers(tables.export_rows(spark, data_dir))


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling().approx_column_quartiles(tables.export_rows(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _profiling().data_quality_report(tables.export_rows(spark, data_dir),
                                           warehouse(spark, data_dir).silver_orders)


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The renamed export rows de-duplicated, cleaned, typed and imputed for analysis."""
    return _profiling().prepare_dataset(warehouse(spark, data_dir).bronze_orders)


def customers_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer mart, biggest spender first."""
    return reports.sorted_report(customer_summary(spark, data_dir), "total_spent")


def preview_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first landed rows, in file and row order."""
    return reports.preview(tables.export_rows(spark, data_dir))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers by first-order month with their 30, 60 and 90 day repeat rates."""
    return reports.customer_cohorts(warehouse(spark, data_dir).facts("customer_order_seq"))
