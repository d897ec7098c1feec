"""Jobs: one function per report or table, each taking (spark, data_dir).

`data_dir` is a folder holding the five raw inputs as `<table>.parquet` or
`<table>.csv` (streams: Parquet only).
Every job reads the whole tables; the joined analysis table and the
elasticity model are built once (see plans.run.PricingRun) and read by all
jobs, also of later sessions, until an input changes.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise import schemas, streaming
from pricewise.config import DEFAULT, PricingConfig
from pricewise.operators import approx, catalog_elasticity, cleaning, demand, diagnostics, elasticity, history, insights, price_moves, regression, substitutes
from pricewise.operators import signals as sig
from pricewise.plans import recommend, refresh
from pricewise.plans.history import RunHistory
from pricewise.plans.run import ROW_ID, PricingRun
from pricewise.sources.export import read_csv_file, write_csv_file
from pricewise.sources.store import TableStore, full_path


def _run(spark: SparkSession, data_dir: str, cfg: PricingConfig = DEFAULT) -> PricingRun:
    return PricingRun.shared(spark, data_dir, cfg)


# Cleaning -------------------------------------------------------------------

def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest raw row of every order id (null ids are one order)."""
    return _run(spark, data_dir).kept_orders


def filter_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows with 0 < price < 5000 and quantity > 0, repeats kept."""
    return cleaning.filter_valid_orders(_run(spark, data_dir).raw("transactions"))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, then validated orders with revenue and order time."""
    return _run(spark, data_dir).clean_transactions


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog row's normalised category."""
    return cleaning.normalize_category(_run(spark, data_dir).raw("product_metadata"))


def claim_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-protein, plant-based and low-sugar flags per catalog row."""
    products = _run(spark, data_dir).raw("product_metadata")
    return products.select("product_id", *cleaning.claim_flags())


def clean_product_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned catalog."""
    return _run(spark, data_dir).clean_products


def clean_consumer_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned buyer profiles, one per input row."""
    return _run(spark, data_dir).clean_consumers


def clean_geography_occasion(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned order geography with tier ranks, one per input row."""
    return _run(spark, data_dir).clean_geography


def clean_competitor_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid observed price per competitor SKU."""
    return _run(spark, data_dir).competitor_means


# Joined table ---------------------------------------------------------------

def build_master_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined analysis table, published as views for SQL."""
    run = _run(spark, data_dir)
    run.publish_views()
    return run.profiled_master.drop(ROW_ID)


def master_row_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined rows and distinct products."""
    return insights.master_row_check(_run(spark, data_dir).master)


# Elasticity model -----------------------------------------------------------

def trim_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows within their product's discrete 5th..95th price percentiles."""
    return elasticity.trim_price_outliers(_run(spark, data_dir).master).select(
        "product_id", "category", "order_id", "price", "quantity", "p5", "p95")


def price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed rows with their equal-count price band."""
    run = _run(spark, data_dir)
    trimmed = elasticity.trim_price_outliers(run.master, cfg=run.cfg)
    return elasticity.price_bands(trimmed, cfg=run.cfg).select(
        "product_id", "category", "order_id", "price", "quantity", "price_band")


def _band_stats(run: PricingRun) -> DataFrame:
    return elasticity.band_stats(elasticity.banded_cells(run.master, cfg=run.cfg), cfg=run.cfg)


def band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price, units and orders per product price band (five orders or more)."""
    return _band_stats(_run(spark, data_dir)).select(
        "product_id", "category", "price_band", "band_price", "band_qty", "band_orders")


def step_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamped log-log elasticity between adjacent surviving bands."""
    run = _run(spark, data_dir)
    return elasticity.step_elasticity(_band_stats(run), cfg=run.cfg)


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Untrimmed mean price, revenue and units per product."""
    return elasticity.product_totals(_run(spark, data_dir).master)


def fit_product_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored elasticity model."""
    return _run(spark, data_dir).model


def elasticity_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each modelled product's elasticity class."""
    run = _run(spark, data_dir)
    return elasticity.with_elasticity_class(run.model, run.cfg)


def most_sensitive_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 modelled products with the largest |elasticity|."""
    run = _run(spark, data_dir)
    return elasticity.most_sensitive_products(run.model, run.cfg)


def elasticity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product estimator applied with the category as the unit."""
    run = _run(spark, data_dir)
    return elasticity.category_elasticity(run.master, run.cfg)


def elasticity_by_persona(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product estimator applied with the buyer persona as the unit."""
    run = _run(spark, data_dir)
    return elasticity.persona_elasticity(run.profiled_master, run.cfg)


# Reports --------------------------------------------------------------------

def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and mean price per category."""
    return insights.category_performance(_run(spark, data_dir).master)


def persona_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers, revenue and mean price paid per persona."""
    return insights.persona_spend(_run(spark, data_dir).profiled_master)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 state and tier pairs with the highest revenue."""
    return insights.top_states(_run(spark, data_dir).master)


def occasion_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per purchase occasion."""
    return insights.occasion_volume(_run(spark, data_dir).master)


def competitor_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's mean price beside the market-wide competitor mean."""
    run = _run(spark, data_dir)
    return insights.competitor_benchmark(run.master, run.competitor_means)


# Recommendation inputs ------------------------------------------------------

def current_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current price, revenue and units per product."""
    return sig.current_metrics(_run(spark, data_dir).metrics)


def demand_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per product in ten-unit price bands with three orders or more."""
    run = _run(spark, data_dir)
    return demand.demand_bands(run.master, run.cfg)


def band_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each band's units against the previous surviving band."""
    run = _run(spark, data_dir)
    return demand.band_volume_change(demand.demand_bands(run.master, run.cfg))


def demand_cliff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's cheapest band where units fall more than 25%."""
    run = _run(spark, data_dir)
    return demand.demand_cliff(demand.band_volume_change(demand.demand_bands(run.master, run.cfg)), run.cfg)


def market_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discrete quartiles of competitor SKU means over the whole market."""
    run = _run(spark, data_dir)
    return sig.market_quartiles(run.competitor_means, run.cfg)


def trend_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points for trending claims per current product."""
    run = _run(spark, data_dir)
    current = sig.current_metrics(run.metrics)
    return sig.trend_bonus(current, run.clean_products, run.cfg)


def geo_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points for a Tier-1 revenue share above 40%."""
    run = _run(spark, data_dir)
    return sig.geo_bonus(run.metrics, run.cfg)


def competitor_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points for pricing below or above the market quartiles."""
    run = _run(spark, data_dir)
    current = sig.current_metrics(run.metrics)
    return sig.competitor_bonus(current, sig.market_quartiles(run.competitor_means, run.cfg), run.cfg)


def _signals(run: PricingRun) -> DataFrame:
    return run.signals


def pricing_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product pricing inputs."""
    return _signals(_run(spark, data_dir)).drop("has_estimate")


def _priced(run: PricingRun) -> DataFrame:
    from pricewise.operators import rules
    return rules.apply_rules(_signals(run), run.cfg)


def price_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw and clamped percentage-point adjustments."""
    return _priced(_run(spark, data_dir)).select("product_id", "raw_adj_pp", "total_adj_pp")


def recommended_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommended price per product."""
    return _priced(_run(spark, data_dir)).select(
        "product_id", "current_price", "total_adj_pp", "recommended_price")


def demand_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected units at the recommended price."""
    return _priced(_run(spark, data_dir)).select("product_id", "pct_price_change", "expected_units")


def revenue_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price change and projected revenue impact."""
    return _priced(_run(spark, data_dir)).select(
        "product_id", "price_change_abs", "price_change_pct", "expected_revenue", "revenue_impact")


def pricing_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pricing action per product."""
    return _priced(_run(spark, data_dir)).select("product_id", "price_change_pct", "action")


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """The risk label per product."""
    return _priced(_run(spark, data_dir)).select("product_id", "risk_level")


def price_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommended price of every joined product, highest impact first."""
    run = _run(spark, data_dir)
    return recommend.price_recommendations(_signals(run), run.cfg)


def what_if_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations under six cliff-cap and floor ratio scenarios."""
    run = _run(spark, data_dir)
    return recommend.what_if(spark, _signals(run), run.cfg)


def corrected_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations with every opt-in correction switched on."""
    run = _run(spark, data_dir, DEFAULT.corrected())
    return recommend.price_recommendations(_signals(run), run.cfg)


# Diagnostics -----------------------------------------------------------------

def _recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_recommendations(spark, data_dir)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended products per elasticity class."""
    return diagnostics.label_counts(_recommendations(spark, data_dir), "elasticity_class")


def action_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended products per pricing action."""
    return diagnostics.label_counts(_recommendations(spark, data_dir), "action")


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended products per risk label."""
    return diagnostics.label_counts(_recommendations(spark, data_dir), "risk_level")


def elasticity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of elasticity over all recommendations."""
    return diagnostics.elasticity_summary(_recommendations(spark, data_dir))


def recommendation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current and projected revenue and units over all recommendations."""
    return diagnostics.recommendation_totals(_recommendations(spark, data_dir))


def category_recommendation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products and revenue impact per category and action."""
    return diagnostics.category_recommendation_summary(_recommendations(spark, data_dir))


def deep_cut_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations that cut the price by more than 20%."""
    return diagnostics.deep_cut_review(_recommendations(spark, data_dir))


def cliff_below_current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose demand cliff lies below their current price."""
    run = _run(spark, data_dir)
    current = sig.current_metrics(run.metrics)
    cliffs = demand.demand_cliff(demand.band_volume_change(demand.demand_bands(run.master, run.cfg)), run.cfg)
    return diagnostics.cliff_below_current_price(current, cliffs)


def missing_estimate_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined products with no elasticity estimate, with the counts that explain why."""
    run = _run(spark, data_dir)
    current = sig.current_metrics(run.metrics)
    trimmed = elasticity.trim_price_outliers(run.master, cfg=run.cfg)
    return diagnostics.missing_estimate_products(current, run.model, run.master, trimmed)


def competitor_sku_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations and price range per competitor SKU."""
    return diagnostics.competitor_sku_stats(_run(spark, data_dir).raw("competitor_pricing"))


def repeated_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated in buyer profiles or order geography."""
    run = _run(spark, data_dir)
    return diagnostics.repeated_dimension_keys(run.raw("consumer_insights"), run.raw("geography_occasion"))


def unmatched_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued clean orders without a profile or geography row."""
    run = _run(spark, data_dir)
    return diagnostics.unmatched_dimension_keys(run.clean_transactions, run.clean_products,
                                                run.clean_consumers, run.clean_geography)


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows that do not reach the joined table, written to the quarantine table."""
    run = _run(spark, data_dir)
    rejected = diagnostics.rejected_orders(run.raw("transactions"), run.raw("product_metadata"), run.cfg,
                                           kept=run.kept_orders)
    return run.store.save(rejected, "quarantine_orders")


def order_rejection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows lost per reason, and rows kept."""
    run = _run(spark, data_dir)
    return diagnostics.order_rejection_report(run.raw("transactions"), run.raw("product_metadata"), run.cfg,
                                              kept=run.kept_orders)


# Comparing periods and runs -----------------------------------------------------

def channel_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, units and revenue per sales channel."""
    return insights.channel_mix(_run(spark, data_dir).master)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's change in revenue from 2024 to 2025 by price, volume, new and dropped products."""
    return history.revenue_bridge(_run(spark, data_dir).master)


def price_index_vs_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price indices of our products and of the competitor market."""
    run = _run(spark, data_dir)
    return price_moves.price_index(run.clean_transactions, run.raw("product_metadata"), run.raw("competitor_pricing"))


def repurchase_after_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether buyers come back after a product's price rose or fell, per category and size of the change."""
    run = _run(spark, data_dir)
    return price_moves.repurchases(run.clean_transactions, cleaning.normalize_category(run.raw("product_metadata"), run.cfg), cfg=run.cfg)


def demand_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of 2025 as the model of 2024 projects them, beside those sold."""
    run = _run(spark, data_dir)
    return run.stored("demand_backtest", lambda: history.demand_backtest(run.master, cfg=run.cfg))


def demand_backtest_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean error of the projected units of 2025, and of assuming those of 2024."""
    return history.backtest_errors(demand_backtest(spark, data_dir))


def recommendation_changes(spark: SparkSession, data_dir: str, until: dt.datetime = dt.datetime(2025, 10, 1)) -> DataFrame:
    """What the orders and competitor prices since `until` change in the recommendations.

    Both runs are recorded, so later sessions can compare them with others (plans.history.RunHistory).
    """
    recorded = RunHistory(spark, data_dir)
    earlier = recorded.record(PricingRun(spark, data_dir, until=until))
    return recorded.changes(earlier, recorded.record(_run(spark, data_dir)))


def whole_catalog_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elasticity of every product sold, from all orders and from those of 2024; stored for later jobs."""
    run = _run(spark, data_dir)
    return run.stored("whole_catalog_elasticity", lambda: catalog_elasticity.elasticity_now_and_before(run.master, cfg=run.cfg))


def whole_catalog_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the whole catalog's elasticities of 2024 predict the quantities of 2025, beside the banded model's."""
    run = _run(spark, data_dir)
    return catalog_elasticity.quantity_errors(run.master, whole_catalog_elasticity(spark, data_dir), cfg=run.cfg)


def substitute_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, the five of its category that share most of its buyers."""
    run = _run(spark, data_dir)
    return substitutes.substitute_products(run.clean_transactions, cleaning.normalize_category(run.raw("product_metadata"), run.cfg))


# Ingest, export, refresh -------------------------------------------------------

def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the five raw inputs with their declared schemas; rows stored per table."""
    return refresh.stored_row_counts(refresh.store_raw_tables(_run(spark, data_dir)))


def export_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the recommendations as CSV and return the rows read back."""
    run = _run(spark, data_dir)
    return refresh.export_recommendations(spark, price_recommendations(spark, data_dir), run.store)


def full_refresh_run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The whole job: ingest, joined table, model, reports, export; returns the recommendations.

    Reports and the export go to the folder `output`, if given.
    """
    return refresh.full_refresh(spark, data_dir, output=output)


def csv_pricing_run(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """The whole job from five CSV files to `<output>/price_recommendations.csv`; returns that file's rows.

    A rerun replaces the stored model and the file.
    """
    recs = refresh.full_refresh(spark, data_dir, output=os.path.join(output, "tables"))
    order = [F.desc("revenue_impact"), F.asc("product_id")]
    path = os.path.join(output, "price_recommendations.csv")
    write_csv_file(recs, path, order)
    return read_csv_file(spark, path, schemas.RECOMMENDATIONS).orderBy(*order)


# Streams -----------------------------------------------------------------------

# Version of the streams' state layout; a new layout starts new checkpoints.
STREAM_STATE_VERSION = "v3"


def _stream_store(spark: SparkSession, data_dir: str) -> TableStore:
    """A fixed folder per input folder, so a restarted stream resumes from its saved progress."""
    import hashlib

    digest = hashlib.sha1(full_path(spark, data_dir).encode()).hexdigest()[:12]
    return TableStore(spark, f"streams-{STREAM_STATE_VERSION}-{digest}")


def _dims(run: PricingRun) -> dict[str, DataFrame]:
    return {"products": run.clean_products, "consumers": run.clean_consumers,
            "geography": run.clean_geography}


def stream_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order feed cleaned continuously; the result once everything is consumed."""
    run = _run(spark, data_dir)
    return streaming.clean_orders_stream(spark, data_dir, _stream_store(spark, data_dir), run.cfg)


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category performance maintained as orders stream in."""
    run = _run(spark, data_dir)
    store = _stream_store(spark, data_dir)
    return streaming.category_revenue_stream(spark, data_dir, store, _dims(run), run.cfg)


def stream_daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and units per category over event time, late rows included."""
    run = _run(spark, data_dir)
    store = _stream_store(spark, data_dir)
    return streaming.daily_category_revenue_stream(spark, data_dir, store, _dims(run), run.cfg)


def stream_competitor_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market-wide competitor price statistics maintained from the observation stream."""
    run = _run(spark, data_dir)
    return streaming.competitor_market_stream(spark, data_dir, _stream_store(spark, data_dir), run.cfg)


# Approximate variants and statistical checks ----------------------------------

def approx_market_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of competitor SKU means."""
    run = _run(spark, data_dir)
    return approx.approx_market_quartiles(run.competitor_means, run.cfg)


def approx_category_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category performance with sketch-based distinct order counts."""
    return approx.approx_category_orders(_run(spark, data_dir).master)


def approx_persona_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persona spend with sketch-based distinct buyer counts."""
    return approx.approx_persona_customers(_run(spark, data_dir).profiled_master)


def approx_trimmed_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product elasticity with sketch-based percentile trimming."""
    run = _run(spark, data_dir)
    return approx.approx_trimmed_elasticity(run.master, run.cfg)


def approx_elasticity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elasticity summary with sketch-based quartiles."""
    return diagnostics.elasticity_summary(_recommendations(spark, data_dir),
                                          approx_accuracy=approx.QUANTILE_ACCURACY)


def loglog_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product least-squares fit of ln quantity on ln price."""
    return regression.loglog_demand_regression(_run(spark, data_dir).master)


def bootstrap_elasticity_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap confidence interval of each modelled product's elasticity."""
    run = _run(spark, data_dir)
    trimmed = elasticity.trim_price_outliers(run.master, cfg=run.cfg)
    banded = elasticity.price_bands(trimmed, cfg=run.cfg)
    return regression.bootstrap_elasticity_interval(banded, run.cfg)
