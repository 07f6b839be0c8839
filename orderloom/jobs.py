"""Registry of batch and streaming jobs by name, used by the CLI and schedulers."""

from orderloom.analytics import (
    baskets,
    customers,
    delivery,
    geography,
    payments,
    reviews,
    sales,
    sampling,
    sellers,
    sketches,
)
from orderloom.changes import as_of, diff, history, mart, orders
from orderloom.models import delivery as delivery_models
from orderloom.models import (
    demand,
    features,
    freight,
    recommendations,
    segments,
    sentiment,
    topics,
)
from orderloom.plans import drilldown, export, publish, reports
from orderloom.quality import (
    keys,
    landing,
    profile,
    reconciliation,
    spellings,
    timeline,
    unreadable,
    volume,
)
from orderloom.streaming.bronze import BronzeIngest
from orderloom.streaming.orders import HourlyStatusCounts, OrderState, OverdueOrders
from orderloom.streaming.payments import OrderPaymentMatch
from orderloom.streaming.revenue import CategoryMonthRevenue
from orderloom.streaming.reviews import LatestReview

# Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write also take a ``warehouse``.
BATCH_JOBS = {
    job.__name__: job
    for job in (
        publish.silver_orders,
        publish.silver_order_items,
        publish.silver_products,
        publish.silver_customers,
        publish.silver_sellers,
        publish.silver_payments,
        publish.silver_reviews,
        publish.gold_dim_date,
        publish.gold_dimensions,
        publish.gold_fact_order_items,
        publish.gold_orders_enriched,
        publish.gold_revenue_by_category_month,
        publish.gold_seller_performance,
        publish.order_item_totals,
        publish.table_overwrite,
        reports.top_categories,
        reports.delivery_kpis,
        reports.sql_over_gold,
        drilldown.month_close,
        export.gold_csv_export,
        landing.csv_scan_multiline,
        landing.csv_infer_schema,
        landing.landing_file_check,
        unreadable.unreadable_value_quarantine,
        profile.source_column_profile,
        keys.duplicate_key_audit,
        keys.orphan_key_audit,
        reconciliation.fact_reconciliation,
        reconciliation.payment_reconciliation,
        reconciliation.untranslated_categories,
        timeline.order_timeline_check,
        spellings.city_spelling_corrections,
        spellings.category_translation_suggestions,
        volume.order_volume_anomalies,
        orders.silver_orders_upsert,
        mart.category_month_incremental,
        diff.order_snapshot_diff,
        history.order_status_history,
        history.customer_state_history,
        as_of.monthly_figures_as_of,
        sales.monthly_sales_kpis,
        sales.daily_revenue_trend,
        sales.revenue_cube,
        sales.top_products_per_category,
        sales.price_outliers,
        sellers.seller_revenue_concentration,
        sellers.seller_scorecard,
        payments.payment_mix,
        payments.seller_payment_split,
        customers.customer_rfm,
        customers.cohort_retention,
        baskets.products_bought_together,
        baskets.product_families,
        baskets.product_centrality,
        baskets.frequent_category_sets,
        delivery.delivery_by_month_state,
        delivery.delivery_by_route,
        delivery.review_score_by_delay,
        delivery.fulfilment_stage_times,
        delivery.open_order_backlog,
        geography.zip_centroids,
        geography.freight_by_distance,
        geography.seller_coverage,
        reviews.review_complaint_terms,
        sketches.approx_distinct_rollup,
        sketches.approx_delivery_percentiles,
        sketches.approx_heavy_hitters,
        sampling.order_sample_extract,
        features.point_in_time_features,
        delivery_models.late_delivery_risk,
        delivery_models.delivery_days_estimate,
        freight.freight_price_model,
        sentiment.review_text_low_score,
        segments.customer_segments,
        recommendations.product_recommendations,
        demand.category_demand_forecast,
        topics.review_complaint_topics,
    )
}

STREAMS = {
    stream.name: stream
    for stream in (
        BronzeIngest,
        OrderState,
        HourlyStatusCounts,
        OverdueOrders,
        LatestReview,
        OrderPaymentMatch,
        CategoryMonthRevenue,
    )
}
