"""Re-export all queries. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from bindery.jobs.book_texts import staged_csv_load
from bindery.jobs.deal_mail import deal_report_from_mail, read_deal_attachments
from bindery.jobs.landing import (
    read_book_dumps,
    read_list_csv,
    read_traffic_csv,
    read_workbooks,
)
from bindery.models.deal_clicks import deal_clicks_model
from bindery.models.deal_matching import deal_match_model
from bindery.models.subjects import subject_suggestions
from bindery.models.subscriber_loss import subscriber_loss_model
from bindery.models.traffic_forecast import traffic_forecast
from bindery.plans.catalog.audits import (
    asin_source_compare,
    book_document_conflicts,
    books_missing_from_feed,
    crosswalk_conflicts,
    orphan_asins,
    series_volume_gaps,
    slug_collisions,
)
from bindery.plans.catalog.books import book_attributes, book_links, book_slugs
from bindery.plans.catalog.identifiers import (
    asin_crosswalk,
    identifier_clusters,
    primary_isbn_roots,
)
from bindery.plans.catalog.merchandising import link_coverage, subject_pairs
from bindery.plans.catalog.repairs import (
    blank_link_repairs,
    retired_asin_redirects,
    unclaimed_products,
)
from bindery.plans.catalog.scorecard import book_scorecard
from bindery.plans.catalog.url_names import book_slugs_any_script
from bindery.plans.deals.performance import (
    deal_book_returns,
    deal_market_performance,
    deal_promo_match,
    deal_traffic_lift,
)
from bindery.plans.promos.checks import (
    promos_without_discount,
    promos_without_links,
    unplanned_promotions,
)
from bindery.plans.promos.schedule import (
    promo_daily_calendar,
    promo_periods,
    promo_price_conflicts,
)
from bindery.plans.quality.profiles import feed_profile, isbn_validity
from bindery.plans.subscribers.audience import (
    approx_export_overlap,
    frequent_email_domains,
    subscriber_cohorts,
    subscriber_identities,
)
from bindery.plans.traffic.audits import (
    approx_distinct_products,
    traffic_header_drift,
    traffic_metric_quantiles,
    traffic_parse_audit,
    traffic_repeated_lines,
)
from bindery.plans.traffic.books import book_monthly_traffic, subject_traffic_rollup
from bindery.plans.traffic.products import traffic_top_products, traffic_trends
from bindery.plans.traffic.reports import missing_months

__all__ = sorted(name for name in dir() if not name.startswith("_"))
