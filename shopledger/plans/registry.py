"""Every named report, by name.

Used by the command line (``python -m shopledger``) and by timing scripts.
"""

from __future__ import annotations

from shopledger.plans import (account_reports, approx_reports, catalog_reports, customer_reports,
                              line_queries, loyalty_reports, product_reports, profiling_reports,
                              quality_reports, sales_reports, star_reports,
                              streaming_reports)

REPORTS = {
    "sales_by_category": sales_reports.sales_by_category,
    "profit_by_category": sales_reports.profit_by_category,
    "sales_by_region": sales_reports.sales_by_region,
    "avg_sales_by_category": sales_reports.avg_sales_by_category,
    "avg_profit_by_region": sales_reports.avg_profit_by_region,
    "quantity_by_category": sales_reports.quantity_by_category,
    "avg_discount_by_category": sales_reports.avg_discount_by_category,
    "categories_over_sales": sales_reports.categories_over_sales,
    "regions_over_count": sales_reports.regions_over_count,
    "monthly_sales_trend": sales_reports.monthly_sales_trend,
    "monthly_category_sales": sales_reports.monthly_category_sales,
    "region_category_summary": sales_reports.region_category_summary,
    "customer_scorecard": sales_reports.customer_scorecard,
    "late_line_report": sales_reports.late_line_report,
    "top_customers_by_name": sales_reports.top_customers_by_name,
    "top_products": sales_reports.top_products,
    "top_states": sales_reports.top_states,
    "top_categories": sales_reports.top_categories,
    "customer_totals": customer_reports.customer_totals_report,
    "customer_rank": customer_reports.customer_rank,
    "customer_leaderboard": customer_reports.customer_leaderboard,
    "top_ranked_customers": customer_reports.top_ranked_customers,
    "top_customers": customer_reports.top_customers,
    "bottom_customers": customer_reports.bottom_customers,
    "single_order_customers": customer_reports.single_order_customers,
    "customers_above_average": customer_reports.customers_above_average,
    "named_customers_above_average": customer_reports.named_customers_above_average,
    "customer_highest_sale": customer_reports.customer_highest_sale,
    "customer_max_lines": customer_reports.customer_max_lines,
    "customer_order_summary": customer_reports.customer_order_summary,
    "order_sequence": customer_reports.order_sequence,
    "product_rank_in_category": customer_reports.product_rank_in_category,
    "filter_region": line_queries.filter_region,
    "filter_category": line_queries.filter_category,
    "filter_state": line_queries.filter_state,
    "filter_high_sales": line_queries.filter_high_sales,
    "filter_high_profit": line_queries.filter_high_profit,
    "filter_discounted_category": line_queries.filter_discounted_category,
    "filter_date_between": line_queries.filter_date_between,
    "filter_compound": line_queries.filter_compound,
    "loss_making_lines": line_queries.loss_making_lines,
    "invalid_sales_lines": line_queries.invalid_sales_lines,
    "table_scan": line_queries.table_scan,
    "sort_sales_desc": line_queries.sort_sales_desc,
    "sort_profit_desc": line_queries.sort_profit_desc,
    "sort_profit_asc": line_queries.sort_profit_asc,
    "top_sales_lines": line_queries.top_sales_lines,
    "preview_head": line_queries.preview_head,
    "preview_tail": line_queries.preview_tail,
    "lines_above_average": line_queries.lines_above_average,
    "row_count": profiling_reports.row_count,
    "table_shape": profiling_reports.table_shape,
    "schema_profile": profiling_reports.schema_profile,
    "null_counts": profiling_reports.null_counts,
    "distinct_values": profiling_reports.distinct_values,
    "date_range": profiling_reports.date_range,
    "select_columns": profiling_reports.select_columns,
    "duplicate_row_count": profiling_reports.duplicate_row_count,
    "high_rated_count": profiling_reports.high_rated_count,
    "missing_customer_names": profiling_reports.missing_customer_names,
    "missing_product_names": profiling_reports.missing_product_names,
    "repeated_order_ids": quality_reports.repeated_order_ids,
    "constraint_audit": quality_reports.constraint_audit_report,
    "address_conformance": quality_reports.address_conformance,
    "sales_line_validation": star_reports.sales_line_validation,
    "customers_dimension": star_reports.customers_dimension_report,
    "products_dimension": star_reports.products_dimension_report,
    "orders_fact": star_reports.orders_fact,
    "star_schema_build": star_reports.star_schema_build,
    "sales_table_load": star_reports.sales_table_load,
    "catalog_cleaning": catalog_reports.catalog_cleaning,
    "approx_distinct_customers_by_region": approx_reports.approx_distinct_customers_by_region,
    "approx_sales_quantiles": approx_reports.approx_sales_quantiles,
    "approx_top_products": approx_reports.approx_top_products,
    "streaming_line_dedup": streaming_reports.streaming_line_dedup,
    "streaming_monthly_sales": streaming_reports.streaming_monthly_sales,
    "streaming_customer_totals": streaming_reports.streaming_customer_totals,
    "customers_dimension_upsert": streaming_reports.customers_dimension_upsert,
    "parse_text_dates": line_queries.parse_text_dates,
    "drop_columns": catalog_reports.drop_columns,
    "fill_numeric_if_present": catalog_reports.fill_numeric_if_present,
    "fill_text_defaults": catalog_reports.fill_text_defaults,
    "constant_column": catalog_reports.constant_column,
    "derived_amount": catalog_reports.derived_amount,
    "drop_duplicate_rows": catalog_reports.drop_duplicate_rows,
    "clean_catalog": catalog_reports.clean_catalog_plan,
    "csv_scan": catalog_reports.csv_scan,
    "sales_table_append": star_reports.sales_table_append,
    "customer_sales_insights": star_reports.customer_sales_insights,
    "products_bought_together": loyalty_reports.products_bought_together,
    "customer_cohort_retention": loyalty_reports.customer_cohort_retention,
    "customer_rfm_scores": loyalty_reports.customer_rfm_scores,
    "ship_delay_by_mode": sales_reports.ship_delay_by_mode,
    "catalog_price_summary": catalog_reports.catalog_price_summary,
    "customer_account_groups": account_reports.customer_account_groups,
    "customer_address_history": account_reports.customer_address_history,
    "product_recommendations": account_reports.product_recommendations,
    "listing_category_fill": product_reports.listing_category_fill,
    "product_demand_forecast": product_reports.product_demand_forecast,
    "product_listing_match": product_reports.product_listing_match,
}
