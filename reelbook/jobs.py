"""Registry of the jobs available from the CLI, keyed by name."""

from reelbook.exporting import batch, comparison, results, widths
from reelbook.maintenance import nightly
from reelbook.maintenance import payments as payment_upkeep
from reelbook.maintenance import rentals as rental_upkeep
from reelbook.maintenance import revenue as revenue_upkeep
from reelbook.models import (
    categories,
    churn,
    demand,
    late_returns,
    person_matching,
    recommendations,
    segments,
)
from reelbook.plans import (
    audits,
    baskets,
    custom,
    customers,
    estimates,
    films,
    networks,
    rentals,
    revenue,
    standard,
    stock,
)
from reelbook.streaming.matching import RentalPaymentMatch
from reelbook.streaming.open_rentals import OpenRentals
from reelbook.streaming.revenue import CategoryRevenue, DailyStoreRevenue
from reelbook.streaming.titles import MostRentedTitles
from reelbook.streaming.visits import CustomerVisits

# These jobs update a large table and return it in full, so their results are exported only on request.
MAINTENANCE_JOBS = (
    payment_upkeep.payment_file_load,
    payment_upkeep.payment_file_upsert,
    rental_upkeep.rental_change_merge,
    rental_upkeep.rental_version_history,
    revenue_upkeep.revenue_fact_table,
)

BATCH_JOBS = {
    job.__name__: job
    for job in (
        *standard.STANDARD_REPORTS,
        custom.rentals_by_rating,
        revenue.top_earning_films_per_category,
        revenue.revenue_cube,
        revenue.monthly_category_revenue,
        revenue.store_rolling_revenue,
        revenue.film_revenue_concentration,
        films.above_category_average_prices,
        films.unrented_films,
        films.actor_rental_ranks,
        films.film_fact_sheet,
        films.category_rating_crosstab,
        films.film_peak_demand,
        customers.customer_spend_ranks,
        customers.email_domain_spending,
        customers.customer_favorite_category,
        customers.shared_names_across_roles,
        customers.customer_cohort_retention,
        rentals.underpaid_rentals,
        rentals.overdue_rentals,
        rentals.overlapping_rentals,
        rentals.return_punctuality,
        stock.films_in_stock,
        stock.copy_utilization,
        audits.source_table_profile,
        audits.join_key_audit,
        audits.revenue_reconciliation,
        audits.duplicate_payment_audit,
        audits.slipped_decimal_audit,
        baskets.also_rented_films,
        baskets.category_association_rules,
        networks.duplicate_customer_clusters,
        networks.actor_degrees_of_separation,
        networks.film_centrality,
        estimates.approx_distinct_renters,
        estimates.approx_spend_quantiles,
        estimates.approx_popular_titles,
        estimates.sampled_category_revenue,
        results.export_catalog,
        results.export_films,
        widths.report_column_widths,
        comparison.spender_changes,
        batch.export_takings,
        *MAINTENANCE_JOBS,
        rental_upkeep.rentals_as_of,
        revenue_upkeep.category_revenue_incremental,
        nightly.nightly_refresh,
        recommendations.film_recommendations,
        late_returns.late_return_prediction,
        churn.customer_churn_prediction,
        segments.customer_segments,
        demand.category_demand_forecast,
        categories.film_category_prediction,
        person_matching.fuzzy_person_matching,
    )
}

STREAM_JOBS = {
    "category_revenue": CategoryRevenue,
    "daily_store_revenue": DailyStoreRevenue,
    "most_rented_titles": MostRentedTitles,
    "customer_visits": CustomerVisits,
    "rental_payment_match": RentalPaymentMatch,
    "open_rentals": OpenRentals,
}
