"""DataFrame transformations. They take no storage paths and publish no output.

Common inputs:

Raw rows (``raw``)
    Export rows with string columns and a unique ``row_id`` that defines their order.
Typed rows (``rows``)
    The output of ``cleaning.cast_cells``, with ``cleaning.enrich_company`` applied where companies
    are needed, or the persisted output of ``cleaning.clean_enrollments``.
User totals (``users``)
    The output of ``users.aggregate_user_totals``.
Cohort metrics (``cohort_metrics``)
    The output of ``kpis.aggregate_cohort_metrics``.
Facet counts (``facet_counts``)
    The output of ``tallies.count_enrollments_by_facet``, ``tallies.count_logins``, or their union.
"""
