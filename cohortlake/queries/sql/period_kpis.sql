-- Money is divided in whole cents, so that a half is exact in a double.
with compared as (
    select t.*, first_day, (100 * revenue)::bigint as cents, (100 * collections)::bigint as collected_cents,
        lag(cents) over in_order as prior_cents, lag(payers) over in_order as prior_payers,
        row_number() over (partition by grain order by first_day desc) as recency
    from @period_totals t join @available_periods using (grain, period_label)
    window in_order as (partition by grain order by first_day)
)
select grain, period_label, first_day, recency, revenue, collections, payers as customers, items_total, stops,
    subscriptions, avg_processing_days,
    if(prior_cents > 0, round_even(1000 * (cents - prior_cents) / prior_cents, 0) / 10, null)::decimal(22, 1)
        as revenue_vs_prior,
    if(prior_payers > 0, round_even(1000 * (payers - prior_payers) / prior_payers, 0) / 10, null)::decimal(22, 1)
        as customers_vs_prior,
    if(cents > 0, round_even(1000 * collected_cents / cents, 0) / 10, null)::decimal(22, 1) as collection_rate
from compared
