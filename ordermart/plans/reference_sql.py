"""Reference SQL (DuckDB dialect) stating what each exact query returns, for testing.

Every statement runs over the five raw tables registered as views under their own names. The
shared prefix ``STAR_CTES`` judges the rows and builds an enriched order fact; each query
constant appends its final SELECT. DuckDB's ``avg`` and decimal ``/`` return doubles, so means,
rates and minutes are rounded in integer arithmetic instead (``_rdiv``), exactly like the
library. Results are compared after rounding to two places.
"""

from __future__ import annotations


def _rdiv(a: str, b: str) -> str:
    """a / b for integers, rounded half away from zero (b > 0)."""
    return (
        f"(CASE WHEN ({a}) >= 0 THEN (2*CAST({a} AS HUGEINT) + ({b})) // (2*CAST({b} AS HUGEINT)) "
        f"ELSE -((2*CAST(-({a}) AS HUGEINT) + ({b})) // (2*CAST({b} AS HUGEINT))) END)"
    )


def _mean(x: str, scale: int = 100, where: str | None = None) -> str:
    """Exact mean of non-NULL ``x`` (at most two decimals), rounded to two places."""
    f = f" FILTER (WHERE {where})" if where else ""
    s = f"CAST(sum(({x}) * {scale}){f} AS HUGEINT) * {100 // scale if scale <= 100 else 1}"
    n = f"count({x}){f}"
    return f"CAST((CASE WHEN {n} = 0 THEN NULL ELSE {_rdiv(s, n)} / 100.0 END) AS DECIMAL(12,2))"


def _pct(k: str, n: str) -> str:
    """100 * k / n for counts, rounded to two places; NULL when n is 0."""
    return f"CAST((CASE WHEN ({n}) = 0 THEN NULL ELSE {_rdiv(f'10000*({k})', n)} / 100.0 END) AS DECIMAL(5,2))"


def _ratio(k: str, n: str) -> str:
    return f"CAST((CASE WHEN ({n}) = 0 THEN NULL ELSE {_rdiv(f'100*({k})', n)} / 100.0 END) AS DECIMAL(12,2))"


def _pctl(x: str, p: float, where: str | None = None) -> str:
    f = f" FILTER (WHERE {where})" if where else ""
    return f"round(CAST(quantile_cont(CAST({x} AS DOUBLE), {p}){f} AS DECIMAL(18,6)), 2)"


_MIN_US = "(epoch_us(delivered_ts) - epoch_us(order_ts))"

STAR_CTES = f"""
WITH c AS (SELECT DISTINCT * FROM raw_customers),
r AS (SELECT DISTINCT * FROM raw_restaurants),
p AS (SELECT DISTINCT * FROM raw_delivery_partners),
o AS (SELECT DISTINCT * FROM raw_orders),
d AS (SELECT DISTINCT * FROM raw_deliveries),
c_ok AS (SELECT * FROM c WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL
         AND signup_date IS NOT NULL AND city IS NOT NULL),
r_ok AS (SELECT * FROM r WHERE restaurant_id IS NOT NULL AND restaurant_name IS NOT NULL
         AND cuisine IS NOT NULL AND city IS NOT NULL AND commission_rate IS NOT NULL
         AND commission_rate BETWEEN 0 AND 1),
p_ok AS (SELECT * FROM p WHERE partner_id IS NOT NULL AND partner_name IS NOT NULL
         AND vehicle_type IS NOT NULL AND city IS NOT NULL
         AND vehicle_type IN ('Bike', 'Scooter', 'Bicycle')),
o_ok AS (SELECT * FROM o WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
         AND restaurant_id IS NOT NULL AND order_ts IS NOT NULL AND order_status IS NOT NULL
         AND subtotal_inr IS NOT NULL AND delivery_fee_inr IS NOT NULL AND discount_inr IS NOT NULL
         AND order_status IN ('Delivered', 'Cancelled') AND subtotal_inr >= 0
         AND delivery_fee_inr >= 0 AND discount_inr >= 0
         AND CAST(order_ts AS DATE) BETWEEN DATE '2024-11-01' AND DATE '2025-06-30'
         AND customer_id IN (SELECT customer_id FROM c_ok)
         AND restaurant_id IN (SELECT restaurant_id FROM r_ok)),
d_ok AS (SELECT * FROM d WHERE order_id IS NOT NULL AND partner_id IS NOT NULL
         AND assigned_ts IS NOT NULL AND picked_up_ts IS NOT NULL AND delivered_ts IS NOT NULL
         AND promised_minutes IS NOT NULL AND promised_minutes > 0
         AND (customer_rating IS NULL OR customer_rating BETWEEN 1 AND 5)
         AND order_id IN (SELECT order_id FROM o_ok)
         AND partner_id IN (SELECT partner_id FROM p_ok)
         AND order_id IN (SELECT order_id FROM d GROUP BY order_id HAVING count(*) = 1)),
fact AS (
  SELECT o.order_id, o.customer_id, o.restaurant_id, o.order_ts, o.order_status AS status_name,
         CAST(strftime(CAST(o.order_ts AS DATE), '%Y%m%d') AS INTEGER) AS order_date_key,
         CAST(date_trunc('month', o.order_ts) AS DATE) AS month_start,
         o.subtotal_inr, o.delivery_fee_inr, o.discount_inr,
         o.subtotal_inr + o.delivery_fee_inr - o.discount_inr AS net_order_value_inr,
         round(o.subtotal_inr * r.commission_rate, 2) AS commission_inr,
         c.city, c.customer_name, c.signup_date, r.restaurant_name, r.cuisine,
         r.city AS restaurant_city, d.partner_id, pp.partner_name, pp.vehicle_type,
         pp.city AS partner_city, d.assigned_ts, d.picked_up_ts, d.delivered_ts,
         d.promised_minutes, d.customer_rating,
         CAST({_rdiv("epoch_us(d.delivered_ts) - epoch_us(o.order_ts)", "600000")} / 100.0 AS DECIMAL(10,2))
           AS delivery_minutes,
         CAST({_rdiv("epoch_us(d.delivered_ts) - epoch_us(o.order_ts) - CAST(d.promised_minutes AS BIGINT) * 60000000", "600000")} / 100.0
              AS DECIMAL(10,2)) AS delivery_variance_minutes,
         CASE WHEN d.order_id IS NULL THEN NULL
              ELSE epoch_us(d.delivered_ts) - epoch_us(o.order_ts) <= CAST(d.promised_minutes AS BIGINT) * 60000000
         END AS is_on_time
  FROM o_ok o JOIN c_ok c USING (customer_id) JOIN r_ok r USING (restaurant_id)
  LEFT JOIN d_ok d USING (order_id) LEFT JOIN p_ok pp ON pp.partner_id = d.partner_id)
"""

_DEL = "status_name = 'Delivered'"
_CAN = "status_name = 'Cancelled'"

MONTHLY_KPIS_SQL = STAR_CTES + f"""
SELECT month_start,
       count(*) FILTER (WHERE {_DEL}) AS delivered_orders,
       count(*) FILTER (WHERE {_CAN}) AS cancelled_orders,
       {_pct(f"count(*) FILTER (WHERE {_CAN})", "count(*)")} AS cancellation_rate_pct,
       sum(subtotal_inr) FILTER (WHERE {_DEL}) AS gmv_inr,
       sum(net_order_value_inr) FILTER (WHERE {_DEL}) AS net_order_value_inr,
       sum(commission_inr) FILTER (WHERE {_DEL}) AS commission_revenue_inr,
       {_mean("net_order_value_inr", where=_DEL)} AS avg_order_value_inr
FROM fact GROUP BY month_start ORDER BY month_start
"""

STATUS_COVERAGE_SQL = STAR_CTES + """
SELECT status_name, count(*) AS orders, count(delivery_minutes) AS orders_with_delivery_data
FROM fact GROUP BY status_name ORDER BY orders DESC
"""

ENTITY_COUNTS_SQL = STAR_CTES + """
SELECT 'customers' AS entity, (SELECT count(*) FROM c_ok) AS records
UNION ALL SELECT 'restaurants', (SELECT count(*) FROM r_ok)
UNION ALL SELECT 'delivery partners', (SELECT count(*) FROM p_ok)
UNION ALL SELECT 'orders', (SELECT count(*) FROM fact)
"""

CITY_SALES_SQL = STAR_CTES + f"""
SELECT city, count(*) FILTER (WHERE {_DEL}) AS delivered_orders,
       sum(net_order_value_inr) FILTER (WHERE {_DEL}) AS net_order_value_inr
FROM fact GROUP BY city ORDER BY net_order_value_inr DESC NULLS FIRST
"""

RESTAURANT_CANCELLATIONS_SQL = STAR_CTES + f"""
SELECT restaurant_name, count(*) AS cancelled_orders
FROM fact WHERE {_CAN} GROUP BY restaurant_name ORDER BY cancelled_orders DESC, restaurant_name
"""

CITY_DELIVERY_PERFORMANCE_SQL = STAR_CTES + f"""
SELECT city, count(*) AS delivered_orders,
       {_mean("delivery_minutes")} AS avg_delivery_minutes,
       {_pctl("delivery_minutes", 0.9)} AS p90_delivery_minutes,
       {_pct("count(*) FILTER (WHERE is_on_time)", "count(*)")} AS on_time_rate_pct,
       {_mean("customer_rating", scale=10)} AS avg_customer_rating
FROM fact WHERE {_DEL} GROUP BY city
"""

RESTAURANT_PERFORMANCE_SQL = STAR_CTES + f"""
SELECT restaurant_name, cuisine, count(*) AS delivered_orders,
       sum(net_order_value_inr) AS net_order_value_inr,
       {_mean("delivery_minutes")} AS avg_delivery_minutes,
       {_mean("customer_rating", scale=10)} AS avg_rating
FROM fact WHERE {_DEL} GROUP BY restaurant_name, cuisine HAVING count(*) >= 10
"""

COHORT_RETENTION_SQL = STAR_CTES + f"""
, act AS (SELECT DISTINCT customer_id, month_start AS m FROM fact WHERE {_DEL}),
coh AS (SELECT customer_id, min(m) AS cohort_month FROM act GROUP BY customer_id),
sz AS (SELECT cohort_month, count(*) AS n FROM coh GROUP BY cohort_month)
SELECT coh.cohort_month,
       CAST((year(m) * 12 + month(m)) - (year(coh.cohort_month) * 12 + month(coh.cohort_month)) AS INTEGER)
         AS months_since_first_order,
       count(*) AS active_customers, any_value(sz.n) AS cohort_customers,
       {_pct("count(*)", "any_value(sz.n)")} AS retention_rate_pct
FROM act JOIN coh USING (customer_id) JOIN sz USING (cohort_month)
GROUP BY 1, 2 ORDER BY 1, 2
"""

PARTNER_RANKING_SQL = STAR_CTES + f"""
, perf AS (
  SELECT city, partner_name, count(*) AS deliveries,
         {_pct("count(*) FILTER (WHERE is_on_time)", "count(*)")} AS on_time_rate_pct,
         {_mean("delivery_minutes")} AS avg_delivery_minutes
  FROM fact WHERE {_DEL} AND partner_id IS NOT NULL GROUP BY city, partner_name)
SELECT *, CAST(dense_rank() OVER (PARTITION BY city ORDER BY on_time_rate_pct DESC, deliveries DESC)
          AS INTEGER) AS city_rank
FROM perf ORDER BY city, city_rank
"""

CUSTOMER_LIFETIME_VALUE_SQL = STAR_CTES + f"""
SELECT customer_name, city, count(*) AS delivered_orders,
       sum(net_order_value_inr) AS lifetime_net_order_value_inr,
       {_mean("net_order_value_inr")} AS avg_order_value_inr,
       CAST(max(order_ts) AS DATE) AS most_recent_order_date
FROM fact WHERE {_DEL} GROUP BY customer_name, city
"""


def _sdiv(a: str, b: str) -> str:
    """a / b for integers of any sign (b non-zero), rounded half away from zero."""
    return f"(CASE WHEN ({b}) < 0 THEN {_rdiv(f'-({a})', f'-({b})')} ELSE {_rdiv(a, b)} END)"


def _cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


MONTHLY_CITY_KPIS_SQL = STAR_CTES + f"""
SELECT month_start, city,
       count(*) FILTER (WHERE {_DEL}) AS delivered_orders,
       count(*) FILTER (WHERE {_CAN}) AS cancelled_orders,
       {_pct(f"count(*) FILTER (WHERE {_CAN})", "count(*)")} AS cancellation_rate_pct,
       sum(subtotal_inr) FILTER (WHERE {_DEL}) AS gmv_inr,
       sum(net_order_value_inr) FILTER (WHERE {_DEL}) AS net_order_value_inr
FROM fact GROUP BY month_start, city
"""

KPI_ROLLUP_MONTH_CITY_SQL = STAR_CTES + f"""
SELECT 'month_city' AS level, month_start, city, count(*) AS delivered_orders,
       sum(net_order_value_inr) AS net_order_value_inr
FROM fact WHERE {_DEL} GROUP BY month_start, city
UNION ALL
SELECT 'month', month_start, NULL, count(*), sum(net_order_value_inr)
FROM fact WHERE {_DEL} GROUP BY month_start
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(net_order_value_inr) FROM fact WHERE {_DEL}
"""

RESTAURANT_MONTHLY_TREND_SQL = STAR_CTES + f"""
, m AS (SELECT restaurant_id, month_start, count(*) AS delivered_orders,
               sum(net_order_value_inr) AS net_order_value_inr
        FROM fact WHERE {_DEL} GROUP BY restaurant_id, month_start)
SELECT a.restaurant_id, a.month_start, a.delivered_orders, a.net_order_value_inr,
       b.net_order_value_inr AS prev_month_net_inr,
       CASE WHEN b.net_order_value_inr IS NULL OR b.net_order_value_inr = 0 THEN NULL
            ELSE CAST({_sdiv(f"10000 * ({_cents('a.net_order_value_inr')} - {_cents('b.net_order_value_inr')})", _cents('b.net_order_value_inr'))} / 100.0
                      AS DECIMAL(20,2))
       END AS mom_growth_pct
FROM m a LEFT JOIN m b ON a.restaurant_id = b.restaurant_id
  AND b.month_start = CAST(a.month_start - INTERVAL 1 MONTH AS DATE)
"""

CUMULATIVE_MONTHLY_GMV_SQL = STAR_CTES + f"""
, m AS (SELECT month_start, sum(subtotal_inr) AS gmv_inr, sum(commission_inr) AS commission_revenue_inr
        FROM fact WHERE {_DEL} GROUP BY month_start)
SELECT month_start, gmv_inr, commission_revenue_inr,
       sum(gmv_inr) OVER (ORDER BY month_start) AS cumulative_gmv_inr,
       sum(commission_revenue_inr) OVER (ORDER BY month_start) AS cumulative_commission_inr
FROM m
"""

WEEKDAY_HOUR_DEMAND_SQL = STAR_CTES + f"""
SELECT isodow(order_ts) AS iso_day_of_week, hour(order_ts) AS hour_of_day, count(*) AS orders,
       count(*) FILTER (WHERE {_DEL}) AS delivered_orders,
       {_mean("net_order_value_inr", where=_DEL)} AS avg_net_order_value_inr
FROM fact GROUP BY 1, 2
"""

WEEKEND_VS_WEEKDAY_KPIS_SQL = STAR_CTES + f"""
SELECT isodow(order_ts) IN (6, 7) AS is_weekend, count(*) AS orders,
       count(*) FILTER (WHERE {_DEL}) AS delivered_orders,
       {_pct(f"count(*) FILTER (WHERE {_CAN})", "count(*)")} AS cancellation_rate_pct,
       {_mean("net_order_value_inr", where=_DEL)} AS avg_order_value_inr,
       {_mean("delivery_minutes", where=_DEL)} AS avg_delivery_minutes,
       {_pct(f"count(*) FILTER (WHERE {_DEL} AND is_on_time)", f"count(*) FILTER (WHERE {_DEL})")} AS on_time_rate_pct
FROM fact GROUP BY 1
"""

CUISINE_PERFORMANCE_SQL = STAR_CTES + f"""
SELECT cuisine, count(*) AS orders, count(*) FILTER (WHERE {_DEL}) AS delivered_orders,
       {_pct(f"count(*) FILTER (WHERE {_CAN})", "count(*)")} AS cancellation_rate_pct,
       sum(net_order_value_inr) FILTER (WHERE {_DEL}) AS net_order_value_inr,
       sum(commission_inr) FILTER (WHERE {_DEL}) AS commission_revenue_inr,
       {_mean("delivery_minutes", where=_DEL)} AS avg_delivery_minutes,
       {_pct(f"count(*) FILTER (WHERE {_DEL} AND is_on_time)", f"count(*) FILTER (WHERE {_DEL})")} AS on_time_rate_pct
FROM fact GROUP BY cuisine
"""

VEHICLE_DELIVERY_PERFORMANCE_SQL = STAR_CTES + f"""
SELECT vehicle_type, count(*) AS deliveries,
       {_mean("delivery_minutes")} AS avg_delivery_minutes,
       {_pctl("delivery_minutes", 0.9)} AS p90_delivery_minutes,
       {_pct("count(*) FILTER (WHERE is_on_time)", "count(*)")} AS on_time_rate_pct,
       {_mean("customer_rating", scale=10)} AS avg_customer_rating
FROM fact WHERE {_DEL} AND partner_id IS NOT NULL GROUP BY vehicle_type
"""

_ASSIGN = "(epoch_us(assigned_ts) - epoch_us(order_ts))"
_PICKUP = "(epoch_us(picked_up_ts) - epoch_us(assigned_ts))"
_RIDE = "(epoch_us(delivered_ts) - epoch_us(picked_up_ts))"

DELIVERY_STAGE_DURATIONS_SQL = STAR_CTES + f"""
SELECT city, count(*) AS deliveries,
       CAST({_rdiv(f"sum({_ASSIGN})", "count(*) * 600000")} / 100.0 AS DECIMAL(12,2)) AS avg_assign_minutes,
       CAST({_rdiv(f"sum({_PICKUP})", "count(*) * 600000")} / 100.0 AS DECIMAL(12,2)) AS avg_pickup_minutes,
       CAST({_rdiv(f"sum({_RIDE})", "count(*) * 600000")} / 100.0 AS DECIMAL(12,2)) AS avg_ride_minutes,
       count(*) FILTER (WHERE {_ASSIGN} < 0 OR {_PICKUP} < 0 OR {_RIDE} < 0) AS negative_stage_rows
FROM fact WHERE {_DEL} AND partner_id IS NOT NULL GROUP BY city
"""

RESTAURANT_DELIVERY_PERCENTILES_SQL = STAR_CTES + f"""
SELECT restaurant_id, count(*) AS deliveries,
       {_pctl("delivery_minutes", 0.5)} AS p50_minutes,
       {_pctl("delivery_minutes", 0.9)} AS p90_minutes,
       {_pctl("delivery_minutes", 0.99)} AS p99_minutes
FROM fact WHERE {_DEL} AND delivery_minutes IS NOT NULL GROUP BY restaurant_id
"""

RESTAURANT_CANCELLATION_RATE_SQL = STAR_CTES + f"""
SELECT restaurant_id, any_value(restaurant_name) AS restaurant_name, count(*) AS orders,
       count(*) FILTER (WHERE {_CAN}) AS cancelled_orders,
       {_pct(f"count(*) FILTER (WHERE {_CAN})", "count(*)")} AS cancellation_rate_pct
FROM fact GROUP BY restaurant_id
"""

CROSS_CITY_ORDERS_SQL = STAR_CTES + f"""
SELECT city AS customer_city, restaurant_city, count(*) AS orders,
       count(*) FILTER (WHERE {_DEL}) AS delivered_orders,
       sum(net_order_value_inr) FILTER (WHERE {_DEL}) AS net_order_value_inr
FROM fact WHERE city <> restaurant_city GROUP BY 1, 2
"""

NAMESAKE_GROUPS_SQL = STAR_CTES + """
SELECT customer_name, city, count(DISTINCT customer_id) AS customers,
       min(customer_id) AS min_customer_id, max(customer_id) AS max_customer_id
FROM c_ok GROUP BY customer_name, city HAVING count(DISTINCT customer_id) >= 2
"""

DORMANT_CUSTOMERS_SQL = STAR_CTES + f"""
SELECT c.customer_id, c.signup_date, c.city,
       count(f.order_id) FILTER (WHERE f.{_CAN}) AS cancelled_orders
FROM c_ok c LEFT JOIN fact f USING (customer_id)
GROUP BY c.customer_id, c.signup_date, c.city
HAVING count(f.order_id) FILTER (WHERE f.{_DEL}) = 0
"""

SIGNUP_CONVERSION_SQL = STAR_CTES + f"""
, first_d AS (SELECT customer_id, min(CAST(order_ts AS DATE)) AS d FROM fact WHERE {_DEL} GROUP BY 1),
cc AS (SELECT c.customer_id, c.signup_date, f.d FROM c_ok c LEFT JOIN first_d f USING (customer_id))
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, count(*) AS customers,
       count(d) AS converted, {_pct("count(d)", "count(*)")} AS conversion_rate_pct,
       {_ratio("sum(d - signup_date)", "count(d)")} AS avg_days_to_first_order
FROM cc GROUP BY 1
"""

CUSTOMER_RFM_SQL = STAR_CTES + f"""
SELECT customer_id, CAST(DATE '2025-06-30' - max(CAST(order_ts AS DATE)) AS INTEGER) AS recency_days,
       count(*) AS frequency, sum(net_order_value_inr) AS monetary_inr,
       min(CAST(order_ts AS DATE)) AS first_order_date
FROM fact WHERE {_DEL} GROUP BY customer_id
"""

COHORT_REVENUE_RETENTION_SQL = STAR_CTES + f"""
, coh AS (SELECT customer_id, min(month_start) AS cohort_month FROM fact WHERE {_DEL} GROUP BY 1),
cells AS (
  SELECT coh.cohort_month,
         CAST((year(month_start) * 12 + month(month_start)) - (year(coh.cohort_month) * 12 + month(coh.cohort_month)) AS INTEGER)
           AS months_since_first_order,
         sum(net_order_value_inr) AS net_order_value_inr
  FROM fact JOIN coh USING (customer_id) WHERE {_DEL} GROUP BY 1, 2),
base AS (SELECT cohort_month, net_order_value_inr AS b FROM cells WHERE months_since_first_order = 0)
SELECT cells.cohort_month, months_since_first_order, net_order_value_inr,
       CASE WHEN base.b = 0 THEN NULL
            ELSE CAST({_sdiv(f"10000 * {_cents('net_order_value_inr')}", _cents('base.b'))} / 100.0 AS DECIMAL(20,2))
       END AS revenue_retention_pct
FROM cells JOIN base USING (cohort_month)
"""

REPEAT_PURCHASE_RATE_SQL = STAR_CTES + f"""
, pb AS (SELECT city, customer_id, count(*) AS n FROM fact WHERE {_DEL} GROUP BY 1, 2)
SELECT city, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeat_buyers,
       {_pct("count(*) FILTER (WHERE n >= 2)", "count(*)")} AS repeat_rate_pct,
       {_ratio("sum(n)", "count(*)")} AS avg_orders_per_buyer
FROM pb GROUP BY city
"""

TOP_RESTAURANTS_PER_CITY_SQL = STAR_CTES + f"""
, pr AS (SELECT city, restaurant_id, any_value(restaurant_name) AS restaurant_name,
                count(*) AS delivered_orders, sum(net_order_value_inr) AS net_order_value_inr
         FROM fact WHERE {_DEL} GROUP BY 1, 2),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY city ORDER BY net_order_value_inr DESC,
                                             restaurant_id) AS INTEGER) AS position FROM pr)
SELECT city, position, restaurant_id, restaurant_name, delivered_orders, net_order_value_inr
FROM ranked WHERE position <= 5
"""

PARTNER_UTILIZATION_SQL = STAR_CTES + f"""
, pd AS (SELECT partner_id, CAST(order_ts AS DATE) AS d, count(*) AS n
         FROM fact WHERE partner_id IS NOT NULL GROUP BY 1, 2)
SELECT partner_id, sum(n) AS deliveries, count(*) AS active_days,
       {_ratio("sum(n)", "count(*)")} AS deliveries_per_active_day, max(n) AS busiest_day_deliveries
FROM pd GROUP BY partner_id
"""

LATE_DELIVERY_HOTSPOTS_SQL = STAR_CTES + f"""
SELECT restaurant_id, hour(order_ts) AS hour_of_day, count(*) AS deliveries,
       count(*) FILTER (WHERE NOT is_on_time) AS late_deliveries,
       {_pct("count(*) FILTER (WHERE NOT is_on_time)", "count(*)")} AS late_rate_pct,
       {_mean("delivery_variance_minutes")} AS avg_variance_minutes
FROM fact WHERE {_DEL} AND is_on_time IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 20
"""

RATING_DISTRIBUTION_SQL = STAR_CTES + """
SELECT city, customer_rating, count(*) AS deliveries,
       CAST((2 * CAST(10000 * count(*) FILTER (WHERE is_on_time) AS HUGEINT) + count(*)) // (2 * count(*))
            / 100.0 AS DECIMAL(5,2)) AS on_time_rate_pct
FROM fact WHERE delivery_minutes IS NOT NULL GROUP BY 1, 2
"""

DISCOUNT_IMPACT_SQL = STAR_CTES + f"""
SELECT month_start, discount_inr > 0 AS is_discounted, count(*) AS orders,
       {_pct(f"count(*) FILTER (WHERE {_CAN})", "count(*)")} AS cancellation_rate_pct,
       {_mean("subtotal_inr", where=_DEL)} AS avg_subtotal_inr,
       sum(discount_inr) FILTER (WHERE {_DEL}) AS discount_spend_inr,
       count(*) FILTER (WHERE {_DEL} AND net_order_value_inr < 0) AS negative_net_orders
FROM fact GROUP BY 1, 2
"""

COMMISSION_STATEMENT_SQL = STAR_CTES + f"""
SELECT restaurant_id, month_start, any_value(restaurant_name) AS restaurant_name,
       count(*) AS delivered_orders, sum(subtotal_inr) AS gmv_inr, sum(commission_inr) AS commission_inr,
       sum(subtotal_inr) - sum(commission_inr) AS payout_inr
FROM fact WHERE {_DEL} GROUP BY 1, 2
"""

ROLLING_7DAY_CITY_ORDERS_SQL = STAR_CTES + f"""
, daily AS (SELECT city, CAST(order_ts AS DATE) AS order_date, count(*) AS orders_day,
                   sum(net_order_value_inr) AS net FROM fact WHERE {_DEL} GROUP BY 1, 2)
SELECT city, order_date, orders_day,
       sum(orders_day) OVER w AS orders_7d, sum(net) OVER w AS net_7d_inr
FROM daily
WINDOW w AS (PARTITION BY city ORDER BY order_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

COURIER_OUT_OF_CITY_DELIVERIES_SQL = STAR_CTES + """
SELECT partner_city, restaurant_city, count(*) AS deliveries, count(DISTINCT partner_id) AS partners
FROM fact WHERE partner_id IS NOT NULL AND partner_city <> restaurant_city GROUP BY 1, 2
"""

DELIVERY_COVERAGE_GAPS_SQL = STAR_CTES + f"""
SELECT month_start, count(*) FILTER (WHERE {_DEL}) AS delivered_orders,
       count(*) FILTER (WHERE {_DEL} AND delivery_minutes IS NULL) AS delivered_without_delivery,
       count(*) FILTER (WHERE {_CAN}) AS cancelled_orders,
       count(*) FILTER (WHERE {_CAN} AND delivery_minutes IS NOT NULL) AS cancelled_with_delivery,
       {_pct(f"count(*) FILTER (WHERE {_DEL} AND delivery_minutes IS NOT NULL)", f"count(*) FILTER (WHERE {_DEL})")}
         AS coverage_pct
FROM fact GROUP BY month_start
"""

ORDER_FINANCIALS_SQL = STAR_CTES + """
SELECT order_id, net_order_value_inr, commission_inr FROM fact
"""

DELIVERY_SLA_SQL = STAR_CTES + """
SELECT order_id, delivery_minutes, promised_minutes, delivery_variance_minutes, is_on_time
FROM fact WHERE delivery_minutes IS NOT NULL
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_ts FROM raw_orders
           WHERE order_ts IS NOT NULL
             AND CAST(order_ts AS DATE) BETWEEN DATE '2024-11-01' AND DATE '2025-06-30'),
p AS (SELECT *, max(order_ts) OVER (ORDER BY order_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS prior FROM o),
l AS (SELECT *, greatest(coalesce(epoch_us(prior) - epoch_us(order_ts), 0), 0) AS late_us FROM p)
SELECT CAST(date_trunc('month', order_ts) AS DATE) AS month_start, count(*) AS orders,
       count(*) FILTER (WHERE late_us > 3600000000) AS late_orders,
       max(late_us) // 60000000 AS max_lateness_minutes
FROM l GROUP BY 1
"""

CITY_SPELLING_VARIANTS_SQL = """
WITH u AS (
  SELECT city, 'c' AS t FROM (SELECT DISTINCT * FROM raw_customers) WHERE city IS NOT NULL
  UNION ALL SELECT city, 'r' FROM (SELECT DISTINCT * FROM raw_restaurants) WHERE city IS NOT NULL
  UNION ALL SELECT city, 'p' FROM (SELECT DISTINCT * FROM raw_delivery_partners) WHERE city IS NOT NULL),
per AS (SELECT lower(nfc_normalize(trim(city, ' '))) AS canonical_city, city,
               count(*) FILTER (WHERE t = 'c') AS customers, count(*) FILTER (WHERE t = 'r') AS restaurants,
               count(*) FILTER (WHERE t = 'p') AS partners
        FROM u GROUP BY city)
SELECT * FROM per WHERE canonical_city IN (
  SELECT canonical_city FROM per GROUP BY 1 HAVING count(*) >= 2)
"""


def _schema():
    from ordermart.sources.raw import RAW_SCHEMAS

    return RAW_SCHEMAS


def _required(table: str) -> list[str]:
    return [c for c, _ in _schema()[table] if (table, c) != ("raw_deliveries", "customer_rating")]


def _key(table: str) -> str:
    return _schema()[table][0][0]


# Value rules per (table, column), as SQL predicates that are true when a value breaks them.
_DOMAIN = {
    ("raw_restaurants", "commission_rate"): "NOT (commission_rate BETWEEN 0 AND 1)",
    ("raw_delivery_partners", "vehicle_type"): "vehicle_type NOT IN ('Bike', 'Scooter', 'Bicycle')",
    ("raw_orders", "order_status"): "order_status NOT IN ('Delivered', 'Cancelled')",
    ("raw_orders", "subtotal_inr"): "subtotal_inr < 0",
    ("raw_orders", "delivery_fee_inr"): "delivery_fee_inr < 0",
    ("raw_orders", "discount_inr"): "discount_inr < 0",
    ("raw_deliveries", "promised_minutes"): "promised_minutes <= 0",
    ("raw_deliveries", "customer_rating"): "NOT (customer_rating BETWEEN 1 AND 5)",
}
_REFS = [
    ("raw_orders", "customer_id", "raw_customers"),
    ("raw_orders", "restaurant_id", "raw_restaurants"),
    ("raw_deliveries", "order_id", "raw_orders"),
    ("raw_deliveries", "partner_id", "raw_delivery_partners"),
]
_TABLES = ["raw_customers", "raw_restaurants", "raw_delivery_partners", "raw_orders", "raw_deliveries"]
_CAL = "CAST(order_ts AS DATE) NOT BETWEEN DATE '2024-11-01' AND DATE '2025-06-30'"

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM {t}"
    for t in _TABLES
    for c in _required(t)
)

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {_key(t)} AS key_value, count(*) AS occurrences FROM {t} "
    f"GROUP BY {_key(t)} HAVING count(*) > 1"
    for t in _TABLES
)

CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, {_key(t)} AS row_key, {c} AS missing_id "
    f"FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
    f"(SELECT {_key(p)} FROM {p} WHERE {_key(p)} IS NOT NULL)"
    for t, c, p in _REFS
)

CHECK_DOMAIN_SQL = "\nUNION ALL\n".join(
    f"SELECT DISTINCT '{t}' AS table_name, {_key(t)} AS row_key, '{c}' AS column_name, "
    f"CAST({c} AS VARCHAR) AS bad_value FROM {t} WHERE {cond}"
    for (t, c), cond in _DOMAIN.items()
)

INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
        for t in _TABLES
        for c in _required(t)
    ]
    + [
        f"SELECT '{t}', 'unique:{_key(t)}', (SELECT count(*) FROM (SELECT {_key(t)} FROM {t} "
        f"GROUP BY 1 HAVING count(*) > 1))"
        for t in _TABLES
    ]
    + [
        f"SELECT '{t}', 'reference:{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN "
        f"(SELECT {_key(p)} FROM {p} WHERE {_key(p)} IS NOT NULL)) FROM {t}"
        for t, c, p in _REFS
    ]
    + [f"SELECT 'raw_orders', 'calendar:order_ts', count(*) FILTER (WHERE {_CAL}) FROM raw_orders"]
    + [
        f"SELECT '{t}', 'domain:{c}', count(*) FILTER (WHERE {cond}) FROM {t}"
        for (t, c), cond in _DOMAIN.items()
    ]
)


def _nn(t: str) -> str:
    return " OR ".join(f"{c} IS NULL" for c in _required(t))


def _dom(t: str) -> str:
    return " OR ".join(f"coalesce({cond}, false)" for (tt, _c), cond in _DOMAIN.items() if tt == t) or "false"


RAW_QUARANTINE_SQL = STAR_CTES + f"""
, jc AS (SELECT 'raw_customers' AS table_name, customer_id AS row_key,
                CASE WHEN {_nn('raw_customers')} THEN 'not_null' END AS rule FROM c),
jr AS (SELECT 'raw_restaurants' AS table_name, restaurant_id AS row_key,
              CASE WHEN {_nn('raw_restaurants')} THEN 'not_null'
                   WHEN {_dom('raw_restaurants')} THEN 'domain' END AS rule FROM r),
jp AS (SELECT 'raw_delivery_partners' AS table_name, partner_id AS row_key,
              CASE WHEN {_nn('raw_delivery_partners')} THEN 'not_null'
                   WHEN {_dom('raw_delivery_partners')} THEN 'domain' END AS rule FROM p),
jo AS (SELECT 'raw_orders' AS table_name, order_id AS row_key,
              CASE WHEN {_nn('raw_orders')} THEN 'not_null'
                   WHEN {_dom('raw_orders')} THEN 'domain'
                   WHEN {_CAL} THEN 'calendar'
                   WHEN customer_id NOT IN (SELECT customer_id FROM c_ok)
                     OR restaurant_id NOT IN (SELECT restaurant_id FROM r_ok) THEN 'reference' END AS rule
       FROM o),
dn AS (SELECT order_id, count(*) AS n FROM d GROUP BY order_id),
jd_rows AS (
  SELECT d.order_id, dn.n,
         CASE WHEN {_nn('raw_deliveries').replace('order_id', 'd.order_id')} THEN 1
              WHEN {_dom('raw_deliveries')} THEN 2
              WHEN d.order_id NOT IN (SELECT order_id FROM o_ok)
                OR partner_id NOT IN (SELECT partner_id FROM p_ok) THEN 4
              WHEN dn.n >= 2 THEN 5 END AS r
  FROM d LEFT JOIN dn ON dn.order_id = d.order_id),
jd AS (SELECT 'raw_deliveries' AS table_name, order_id AS row_key,
              CASE min(r) WHEN 1 THEN 'not_null' WHEN 2 THEN 'domain' WHEN 4 THEN 'reference'
                          WHEN 5 THEN 'duplicate_key' END AS rule
       FROM jd_rows WHERE r IS NOT NULL GROUP BY order_id, CASE WHEN n >= 2 THEN 0 ELSE r END)
SELECT * FROM jc WHERE rule IS NOT NULL
UNION ALL SELECT * FROM jr WHERE rule IS NOT NULL
UNION ALL SELECT * FROM jp WHERE rule IS NOT NULL
UNION ALL SELECT * FROM jo WHERE rule IS NOT NULL
UNION ALL SELECT * FROM jd
"""
