-- Daily revenue minus costs and VAT, running totals and margins, on sales days.
WITH cancelled AS (
    SELECT DISTINCT order_id FROM user_actions
    WHERE action = 'cancel_order' AND order_id IS NOT NULL
),
kept AS (
    SELECT order_id, any_value(creation_time) AS creation_time, any_value(product_ids) AS product_ids
    FROM shop_orders WHERE order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY order_id
),
priced AS (
    SELECT u.date, p.price, coalesce(v.vat_percentage, 20) AS rate, CAST(p.price * 100 AS HUGEINT) AS pc
    FROM (SELECT CAST(creation_time AS DATE) AS date, unnest(product_ids) AS product_id FROM kept) u
    LEFT JOIN products p ON p.product_id = u.product_id
    LEFT JOIN vat_rates v ON v.name = p.name
),
rt AS (
    SELECT date, sum(price) AS revenue,
        sum(CAST(sign(pc) * ((2 * abs(pc) * rate + (100 + rate)) // (2 * (100 + rate))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) AS tax
    FROM priced GROUP BY date
),
cd AS (
    SELECT CAST(time AS DATE) AS date, courier_id, count(*) FILTER (WHERE action = 'deliver_order') AS delivered
    FROM courier_actions GROUP BY 1, 2
),
days AS (
    SELECT date, sum(delivered) AS deliveries, count(*) FILTER (WHERE delivered >= 5) AS bonus_couriers FROM cd GROUP BY 1
),
acc AS (
    SELECT CAST(time AS DATE) AS date, count(*) AS accepted FROM courier_actions
    WHERE action = 'accept_order' AND order_id NOT IN (SELECT order_id FROM cancelled) GROUP BY 1
),
costs AS (
    SELECT d.date,
        coalesce(t.fixed_per_day, 0) + d.deliveries * 150 + coalesce(a.accepted * t.assembly_per_order, 0)
        + coalesce(d.bonus_couriers * t.bonus_per_courier, 0) AS costs
    FROM days d LEFT JOIN acc a USING (date) LEFT JOIN tariffs t ON t.month = month(d.date)
),
j AS (
    SELECT rt.date, rt.revenue, c.costs, rt.tax, rt.revenue - c.costs - rt.tax AS gross_profit
    FROM rt LEFT JOIN costs c USING (date)
),
run AS (
    SELECT *, sum(revenue) OVER w AS total_revenue, sum(costs) OVER w AS total_costs, sum(tax) OVER w AS total_tax,
        sum(gross_profit) OVER w AS total_gross_profit
    FROM j WINDOW w AS (ORDER BY date)
),
c AS (
    SELECT *, CAST(gross_profit * 100 AS HUGEINT) AS gc, CAST(revenue * 100 AS HUGEINT) AS rc,
        CAST(total_gross_profit * 100 AS HUGEINT) AS tgc, CAST(total_revenue * 100 AS HUGEINT) AS trc
    FROM run
)
SELECT date, CAST(revenue AS DECIMAL(38,2)) AS revenue, CAST(costs AS DECIMAL(38,2)) AS costs,
    CAST(tax AS DECIMAL(38,2)) AS tax, CAST(gross_profit AS DECIMAL(38,2)) AS gross_profit,
    CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue, CAST(total_costs AS DECIMAL(38,2)) AS total_costs,
    CAST(total_tax AS DECIMAL(38,2)) AS total_tax, CAST(total_gross_profit AS DECIMAL(38,2)) AS total_gross_profit,
    CASE WHEN gc IS NULL OR rc IS NULL OR rc = 0 THEN NULL
         ELSE CAST(sign(gc) * sign(rc) * ((20000 * abs(gc) + abs(rc)) // (2 * abs(rc))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END
        AS gross_profit_ratio,
    CASE WHEN tgc IS NULL OR trc IS NULL OR trc = 0 THEN NULL
         ELSE CAST(sign(tgc) * sign(trc) * ((20000 * abs(tgc) + abs(trc)) // (2 * abs(trc))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) END
        AS total_gross_profit_ratio
FROM c ORDER BY date
