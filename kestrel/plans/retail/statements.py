"""DuckDB SQL stating what the retail queries return, used to test the Spark plans.

Each constant is a complete query over the raw tables registered as views
under their own names.  They are written independently of the Spark code,
with row-level windows and range joins where the plans use aggregates.
"""

AS_OF = "TIMESTAMP '2024-01-01 00:00:00'"
AS_OF_DATE = "DATE '2024-01-01'"
AMOUNT_RE = r"'\d+(\.\d+)?'"

# Shared CTEs: card owners, usable receipts, one price per store and SKU,
# counted lines and the purchase history.
BASE_CTES = rf"""
WITH owners AS (
    SELECT card_id, min(customer_id) AS customer_id
    FROM cards
    WHERE card_id IS NOT NULL AND customer_id IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM shoppers)
    GROUP BY card_id
),
receipt_rows AS (
    SELECT DISTINCT txn_id, card_id, TRY_CAST(total AS DECIMAL(18, 6)) AS total,
           try_strptime(ts, '%d.%m.%Y %H:%M:%S') AS ts, store_id
    FROM receipts
    WHERE txn_id IS NOT NULL
      AND regexp_full_match(total, {AMOUNT_RE})
      AND regexp_full_match(ts, '\d{{2}}\.\d{{2}}\.\d{{4}} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
),
usable AS (
    SELECT r.txn_id, r.card_id, o.customer_id, r.total, r.ts, CAST(r.ts AS DATE) AS txn_date,
           r.store_id
    FROM receipt_rows r JOIN owners o ON o.card_id = r.card_id
    WHERE r.ts IS NOT NULL AND r.total IS NOT NULL
),
prices AS (
    SELECT store_id, sku_id, purchase_price, retail_price FROM (
        SELECT store_id, sku_id,
               TRY_CAST(purchase_price AS DECIMAL(18, 6)) AS purchase_price,
               TRY_CAST(retail_price AS DECIMAL(18, 6)) AS retail_price,
               row_number() OVER (PARTITION BY store_id, sku_id
                                  ORDER BY TRY_CAST(purchase_price AS DECIMAL(18, 6)),
                                           TRY_CAST(retail_price AS DECIMAL(18, 6))) AS rn
        FROM shelf_prices
        WHERE store_id IS NOT NULL AND sku_id IS NOT NULL
          AND regexp_full_match(purchase_price, {AMOUNT_RE})
          AND regexp_full_match(retail_price, {AMOUNT_RE})
    ) WHERE rn = 1
),
lines AS (
    SELECT u.customer_id, u.txn_id, u.txn_date, u.store_id, l.sku_id, c.group_id,
           TRY_CAST(l.qty AS DECIMAL(18, 6)) AS qty,
           TRY_CAST(l.gross AS DECIMAL(18, 6)) AS gross,
           TRY_CAST(l.paid AS DECIMAL(18, 6)) AS paid,
           CASE WHEN regexp_full_match(l.discount, {AMOUNT_RE})
                THEN TRY_CAST(l.discount AS DECIMAL(18, 6)) END AS discount,
           p.purchase_price, p.retail_price
    FROM receipt_lines l
    JOIN usable u ON u.txn_id = l.txn_id
    JOIN catalog c ON c.sku_id = l.sku_id AND c.group_id IS NOT NULL
    JOIN prices p ON p.store_id = u.store_id AND p.sku_id = l.sku_id
    WHERE regexp_full_match(l.qty, {AMOUNT_RE})
      AND regexp_full_match(l.gross, {AMOUNT_RE})
      AND regexp_full_match(l.paid, {AMOUNT_RE})
),
history AS (
    SELECT customer_id, txn_id, txn_date, group_id,
           CAST(sum(purchase_price * qty) AS DECIMAL(18, 6)) AS cost,
           CAST(sum(gross) AS DECIMAL(18, 6)) AS gross,
           CAST(sum(paid) AS DECIMAL(18, 6)) AS paid
    FROM lines
    GROUP BY customer_id, txn_id, txn_date, group_id
),
periods AS (
    SELECT h.customer_id, h.group_id, min(txn_date) AS first_date, max(txn_date) AS last_date,
           count(DISTINCT txn_id) AS purchases,
           (date_diff('day', min(txn_date), max(txn_date)) + 1) / count(DISTINCT txn_id)
               AS frequency,
           CAST(coalesce(max(md.m), 0) AS DECIMAL(18, 6)) AS min_discount
    FROM history h
    LEFT JOIN (
        SELECT customer_id, group_id, round(min(discount / gross), 6) AS m
        FROM lines WHERE discount > 0 AND gross > 0
        GROUP BY customer_id, group_id
    ) md USING (customer_id, group_id)
    GROUP BY h.customer_id, h.group_id
),
affinity AS (
    SELECT p.customer_id, p.group_id,
           p.purchases / count(DISTINCT h.txn_id) AS affinity
    FROM periods p
    JOIN history h ON h.customer_id = p.customer_id
                  AND h.txn_date BETWEEN p.first_date AND p.last_date
    GROUP BY p.customer_id, p.group_id, p.purchases
),
churn AS (
    SELECT customer_id, group_id,
           date_diff('day', last_date, {AS_OF_DATE}) / frequency AS churn_rate
    FROM periods
),
gaps AS (
    SELECT customer_id, group_id,
           date_diff('day', lag(txn_date) OVER (PARTITION BY customer_id, group_id
                                                ORDER BY txn_date, txn_id), txn_date) AS gap
    FROM history
),
stability AS (
    SELECT g.customer_id, g.group_id,
           coalesce(avg(abs(g.gap - p.frequency) / p.frequency), 0) AS stability
    FROM gaps g JOIN periods p USING (customer_id, group_id)
    GROUP BY g.customer_id, g.group_id
),
margin_days AS (
    SELECT customer_id, group_id,
           CAST(coalesce(sum(CASE WHEN txn_date BETWEEN {AS_OF_DATE} - INTERVAL 1000 DAY
                                                    AND {AS_OF_DATE}
                                  THEN paid - cost END), 0) AS DECIMAL(18, 6)) AS margin
    FROM history GROUP BY customer_id, group_id
),
margin_count AS (
    SELECT customer_id, group_id, CAST(sum(paid - cost) AS DECIMAL(18, 6)) AS margin FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id, group_id
                                     ORDER BY txn_date DESC, txn_id DESC) AS rn
        FROM history
    ) WHERE rn <= 100 GROUP BY customer_id, group_id
),
discounts AS (
    SELECT p.customer_id, p.group_id,
           coalesce(d.n, 0) / p.purchases AS discount_share,
           p.min_discount,
           r.avg_paid_ratio
    FROM periods p
    LEFT JOIN (SELECT customer_id, group_id, count(DISTINCT txn_id) AS n
               FROM lines WHERE discount > 0 GROUP BY customer_id, group_id) d
        USING (customer_id, group_id)
    LEFT JOIN (SELECT customer_id, group_id,
                      avg(CASE WHEN gross <> 0 THEN CAST(paid AS DOUBLE) / CAST(gross AS DOUBLE)
                          END) AS avg_paid_ratio
               FROM history GROUP BY customer_id, group_id) r
        USING (customer_id, group_id)
),
metrics AS (
    SELECT p.customer_id, p.group_id, a.affinity, c.churn_rate, s.stability, m.margin,
           d.discount_share, d.min_discount, d.avg_paid_ratio
    FROM periods p
    JOIN affinity a USING (customer_id, group_id)
    JOIN churn c USING (customer_id, group_id)
    JOIN stability s USING (customer_id, group_id)
    JOIN margin_days m USING (customer_id, group_id)
    JOIN discounts d USING (customer_id, group_id)
),
metrics_by_count AS (
    SELECT p.customer_id, p.group_id, a.affinity, c.churn_rate, s.stability, m.margin,
           d.discount_share, d.min_discount, d.avg_paid_ratio
    FROM periods p
    JOIN affinity a USING (customer_id, group_id)
    JOIN churn c USING (customer_id, group_id)
    JOIN stability s USING (customer_id, group_id)
    JOIN margin_count m USING (customer_id, group_id)
    JOIN discounts d USING (customer_id, group_id)
),
group_names AS (
    SELECT group_id, min(group_name) AS group_name FROM catalog
    WHERE group_id IS NOT NULL GROUP BY group_id
),
metrics_base AS (
    SELECT customer_id, CAST(avg(total) AS DOUBLE) AS avg_check, count(*) AS n,
           date_diff('day', min(txn_date), max(txn_date)) AS span,
           date_diff('second', max(ts), {AS_OF}) AS idle_s
    FROM usable WHERE txn_date <= {AS_OF_DATE}
    GROUP BY customer_id
),
customer_metrics AS (
    SELECT customer_id, avg_check, span / n AS frequency,
           sign(idle_s) * ((abs(idle_s) * 200 + 86400) // 172800) / 100.0 AS inactive_days,
           n, span, sign(idle_s) * ((abs(idle_s) * 200 + 86400) // 172800) AS idle_h
    FROM metrics_base
),
store_share AS (
    SELECT customer_id, store_id FROM (
        SELECT customer_id, store_id,
               row_number() OVER (PARTITION BY customer_id
                                  ORDER BY count(*) DESC, max(ts) DESC, store_id DESC) AS rn
        FROM usable WHERE txn_date <= {AS_OF_DATE} AND store_id IS NOT NULL
        GROUP BY customer_id, store_id
    ) WHERE rn = 1
),
profile AS (
    SELECT customer_id, avg_check,
           CASE WHEN 100 * rc <= 10 * cnt THEN 'High' WHEN 100 * rc <= 35 * cnt THEN 'Medium'
                ELSE 'Low' END AS check_segment,
           frequency,
           CASE WHEN 100 * rf <= 10 * cnt THEN 'Often' WHEN 100 * rf <= 35 * cnt THEN 'Occasionally'
                ELSE 'Rarely' END AS frequency_segment,
           inactive_days,
           CASE WHEN frequency > 0 THEN inactive_days / frequency END AS churn_rate,
           CASE WHEN span > 0 AND idle_h >= 0 AND idle_h * n <= 200 * span THEN 'Low'
                WHEN span > 0 AND idle_h * n > 200 * span AND idle_h * n <= 500 * span THEN 'Medium'
                ELSE 'High' END AS churn_segment
    FROM (
        SELECT *, row_number() OVER (ORDER BY avg_check DESC, customer_id) AS rc,
                  row_number() OVER (ORDER BY frequency, customer_id) AS rf,
                  count(*) OVER () AS cnt
        FROM customer_metrics
    )
),
customer_profile AS (
    SELECT p.*,
           CAST((CASE check_segment WHEN 'Low' THEN 1 WHEN 'Medium' THEN 10 ELSE 19 END)
              + (CASE frequency_segment WHEN 'Rarely' THEN 0 WHEN 'Occasionally' THEN 3 ELSE 6 END)
              + (CASE churn_segment WHEN 'Low' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END) AS INTEGER)
               AS segment,
           s.store_id AS primary_store
    FROM profile p LEFT JOIN store_share s USING (customer_id)
)
"""

CUSTOMER_METRICS_SQL = BASE_CTES + """
SELECT customer_id, avg_check, frequency, inactive_days FROM customer_metrics
"""

CUSTOMER_PROFILE_SQL = BASE_CTES + """
SELECT customer_id, avg_check, check_segment, frequency, frequency_segment, inactive_days,
       churn_rate, churn_segment, segment, primary_store
FROM customer_profile
"""

SEGMENT_SUMMARY_SQL = BASE_CTES + """
SELECT segment, count(*) AS customers, avg(avg_check) AS avg_check,
       avg(churn_rate) AS mean_churn_rate
FROM customer_profile GROUP BY segment
"""

PRIMARY_STORE_RECENT_SQL = BASE_CTES + f"""
, ranked AS (
    SELECT customer_id, store_id,
           row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC, txn_id DESC) AS rn
    FROM usable WHERE txn_date <= {AS_OF_DATE} AND store_id IS NOT NULL
),
recent AS (
    SELECT customer_id, min(store_id) AS store_id FROM ranked WHERE rn <= 3
    GROUP BY customer_id HAVING count(*) = 3 AND count(DISTINCT store_id) = 1
)
SELECT s.customer_id, coalesce(r.store_id, s.store_id) AS store_id,
       CASE WHEN r.store_id IS NOT NULL THEN 'recent' ELSE 'share' END AS rule
FROM store_share s LEFT JOIN recent r USING (customer_id)
"""

PURCHASE_HISTORY_SQL = BASE_CTES + """
SELECT customer_id, txn_id, txn_date, group_id, cost, gross, paid FROM history
"""

PURCHASE_PERIODS_SQL = BASE_CTES + """
SELECT customer_id, group_id, first_date, last_date, purchases, frequency, min_discount
FROM periods
"""

GROUP_AFFINITY_SQL = BASE_CTES + "SELECT customer_id, group_id, affinity FROM affinity"
GROUP_CHURN_SQL = BASE_CTES + "SELECT customer_id, group_id, churn_rate FROM churn"
GROUP_STABILITY_SQL = BASE_CTES + "SELECT customer_id, group_id, stability FROM stability"
GROUP_MARGIN_BY_DAYS_SQL = BASE_CTES + "SELECT customer_id, group_id, margin FROM margin_days"
STORE_GROUP_MARGIN_SQL = BASE_CTES + """
SELECT store_id, group_id,
       count(DISTINCT CASE WHEN inside THEN txn_id END) AS receipts,
       coalesce(sum(CASE WHEN inside THEN paid END), 0) AS paid,
       coalesce(sum(CASE WHEN inside THEN paid - cost END), 0) AS margin
FROM (SELECT h.*, u.store_id, h.txn_date BETWEEN DATE '2024-01-01' - 1000 AND DATE '2024-01-01' AS inside
      FROM history h JOIN usable u USING (txn_id))
GROUP BY store_id, group_id
"""
CUSTOMER_CHURN_TREND_SQL = BASE_CTES + """,
ends AS (
    SELECT CAST(m AS DATE) AS month, m + INTERVAL 1 MONTH - INTERVAL 1 SECOND AS as_of
    FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2023-12-01', INTERVAL 1 MONTH) s(m)
),
rates AS (
    SELECT month, customer_id, count(*) AS n, date_diff('day', min(txn_date), max(txn_date)) AS span,
           CAST(round(CAST(epoch(as_of) - epoch(max(ts)) AS BIGINT) / 864.0) AS BIGINT) AS idle
    FROM ends JOIN usable ON ts <= as_of GROUP BY month, as_of, customer_id
),
segments AS (
    SELECT month, customer_id,
           CASE WHEN span > 0 AND idle >= 0 AND idle * n <= 200 * span THEN 'Low'
                WHEN span > 0 AND idle * n > 200 * span AND idle * n <= 500 * span THEN 'Medium'
                ELSE 'High' END AS segment
    FROM rates
),
moves AS (
    SELECT month, coalesce(lag(segment) OVER (PARTITION BY customer_id ORDER BY month), 'New') AS from_segment,
           segment AS to_segment FROM segments
)
SELECT month, from_segment, to_segment, count(*) AS customers FROM moves GROUP BY ALL
"""
GROUP_MARGIN_BY_COUNT_SQL = BASE_CTES + "SELECT customer_id, group_id, margin FROM margin_count"
GROUP_DISCOUNTS_SQL = BASE_CTES + """
SELECT customer_id, group_id, discount_share, min_discount, avg_paid_ratio FROM discounts
"""
GROUP_METRICS_SQL = BASE_CTES + "SELECT * FROM metrics"
GROUP_METRICS_BY_COUNT_SQL = BASE_CTES + "SELECT * FROM metrics_by_count"

# Target check in cents, exactly: round(mean total, 2) then x 1.2, each half up.
_TARGET_CENTS = """
    ((((2 * CAST(sum(total) * 1000000 AS HUGEINT) + count(*) * 10000) // (2 * count(*) * 10000))
      * 12 + 5) // 10)
"""

_BEST_FOR_CHECK = """
, best AS (
    SELECT customer_id, group_id, depth FROM (
        SELECT customer_id, group_id, depth,
               row_number() OVER (PARTITION BY customer_id ORDER BY affinity DESC, group_id) AS rn
        FROM (SELECT *, CAST(round(min_discount * 20) * 5 AS INTEGER) AS depth FROM metrics)
        WHERE churn_rate < 25 AND discount_share < 0.16 AND margin * 0.6 > depth
    ) WHERE rn = 1
)
"""

_CHECK_OFFER_SELECT = """
SELECT t.customer_id, CAST(t.cents / 100.0 AS DECIMAL(18, 2)) AS required_check,
       g.group_name, b.depth
FROM target t JOIN best b USING (customer_id) JOIN group_names g USING (group_id)
"""

OFFERS_AVERAGE_CHECK_PERIOD_SQL = BASE_CTES + _BEST_FOR_CHECK + f"""
, target AS (
    SELECT customer_id, {_TARGET_CENTS} AS cents
    FROM usable WHERE txn_date BETWEEN DATE '2018-01-08' AND DATE '2022-09-09'
    GROUP BY customer_id
)
""" + _CHECK_OFFER_SELECT

OFFERS_AVERAGE_CHECK_LAST_N_SQL = BASE_CTES + _BEST_FOR_CHECK + f"""
, latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY ts DESC, txn_id DESC) AS rn
        FROM usable
    ) WHERE rn <= 3
),
target AS (SELECT customer_id, {_TARGET_CENTS} AS cents FROM latest GROUP BY customer_id)
""" + _CHECK_OFFER_SELECT

OFFERS_AVERAGE_CHECK_LAST_N_BY_CUSTOMER_SQL = BASE_CTES + _BEST_FOR_CHECK + f"""
, latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY ts DESC, txn_id DESC) AS rn
        FROM usable
    ) WHERE rn <= 3
),
target AS (SELECT customer_id, {_TARGET_CENTS} AS cents FROM latest GROUP BY customer_id)
""" + _CHECK_OFFER_SELECT

OFFERS_VISITS_SQL = BASE_CTES + """
, margins AS (
    SELECT customer_id, group_id, sum(paid - cost) AS ms, count(*) AS n_rows
    FROM history GROUP BY customer_id, group_id
),
kept AS (
    SELECT m.customer_id, m.group_id, m.affinity,
           CAST(ceil(m.min_discount * 20) * 5 AS INTEGER) AS depth
    FROM metrics m JOIN margins g USING (customer_id, group_id)
    WHERE m.churn_rate <= 0.5 AND m.discount_share < 0.35 AND m.min_discount > 0
      AND ceil(m.min_discount * 20) * 5 * 100 * g.n_rows < g.ms * 30
),
best AS (
    SELECT * FROM (
        SELECT *, rank() OVER (PARTITION BY customer_id ORDER BY affinity DESC) AS rk FROM kept
    ) WHERE rk = 1
),
days AS (SELECT date_diff('day', DATE '2021-02-15', DATE '2022-06-01') AS d)
SELECT c.customer_id, TIMESTAMP '2021-02-15 00:00:00' AS "start",
       TIMESTAMP '2022-06-01 00:00:00' AS "end",
       CAST((2 * days.d * c.n + c.span) // (2 * c.span) + 1 AS INTEGER) AS required_txns,
       g.group_name, b.depth
FROM customer_metrics c CROSS JOIN days
JOIN best b ON b.customer_id = c.customer_id
JOIN group_names g ON g.group_id = b.group_id
WHERE c.span > 0
"""

OFFERS_CROSS_SELL_SQL = BASE_CTES + """
, cand AS (
    SELECT customer_id, group_id, CAST(ceil(min_discount * 20) * 5 AS INTEGER) AS depth FROM (
        SELECT *, dense_rank() OVER (PARTITION BY customer_id
                                     ORDER BY affinity DESC, group_id) AS rk
        FROM metrics WHERE min_discount > 0 AND churn_rate <= 0.5 AND stability < 1
    ) WHERE rk <= 100
),
skus AS (
    SELECT * FROM (
        SELECT p.store_id, c.group_id, c.sku_id, c.sku_name, p.purchase_price, p.retail_price,
               rank() OVER (PARTITION BY p.store_id, c.group_id
                            ORDER BY p.retail_price - p.purchase_price DESC) AS rk
        FROM catalog c JOIN prices p ON p.sku_id = c.sku_id
        WHERE c.group_id IS NOT NULL
    ) WHERE rk = 1
),
sku_receipts AS (
    SELECT customer_id, sku_id, count(DISTINCT txn_id) AS n FROM lines GROUP BY customer_id, sku_id
),
group_receipts AS (
    SELECT customer_id, group_id, count(DISTINCT txn_id) AS n FROM lines
    GROUP BY customer_id, group_id
)
SELECT cd.customer_id, s.sku_id, s.sku_name, cd.depth
FROM cand cd
JOIN customer_profile cp ON cp.customer_id = cd.customer_id
JOIN skus s ON s.store_id = cp.primary_store AND s.group_id = cd.group_id
JOIN sku_receipts sr ON sr.customer_id = cd.customer_id AND sr.sku_id = s.sku_id
JOIN group_receipts gr ON gr.customer_id = cd.customer_id AND gr.group_id = cd.group_id
WHERE s.retail_price > 0
  AND 500 * (s.retail_price - s.purchase_price) >= cd.depth * s.retail_price
  AND sr.n >= 1 AND sr.n <= 1 * gr.n
"""


RECEIPTS_STREAM_CUSTOMER_METRICS_SQL = BASE_CTES + """
SELECT customer_id, count(*) AS receipts, CAST(sum(total) AS DECIMAL(18, 6)) AS spent,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM usable GROUP BY customer_id
"""

BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT txn_id, sku_id FROM receipt_lines WHERE sku_id IN (SELECT sku_id FROM catalog)),
skus AS (SELECT sku_id, count(*) AS n FROM baskets GROUP BY sku_id)
SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS baskets,
       count(*) * CAST((SELECT count(DISTINCT txn_id) FROM baskets) AS DOUBLE) / (any_value(x.n) * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.txn_id = b.txn_id AND a.sku_id < b.sku_id
JOIN skus x ON x.sku_id = a.sku_id JOIN skus y ON y.sku_id = b.sku_id
GROUP BY a.sku_id, b.sku_id
"""

PURCHASE_MARTS_INCREMENT_SQL = BASE_CTES + """
SELECT customer_id, group_id,
       CASE WHEN first_date < DATE '2023-12-01' THEN 'updated' ELSE 'inserted' END AS change,
       first_date, last_date, purchases, frequency, min_discount
FROM periods WHERE last_date >= DATE '2023-12-01'
"""

# The offers see a history that ends on their day; what follows comes from the whole one.
_KNOWN_CTES = BASE_CTES.replace(AS_OF_DATE, "DATE '2023-06-30'").replace(
    "WHERE r.ts IS NOT NULL AND r.total IS NOT NULL",
    "WHERE r.ts IS NOT NULL AND r.total IS NOT NULL AND CAST(r.ts AS DATE) <= DATE '2023-06-30'")

CAMPAIGN_BACKTEST_SQL = f"""
WITH offered AS (
    {_KNOWN_CTES} {_BEST_FOR_CHECK}
    , target AS (
        SELECT customer_id, {_TARGET_CENTS} AS cents
        FROM usable WHERE txn_date BETWEEN DATE '2023-01-01' AND DATE '2023-06-30'
        GROUP BY customer_id
    )
    SELECT t.customer_id, b.group_id, CAST(t.cents / 100.0 AS DECIMAL(18, 2)) AS required_check, b.depth
    FROM target t JOIN best b USING (customer_id)
),
visits AS (
    {BASE_CTES}
    SELECT customer_id, count(*) AS n, sum(total) AS spent
    FROM usable WHERE txn_date BETWEEN DATE '2023-07-01' AND DATE '2023-12-31' GROUP BY customer_id
),
bought AS (
    {BASE_CTES}
    SELECT DISTINCT customer_id, group_id
    FROM history WHERE txn_date BETWEEN DATE '2023-07-01' AND DATE '2023-12-31'
)
SELECT o.customer_id, o.group_id, o.required_check, o.depth, coalesce(v.n, 0) AS visits_after,
       CAST(v.spent AS DOUBLE) / v.n AS avg_after, coalesce(v.spent >= o.required_check * v.n, false) AS reached,
       b.customer_id IS NOT NULL AS bought_group
FROM offered o LEFT JOIN visits v USING (customer_id)
LEFT JOIN bought b ON b.customer_id = o.customer_id AND b.group_id = o.group_id
"""

CONTACT_GROUPS_SQL = """
WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(email) AS contact FROM shoppers WHERE email LIKE '%@%'
    UNION
    SELECT customer_id, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) FROM shoppers
    WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
),
links AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM contacts a JOIN contacts b USING (contact)),
reached AS (
    SELECT DISTINCT customer_id AS a, customer_id AS b FROM shoppers WHERE customer_id IS NOT NULL
    UNION
    SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
)
SELECT a AS customer_id, min(b) AS group_id, count(*) AS customers FROM reached GROUP BY a
"""
