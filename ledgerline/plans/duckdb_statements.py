"""DuckDB statements of what the jobs return, used to test them.

Each statement reads the raw tables under their own names (``invoice_lines``,
``country_aliases``, ``country_regions``, ``category_keywords``,
``operator_notes``) and states the result with plain SQL: windows over whole
groups where the Spark plan aggregates and joins back, so the two are
written independently. DuckDB's regular expressions have no Unicode ``\\s``,
so white space is spelled out as the same character set Python's
``str.isspace`` accepts.
"""

# One white-space character: tab to carriage return, U+001C-U+001F, space,
# U+0085, no-break space, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.
WS = r"[\t\n\x0b\f\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _norm(x: str) -> str:
    return f"trim(regexp_replace({x}, '{WS}+', ' ', 'g'))"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


RAW_COLS = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, channel, rnd"
BUSINESS_COLS = "invoice, stock_code, description, quantity, invoice_date, price, customer_id, country, channel"

# The audit chain as CTEs: normalized, flagged, classified, paired and named lines.
AUDIT_CTES = f"""
clean AS (
  SELECT * FROM invoice_lines WHERE NOT coalesce(rnd, false)
),
numbered AS (
  SELECT *, row_number() OVER (ORDER BY source_order) AS raw_record_id FROM clean
),
normalized AS (
  SELECT n.*,
    upper({_norm('n.stock_code')}) AS stock_code_norm,
    upper({_norm('n.description')}) AS description_norm,
    coalesce(a.country_name, {_norm('n.country')}) AS country_norm,
    coalesce(lower({_norm('n.channel')}), 'unknown') AS channel_norm,
    coalesce(CAST(CAST(n.customer_id AS BIGINT) AS VARCHAR), 'ANONYMOUS') AS customer_id_norm,
    CAST(n.quantity AS DOUBLE) * n.price AS line_amount
  FROM numbered n
  LEFT JOIN country_aliases a ON a.alias = upper({_norm('n.country')})
),
placeholders AS (
  SELECT n.*,
    (description_norm IS NULL OR description_norm = ''
     OR description_norm IN (SELECT note FROM operator_notes)) AS is_description_placeholder
  FROM normalized n
),
dup AS (
  SELECT *,
    row_number() OVER (PARTITION BY {RAW_COLS} ORDER BY source_order) > 1 AS is_duplicate,
    row_number() OVER (PARTITION BY {BUSINESS_COLS} ORDER BY source_order) > 1 AS is_business_duplicate
  FROM placeholders
),
flags AS (
  SELECT d.*,
    coalesce(quantity < 0, false) OR coalesce(upper({_strip('invoice')}), '') LIKE 'C%' AS is_return_candidate,
    customer_id IS NULL AS is_anonymous_customer,
    coalesce(upper({_strip('invoice')}), '') LIKE 'A%' OR coalesce(price < 0, false)
      OR coalesce(stock_code_norm, '') = 'B' AS is_bad_debt,
    coalesce(stock_code_norm, '') IN ('POST', 'DOT') AS is_shipping,
    coalesce(stock_code_norm, '') IN ('D') AS is_discount,
    coalesce(stock_code_norm, '') IN ('M', 'ADJUST', 'S') AS is_manual_adjustment,
    coalesce(stock_code_norm, '') IN ('AMAZONFEE', 'CRUK', 'BANK CHARGES') AS is_commission_fee,
    starts_with(coalesce(stock_code_norm, ''), 'GIFT_') OR coalesce(stock_code_norm, '') = 'GIFT' AS is_gift_voucher,
    coalesce(stock_code_norm, '') IN ('TEST001', 'TEST002') AS is_test
  FROM dup d WHERE NOT is_duplicate
),
typed AS (
  SELECT *,
    CASE WHEN is_bad_debt THEN 'bad_debt' WHEN is_shipping THEN 'shipping'
         WHEN is_discount THEN 'discount' WHEN is_commission_fee THEN 'commission_fee'
         WHEN is_manual_adjustment THEN 'manual_adjustment' WHEN is_gift_voucher THEN 'gift_voucher'
         WHEN is_test THEN 'test' WHEN is_return_candidate THEN 'return'
         WHEN coalesce(quantity > 0 AND price > 0 AND stock_code IS NOT NULL, false) THEN 'sale'
         ELSE 'unknown' END AS first_type
  FROM flags
),
keyed AS (
  SELECT *,
    first_type IN ('sale', 'return') AND customer_id IS NOT NULL AS part,
    CAST(invoice_date AS DATE) AS m_day, abs(quantity) AS m_qty, {_r2('abs(line_amount)')} AS m_amt
  FROM typed
),
counted AS (
  SELECT *,
    count(*) FILTER (WHERE first_type = 'sale') OVER w AS n_sales,
    count(*) FILTER (WHERE first_type = 'return') OVER w AS n_returns
  FROM keyed
  WINDOW w AS (PARTITION BY part, customer_id_norm, m_day, stock_code_norm, m_qty, m_amt)
),
paired AS (
  SELECT * EXCLUDE (first_type, part, m_day, m_qty, m_amt, n_sales, n_returns),
    CASE WHEN part AND n_sales > 0 AND n_sales = n_returns THEN 'cancelled_sale' ELSE first_type END AS line_type
  FROM counted
),
paired2 AS (
  SELECT *, line_type NOT IN ('sale', 'return') AS is_service_line FROM paired
),
cd AS (
  SELECT stock_code_norm, description_norm,
    count(*) FILTER (WHERE line_type IN ('sale', 'return')) AS n_pref,
    count(*) AS n_cand
  FROM paired2
  WHERE description_norm IS NOT NULL AND description_norm <> '' AND NOT is_description_placeholder
  GROUP BY ALL
),
pref AS (
  SELECT stock_code_norm, description_norm,
    row_number() OVER (PARTITION BY stock_code_norm ORDER BY n_pref DESC, description_norm) AS rn
  FROM cd WHERE n_pref > 0
),
fall AS (
  SELECT stock_code_norm, description_norm,
    row_number() OVER (PARTITION BY stock_code_norm ORDER BY n_cand DESC, description_norm) AS rn
  FROM cd
),
codes AS (SELECT DISTINCT stock_code_norm FROM paired2),
names AS (
  SELECT c.stock_code_norm,
    CASE WHEN c.stock_code_norm IS NULL THEN 'UNKNOWN PRODUCT'
         ELSE coalesce(p.description_norm, f.description_norm, 'UNKNOWN PRODUCT') END AS product_name_canonical
  FROM codes c
  LEFT JOIN pref p ON p.stock_code_norm = c.stock_code_norm AND p.rn = 1
  LEFT JOIN fall f ON f.stock_code_norm = c.stock_code_norm AND f.rn = 1
),
audited AS (
  SELECT p.source_order, p.invoice, p.stock_code, p.description, p.quantity, p.invoice_date, p.price,
    p.customer_id, p.country, p.channel, p.rnd, p.raw_record_id, p.stock_code_norm, p.description_norm,
    p.country_norm, p.channel_norm, p.customer_id_norm, p.line_amount, p.is_description_placeholder,
    p.is_duplicate, p.is_business_duplicate, p.is_return_candidate, p.is_anonymous_customer, p.is_bad_debt,
    p.is_shipping, p.is_discount, p.is_manual_adjustment, p.is_commission_fee, p.is_gift_voucher, p.is_test,
    p.line_type, p.is_service_line, n.product_name_canonical
  FROM paired2 p LEFT JOIN names n ON n.stock_code_norm IS NOT DISTINCT FROM p.stock_code_norm
)"""

# Product categories: the smallest priority with a whole-word keyword hit. Word characters
# are taken as ASCII here (RE2 compiles Unicode classes too slowly per row); test data
# names are ASCII.
PRODUCT_CTES = f"""
{AUDIT_CTES},
kw AS (SELECT DISTINCT category, upper(keyword) AS keyword, priority FROM category_keywords),
named_codes AS (SELECT stock_code_norm, product_name_canonical FROM names),
hits AS (
  SELECT n.stock_code_norm, min_by(k.category, k.priority) AS category
  FROM named_codes n JOIN kw k
    ON contains(upper(n.product_name_canonical), k.keyword)
   AND regexp_matches(upper(n.product_name_canonical),
       '(^|[^A-Za-z0-9_])' || regexp_escape(k.keyword) || '($|[^A-Za-z0-9_])')
  GROUP BY n.stock_code_norm
),
cats AS (
  SELECT n.stock_code_norm,
    coalesce(n.stock_code_norm IN ('POST','DOT','D','M','ADJUST','S','AMAZONFEE','CRUK','BANK CHARGES','B','GIFT',
      'TEST001','TEST002') OR starts_with(n.stock_code_norm, 'GIFT_'), false) AS is_service_code,
    n.product_name_canonical
  FROM named_codes n
),
categories AS (
  SELECT c.stock_code_norm, c.is_service_code,
    CASE WHEN c.is_service_code THEN 'Service / Non-product' ELSE coalesce(h.category, 'Other') END
      AS product_category,
    c.product_name_canonical
  FROM cats c LEFT JOIN hits h ON h.stock_code_norm IS NOT DISTINCT FROM c.stock_code_norm
),
dim_product AS (
  SELECT a.stock_code_norm,
    count(DISTINCT a.description_norm) AS description_variant_count,
    count(*) AS source_row_count,
    CAST(min(a.invoice_date) AS DATE) AS first_seen_date,
    CAST(max(a.invoice_date) AS DATE) AS last_seen_date,
    any_value(c.product_name_canonical) AS product_name_canonical,
    any_value(c.is_service_code) AS is_service_code,
    any_value(c.product_category) AS product_category
  FROM audited a LEFT JOIN categories c ON c.stock_code_norm IS NOT DISTINCT FROM a.stock_code_norm
  GROUP BY a.stock_code_norm
),
dim_country AS (
  SELECT d.country_name, coalesce(r.region, 'Other') AS region, coalesce(d.country_name = 'United Kingdom', false) AS is_uk
  FROM (SELECT DISTINCT country_norm AS country_name FROM audited) d
  LEFT JOIN country_regions r ON r.country_name = d.country_name
),
fact_all AS (
  SELECT a.invoice AS invoice_id, CAST(a.invoice_date AS DATE) AS invoice_date, a.customer_id_norm AS customer_id,
    a.channel_norm AS channel, a.country_norm AS country_name, a.stock_code_norm, a.description_norm,
    a.product_name_canonical, a.quantity, {_r2('a.price')} AS unit_price, {_r2('a.line_amount')} AS line_amount,
    a.line_type, a.is_service_line, a.is_anonymous_customer,
    strftime(CAST(a.invoice_date AS DATE), '%Y-%m') AS year_month,
    coalesce(a.country_norm = 'United Kingdom', false) AS is_uk, coalesce(dc.region, 'Other') AS region,
    CASE WHEN a.line_type = 'sale' THEN 'fact_sales_lines' WHEN a.line_type = 'return' THEN 'fact_return_lines'
         ELSE 'fact_service_lines' END AS fact_table
  FROM audited a LEFT JOIN dim_country dc ON dc.country_name IS NOT DISTINCT FROM a.country_norm
),
fact_totals AS (
  SELECT *,
    {_r2('coalesce(sum(line_amount) OVER (PARTITION BY fact_table, invoice_id), 0)')} AS invoice_total,
    count(*) OVER (PARTITION BY fact_table, invoice_id) AS invoice_item_count
  FROM fact_all
)"""

FACT_COLS = (
    "invoice_id, invoice_date, customer_id, channel, country_name, stock_code_norm, description_norm, "
    "product_name_canonical, quantity, unit_price, line_amount, line_type, is_service_line, "
    "is_anonymous_customer, year_month, is_uk, region, invoice_total, invoice_item_count"
)

AUDITED_LINES_SQL = f"WITH {AUDIT_CTES} SELECT * FROM audited"

LINE_TYPE_SUMMARY_SQL = f"""WITH {AUDIT_CTES}
SELECT line_type, count(*) AS row_count, coalesce(sum(line_amount), 0) AS line_amount_sum,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity_sum
FROM audited GROUP BY line_type ORDER BY row_count DESC, line_type"""

CANONICAL_PRODUCT_NAMES_SQL = f"WITH {AUDIT_CTES} SELECT stock_code_norm, product_name_canonical FROM names"

DIM_PRODUCT_SQL = f"WITH {PRODUCT_CTES} SELECT * FROM dim_product"

PRODUCT_CATEGORIES_SQL = (
    f"WITH {PRODUCT_CTES} SELECT stock_code_norm, is_service_code, product_category FROM categories"
)

DIM_COUNTRY_SQL = f"WITH {PRODUCT_CTES} SELECT * FROM dim_country"

FACT_SALES_LINES_SQL = f"WITH {PRODUCT_CTES} SELECT {FACT_COLS} FROM fact_totals WHERE fact_table = 'fact_sales_lines'"
FACT_RETURN_LINES_SQL = f"WITH {PRODUCT_CTES} SELECT {FACT_COLS} FROM fact_totals WHERE fact_table = 'fact_return_lines'"
FACT_SERVICE_LINES_SQL = (
    f"WITH {PRODUCT_CTES} SELECT {FACT_COLS} FROM fact_totals WHERE fact_table = 'fact_service_lines'"
)

INVOICE_TOTALS_SQL = f"""WITH {PRODUCT_CTES}
SELECT fact_table, invoice_id, {_r2('coalesce(sum(line_amount), 0)')} AS invoice_total, count(*) AS invoice_item_count
FROM fact_all GROUP BY fact_table, invoice_id"""

FACT_DAILY_SUMMARY_SQL = f"""WITH {PRODUCT_CTES},
feed AS (
  SELECT f.*, coalesce(p.product_category, 'Other') AS product_category
  FROM fact_all f LEFT JOIN dim_product p ON p.stock_code_norm IS NOT DISTINCT FROM f.stock_code_norm
  WHERE f.line_type IN ('sale', 'return', 'shipping', 'discount')
     OR (f.line_type = 'cancelled_sale' AND f.line_amount > 0)
)
SELECT invoice_date, country_name, channel, product_category,
  {_r2("coalesce(sum(line_amount) FILTER (WHERE line_type = 'sale'), 0)")} AS sales_amount,
  count(DISTINCT invoice_id) FILTER (WHERE line_type = 'sale') AS sales_orders,
  count(DISTINCT customer_id) FILTER (WHERE line_type = 'sale') AS sales_customers,
  CAST(coalesce(sum(quantity) FILTER (WHERE line_type = 'sale'), 0) AS BIGINT) AS sales_quantity,
  {_r2("0 - coalesce(sum(line_amount) FILTER (WHERE line_type = 'return'), 0)")} AS returns_amount_abs,
  count(DISTINCT invoice_id) FILTER (WHERE line_type = 'return') AS returns_orders,
  {_r2("coalesce(sum(line_amount) FILTER (WHERE line_type = 'shipping'), 0)")} AS shipping_amount,
  {_r2("0 - coalesce(sum(line_amount) FILTER (WHERE line_type = 'discount'), 0)")} AS discounts_amount_abs,
  {_r2("coalesce(sum(line_amount) FILTER (WHERE line_type = 'cancelled_sale'), 0)")} AS cancelled_sales_amount,
  count(DISTINCT invoice_id) FILTER (WHERE line_type = 'cancelled_sale') AS cancelled_sales_orders,
  strftime(invoice_date, '%Y-%m') AS year_month,
  coalesce(any_value(region), 'Other') AS region,
  coalesce(country_name = 'United Kingdom', false) AS is_uk
FROM feed GROUP BY invoice_date, country_name, channel, product_category"""

DIM_CATEGORY_METRICS_SQL = f"""WITH {PRODUCT_CTES},
feed AS (
  SELECT f.*, coalesce(p.product_category, 'Other') AS product_category
  FROM fact_all f LEFT JOIN dim_product p ON p.stock_code_norm IS NOT DISTINCT FROM f.stock_code_norm
  WHERE f.line_type IN ('sale', 'return')
),
agg AS (
  SELECT product_category,
    {_r2("coalesce(sum(line_amount) FILTER (WHERE line_type = 'sale'), 0)")} AS category_revenue_total,
    {_r2("0 - coalesce(sum(line_amount) FILTER (WHERE line_type = 'return'), 0)")} AS category_returns_total,
    count(*) FILTER (WHERE line_type = 'return') AS category_returns_count
  FROM feed GROUP BY product_category
)
SELECT *, CASE WHEN category_revenue_total = 0 THEN 0.0
  ELSE {_r2('category_returns_total / category_revenue_total * 100')} END AS return_rate_pct
FROM agg"""

DIM_CUSTOMER_SQL = f"""WITH {AUDIT_CTES},
act AS (
  SELECT customer_id_norm AS customer_id,
    CAST(min(invoice_date) AS DATE) AS first_invoice_date, CAST(max(invoice_date) AS DATE) AS last_invoice_date,
    count(DISTINCT invoice) AS invoice_count, count(DISTINCT country_norm) AS country_count,
    {_r2("coalesce(sum(line_amount) FILTER (WHERE line_type = 'sale'), 0)")} AS total_revenue,
    CAST(coalesce(sum(quantity) FILTER (WHERE line_type = 'sale'), 0) AS BIGINT) AS total_quantity,
    count(DISTINCT invoice) FILTER (WHERE line_type = 'sale') AS order_count,
    CAST(max(CASE WHEN line_type = 'return' THEN 1 ELSE 0 END) AS INTEGER) AS has_returns
  FROM audited GROUP BY customer_id_norm
),
act_all AS (
  SELECT * FROM act
  UNION ALL
  SELECT 'ANONYMOUS', NULL, NULL, 0, 0, 0.0, 0, 0, 0 WHERE NOT EXISTS (SELECT 1 FROM act WHERE customer_id = 'ANONYMOUS')
),
chan AS (
  SELECT customer_id_norm AS customer_id,
    first(channel_norm ORDER BY n DESC, channel_norm) AS channel
  FROM (SELECT customer_id_norm, channel_norm, count(*) AS n FROM audited GROUP BY ALL) GROUP BY 1
),
cc AS (
  SELECT customer_id_norm, country_norm,
    count(*) FILTER (WHERE line_type = 'sale') AS n_sale,
    min(source_order) FILTER (WHERE line_type = 'sale') AS first_sale,
    count(*) AS n_all, min(source_order) AS first_all
  FROM audited WHERE customer_id IS NOT NULL AND country_norm IS NOT NULL GROUP BY ALL
),
pc AS (
  SELECT customer_id_norm AS customer_id,
    coalesce(first(country_norm ORDER BY n_sale DESC, first_sale) FILTER (WHERE n_sale > 0),
             first(country_norm ORDER BY n_all DESC, first_all)) AS primary_country
  FROM cc GROUP BY 1
),
q AS (
  SELECT quantile_cont(total_revenue, 0.25) AS q25, quantile_cont(total_revenue, 0.75) AS q75
  FROM act WHERE customer_id <> 'ANONYMOUS'
)
SELECT a.customer_id,
  CASE WHEN a.customer_id = 'ANONYMOUS' THEN 'unknown' ELSE c.channel END AS channel,
  a.first_invoice_date, a.last_invoice_date, a.invoice_count, a.country_count, a.total_revenue, a.total_quantity,
  a.order_count,
  CASE WHEN a.order_count = 0 THEN 0.0 ELSE {_r2('a.total_revenue / a.order_count')} END AS avg_order_value,
  a.customer_id = 'ANONYMOUS' AS is_anonymous_customer,
  CASE WHEN a.customer_id = 'ANONYMOUS' THEN 'Anonymous' WHEN a.total_revenue >= q.q75 THEN 'Top'
       WHEN a.total_revenue >= q.q25 THEN 'Medium' ELSE 'Low' END AS customer_tier,
  CASE WHEN a.customer_id = 'ANONYMOUS' THEN 'UNKNOWN' ELSE coalesce(p.primary_country, 'UNKNOWN') END
    AS primary_country,
  CAST(CASE WHEN a.customer_id <> 'ANONYMOUS' AND p.primary_country = 'United Kingdom' THEN 1 ELSE 0 END AS INTEGER)
    AS is_uk_customer,
  a.has_returns
FROM act_all a CROSS JOIN q
LEFT JOIN chan c ON c.customer_id = a.customer_id
LEFT JOIN pc p ON p.customer_id = a.customer_id"""

DIM_DATE_SQL = f"""WITH {AUDIT_CTES},
span AS (SELECT CAST(min(invoice_date) AS DATE) AS d0, CAST(max(invoice_date) AS DATE) AS d1 FROM audited),
days AS (SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date, d1 FROM span WHERE d0 IS NOT NULL)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
  CAST(month(date) AS INTEGER) AS month, strftime(date, '%B') AS month_name, strftime(date, '%Y-%m') AS year_month,
  CAST(date_trunc('month', date) AS DATE) AS month_start, date = last_day(date) AS is_month_end,
  d1 <> last_day(d1) AND date_trunc('month', date) = date_trunc('month', d1) AS is_last_incomplete_month
FROM days"""

# The text export typed as the raw schema, appended after the main export,
# audited as one source; line types per source.
COMBINED_EXPORT_AUDIT_SQL = f"""WITH
main_lines AS (SELECT source_order, {RAW_COLS} FROM invoice_lines),
text_parsed AS (
  SELECT line_no, invoice, stock_code, description, country, channel,
    CASE WHEN NOT isnan(TRY_CAST(quantity AS DOUBLE)) THEN TRY_CAST(quantity AS DOUBLE) END AS q,
    CASE WHEN invoice_date <> '' THEN TRY_CAST(invoice_date AS TIMESTAMP) END AS ts,
    coalesce(invoice_date <> '' AND TRY_CAST(invoice_date AS TIMESTAMP) IS NULL, false) AS bad_date,
    CASE WHEN NOT isnan(TRY_CAST(price AS DOUBLE)) THEN TRY_CAST(price AS DOUBLE) END AS p,
    CASE WHEN NOT isnan(TRY_CAST(customer_id AS DOUBLE)) THEN TRY_CAST(customer_id AS DOUBLE) END AS c,
    CASE WHEN rnd IN ('True', 'true') THEN true WHEN rnd IN ('False', 'false') THEN false END AS r,
    (rnd IS NOT NULL AND trim(rnd) <> '' AND rnd NOT IN ('True', 'true', 'False', 'false')) AS bad_rnd
  FROM invoice_export_text
),
text_typed AS (
  SELECT line_no, invoice, stock_code, description, CAST(q AS BIGINT) AS quantity, ts AS invoice_date,
    p AS price, c AS customer_id, country, channel, r AS rnd
  FROM text_parsed
  WHERE NOT coalesce(q <> floor(q), false) AND NOT bad_date AND NOT bad_rnd
),
last_main AS (SELECT coalesce(max(source_order), -1) AS last FROM main_lines),
invoice_lines AS (
  SELECT source_order, {RAW_COLS} FROM main_lines
  UNION ALL
  SELECT last + row_number() OVER (ORDER BY line_no), {RAW_COLS} FROM text_typed, last_main
),
{AUDIT_CTES}
SELECT CASE WHEN source_order > (SELECT last FROM last_main) THEN 'invoice_export_text' ELSE 'invoice_lines' END AS source,
  line_type, count(*) AS row_count, coalesce(sum(line_amount), 0) AS line_amount_sum
FROM audited GROUP BY 1, 2"""

# The audit chain over the history that a second export of some months leaves: lines of
# these months come from it, all others from the first export.
REISSUED_MONTH_AUDIT_SQL = f"""WITH
main_lines AS (SELECT source_order, {RAW_COLS} FROM invoice_lines),
last_main AS (SELECT coalesce(max(source_order), -1) AS last FROM main_lines),
months AS (SELECT DISTINCT date_trunc('month', invoice_date) AS m FROM invoice_month_reissue WHERE invoice_date IS NOT NULL),
invoice_lines AS (
  SELECT source_order, {RAW_COLS} FROM main_lines
  WHERE invoice_date IS NULL OR date_trunc('month', invoice_date) NOT IN (SELECT m FROM months)
  UNION ALL
  SELECT last + 1 + reissue_order, {RAW_COLS} FROM invoice_month_reissue, last_main
),
{AUDIT_CTES}
SELECT CASE WHEN source_order > last THEN 'reissue' ELSE 'first' END AS export,
  CASE WHEN source_order > last THEN source_order - last - 1 ELSE source_order END AS line_order,
  invoice, invoice_date, quantity, price, stock_code_norm, description_norm, country_norm, channel_norm,
  customer_id_norm, line_amount, is_business_duplicate, line_type, is_service_line, product_name_canonical
FROM audited, last_main"""

# Line types under the usual codes and with S as a discount code and M judged like a product,
# each with its own cancelled pairs.
RULE_CHANGE_IMPACT_SQL = f"""WITH {AUDIT_CTES},
both_typed AS (
  SELECT * EXCLUDE (part), first_type AS a,
    CASE WHEN is_bad_debt THEN 'bad_debt' WHEN is_shipping THEN 'shipping'
         WHEN coalesce(stock_code_norm, '') IN ('D', 'S') THEN 'discount' WHEN is_commission_fee THEN 'commission_fee'
         WHEN coalesce(stock_code_norm, '') = 'ADJUST' THEN 'manual_adjustment' WHEN is_gift_voucher THEN 'gift_voucher'
         WHEN is_test THEN 'test' WHEN is_return_candidate THEN 'return'
         WHEN coalesce(quantity > 0 AND price > 0 AND stock_code IS NOT NULL, false) THEN 'sale'
         ELSE 'unknown' END AS b
  FROM keyed
),
both_counted AS (
  SELECT *,
    count(*) FILTER (WHERE a = 'sale') OVER w AS a_sales, count(*) FILTER (WHERE a = 'return') OVER w AS a_returns,
    count(*) FILTER (WHERE b = 'sale') OVER w AS b_sales, count(*) FILTER (WHERE b = 'return') OVER w AS b_returns
  FROM both_typed
  WINDOW w AS (PARTITION BY customer_id IS NULL, customer_id_norm, m_day, stock_code_norm, m_qty, m_amt)
)
SELECT
  CASE WHEN customer_id IS NOT NULL AND a IN ('sale', 'return') AND a_sales = a_returns THEN 'cancelled_sale' ELSE a END AS current_type,
  CASE WHEN customer_id IS NOT NULL AND b IN ('sale', 'return') AND b_sales = b_returns THEN 'cancelled_sale' ELSE b END AS proposed_type,
  count(*) AS line_count, {_r2('coalesce(sum(line_amount), 0)')} AS line_amount_sum
FROM both_counted GROUP BY 1, 2"""

ORACLE_SQL: dict[str, str] = {
    "rule_change_impact": RULE_CHANGE_IMPACT_SQL,
    "reissued_month_audit": REISSUED_MONTH_AUDIT_SQL,
    "audited_lines": AUDITED_LINES_SQL,
    "line_type_summary": LINE_TYPE_SUMMARY_SQL,
    "canonical_product_names": CANONICAL_PRODUCT_NAMES_SQL,
    "product_categories": PRODUCT_CATEGORIES_SQL,
    "dim_product": DIM_PRODUCT_SQL,
    "dim_country": DIM_COUNTRY_SQL,
    "dim_customer": DIM_CUSTOMER_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_category_metrics": DIM_CATEGORY_METRICS_SQL,
    "fact_sales_lines": FACT_SALES_LINES_SQL,
    "fact_return_lines": FACT_RETURN_LINES_SQL,
    "fact_service_lines": FACT_SERVICE_LINES_SQL,
    "fact_daily_summary": FACT_DAILY_SUMMARY_SQL,
    "invoice_totals": INVOICE_TOTALS_SQL,
    "combined_export_audit": COMBINED_EXPORT_AUDIT_SQL,
}
