"""DuckDB SQL stating what each job returns, used to test the Spark jobs.

Each statement runs over the raw feed tables registered as views under their own
names (``customer_feed``, ``order_feed`` and so on) and is written as the expected
result in plain set-based SQL, independent of the Spark code.
"""

from __future__ import annotations

from starloom.schemas import CUSTOMER, FEEDS, INVENTORY, MISSING_TOKENS, ORDER, ORDER_ITEM, PRODUCT, WAREHOUSE

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_INT = "'-?[0-9]+'"
_DEC = "'-?[0-9]+(\\.[0-9]+)?'"


def _clean(c: str) -> str:
    flat = f"replace({c}, chr(10), ' ')"
    return f"CASE WHEN {flat} IN ({_TOKENS}) THEN NULL ELSE {flat} END"


def _staged_cte(spec, name: str) -> str:
    cols = list(spec.columns)
    cleaned = ", ".join(f"{_clean(c)} AS {c}" for c in cols)
    null_key = " OR ".join(f"{k} IS NULL" for k in spec.key)
    bad = [f"({c} IS NOT NULL AND NOT regexp_full_match({c}, {_INT}))" for c in spec.integers]
    bad += [f"({c} IS NOT NULL AND NOT regexp_full_match({c}, {_DEC}))" for c in spec.decimals]
    bad_sql = " OR ".join(bad) if bad else "FALSE"
    keys = ", ".join(spec.key)
    typed = []
    for c in cols:
        if c in spec.integers:
            typed.append(f"CAST({c} AS BIGINT) AS {c}")
        elif c in spec.decimals:
            typed.append(f"CAST({c} AS DOUBLE) AS {c}")
        else:
            typed.append(c)
    return f"""{name}_clean AS (SELECT {cleaned}, extracted_at, source_file FROM {spec.table}),
{name}_distinct AS (
  SELECT {", ".join(cols)}, extracted_at, min(source_file) AS source_file,
         CAST(extracted_at AS DATE) AS batch_date
  FROM {name}_clean GROUP BY ALL),
{name}_pre AS (
  SELECT *, CASE WHEN {null_key} THEN 'null_key' WHEN {bad_sql} THEN 'bad_number' END AS pre
  FROM {name}_distinct),
{name}_flag AS (
  SELECT *, coalesce(pre, CASE WHEN count(*) FILTER (WHERE pre IS NULL)
                OVER (PARTITION BY batch_date, {keys}) > 1 THEN 'conflict' END) AS reason
  FROM {name}_pre),
{name} AS (
  SELECT {", ".join(typed)}, extracted_at, batch_date FROM {name}_flag WHERE reason IS NULL)"""


STAGED = {
    "customer": _staged_cte(CUSTOMER, "sc"),
    "order": _staged_cte(ORDER, "so"),
    "order_item": _staged_cte(ORDER_ITEM, "si"),
    "product": _staged_cte(PRODUCT, "sp"),
    "inventory": _staged_cte(INVENTORY, "sv"),
}


def _parse_date(c: str) -> str:
    t = f"trim({c})"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({t}, '%m/%d/%Y') AS TIMESTAMP) END")


STAGE_CUSTOMERS_SQL = f"""WITH {STAGED['customer']}
SELECT customer_id, customer_name, customer_email, customer_phone, extracted_at FROM sc"""

STAGE_ORDERS_SQL = f"""WITH {STAGED['order']}
SELECT * EXCLUDE (batch_date) FROM so"""

STAGE_ORDER_ITEMS_SQL = f"""WITH {STAGED['order_item']}
SELECT * EXCLUDE (batch_date) FROM si"""

STAGE_PRODUCTS_SQL = f"""WITH {STAGED['product']}
SELECT * EXCLUDE (batch_date) FROM sp"""

STAGE_INVENTORY_SQL = f"""WITH {STAGED['inventory']}
SELECT * EXCLUDE (batch_date) FROM sv"""


def _quarantine_part(spec, name: str) -> str:
    key = " || '|' || ".join(spec.key)
    return (f"SELECT '{spec.table}' AS table_name, batch_date, "
            f"CASE WHEN reason <> 'null_key' THEN {key} END AS key, reason, count(*) AS rows "
            f"FROM {name}_flag WHERE reason IS NOT NULL GROUP BY ALL")


_NAMES = {"customer": "sc", "order": "so", "order_item": "si", "product": "sp",
          "inventory": "sv"}

STAGING_QUARANTINE_SQL = "WITH " + ",\n".join(STAGED.values()) + "\n" + "\nUNION ALL\n".join(
    _quarantine_part(FEEDS[f], n) for f, n in _NAMES.items())


QUARANTINE_TREND_SQL = "WITH " + ",\n".join(STAGED.values()) + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{FEEDS[f].table}' AS table_name, reason, CAST(date_trunc('month', batch_date) AS DATE) "
    f"AS month, count(*) AS rows FROM {n}_flag WHERE reason IS NOT NULL GROUP BY ALL"
    for f, n in _NAMES.items())


def _key_check_part(spec) -> str:
    cols = list(spec.columns)
    cleaned = ", ".join(f"{_clean(c)} AS {c}" for c in cols)
    null_key = " OR ".join(f"{k} IS NULL" for k in spec.key)
    key = " || '|' || ".join(spec.key)
    return f"""SELECT '{spec.table}' AS table_name, batch_date, key, reason, count(*) AS distinct_rows
FROM (SELECT DISTINCT CAST(extracted_at AS DATE) AS batch_date, {cleaned} FROM {spec.table}) d,
LATERAL (SELECT CASE WHEN {null_key} THEN NULL ELSE {key} END AS key,
                CASE WHEN {null_key} THEN 'null_key' ELSE 'conflict' END AS reason) r
GROUP BY batch_date, {", ".join(spec.key)}, key, reason
HAVING reason = 'null_key' OR count(*) > 1"""


BATCH_KEY_CHECK_SQL = "SELECT table_name, batch_date, key, reason, sum(distinct_rows)::BIGINT AS distinct_rows FROM (\n" + "\nUNION ALL\n".join(
    _key_check_part(s) for s in FEEDS.values()) + "\n) GROUP BY ALL"


def _profile_part(spec) -> str:
    parts = []
    for c in spec.columns:
        parts.append(
            f"SELECT '{spec.table}' AS table_name, '{c}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
            f"count(*) FILTER (WHERE {c} IN ({_TOKENS})) AS token_count, "
            f"count(*) FILTER (WHERE {c} LIKE ' %' OR {c} LIKE '% ') AS blank_count "
            f"FROM {spec.table}")
    return "\nUNION ALL\n".join(parts)


FEED_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_part(s) for s in FEEDS.values())

FLATTEN_NEWLINES_SQL = """SELECT replace(customer_id, chr(10), ' ') AS customer_id,
  replace(customer_name, chr(10), ' ') AS customer_name,
  replace(customer_email, chr(10), ' ') AS customer_email,
  replace(customer_phone, chr(10), ' ') AS customer_phone,
  extracted_at, replace(source_file, chr(10), ' ') AS source_file
FROM customer_feed"""

NORMALIZE_MISSING_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in ORDER.columns
) + ", extracted_at, source_file FROM order_feed"

TYPED_CSV_LOAD_SQL = f"""SELECT CAST(extracted_at AS DATE) AS batch_date,
  CASE WHEN bool_or(p IS NOT NULL AND NOT regexp_full_match(p, {_DEC})) THEN 'failed' ELSE 'loaded' END AS status,
  CASE WHEN bool_or(p IS NOT NULL AND NOT regexp_full_match(p, {_DEC})) THEN NULL ELSE count(*) END AS row_count
FROM (SELECT extracted_at, {_clean('order_total_price')} AS p FROM order_feed) GROUP BY 1"""

PARSE_DATE_SAFE_SQL = f"""SELECT raw, {_parse_date('raw')} AS parsed FROM (
  SELECT DISTINCT raw FROM (
    SELECT order_date AS raw FROM order_feed UNION ALL SELECT order_delivery_date FROM order_feed
    UNION ALL SELECT order_payment_date FROM order_feed UNION ALL SELECT order_shipping_date FROM order_feed)
  WHERE raw IS NOT NULL)"""

PARSE_DATE_STRICT_SQL = f"""SELECT column_name, raw, count(*) AS rows FROM (
  SELECT 'order_payment_date' AS column_name, {_clean('order_payment_date')} AS raw FROM order_feed
  UNION ALL SELECT 'order_shipping_date', {_clean('order_shipping_date')} FROM order_feed)
WHERE raw IS NOT NULL AND {_parse_date('raw')} IS NULL GROUP BY ALL"""

_CUSTOMER_ATTRS = "customer_name, customer_email, customer_phone"
_SAME = ("customer_name IS NOT DISTINCT FROM p_name AND customer_email IS NOT DISTINCT FROM "
         "p_email AND customer_phone IS NOT DISTINCT FROM p_phone")


def _customer_dim_cte(where: str = "TRUE") -> str:
    return f"""cs AS (SELECT customer_id, {_CUSTOMER_ATTRS}, CAST(batch_date AS TIMESTAMP) AS start_date
               FROM sc WHERE {where}),
cl AS (SELECT *, lag(customer_name) OVER w AS p_name, lag(customer_email) OVER w AS p_email,
              lag(customer_phone) OVER w AS p_phone, lag(start_date) OVER w AS p_start
       FROM cs WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)),
cv AS (SELECT customer_id, {_CUSTOMER_ATTRS}, start_date FROM cl WHERE p_start IS NULL OR NOT ({_SAME})),
cdim AS (SELECT customer_id, {_CUSTOMER_ATTRS}, start_date,
                lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date) AS end_date
         FROM cv)"""


CUSTOMER_DIM_LOAD_SQL = f"""WITH {STAGED['customer']}, {_customer_dim_cte()}
SELECT customer_id, {_CUSTOMER_ATTRS}, start_date, end_date, end_date IS NULL AS current_flag FROM cdim"""

CURRENT_ROWS_SQL = f"""WITH {STAGED['customer']}, {_customer_dim_cte()}
SELECT customer_id, {_CUSTOMER_ATTRS}, start_date FROM cdim WHERE end_date IS NULL"""

CUSTOMER_DIM_EVERY_BATCH_SQL = f"""WITH {STAGED['customer']}
SELECT customer_id, {_CUSTOMER_ATTRS}, CAST(batch_date AS TIMESTAMP) AS start_date,
  CAST(lead(batch_date) OVER (PARTITION BY customer_id ORDER BY batch_date) AS TIMESTAMP) AS end_date,
  lead(batch_date) OVER (PARTITION BY customer_id ORDER BY batch_date) IS NULL AS current_flag
FROM sc"""

CUSTOMER_DIM_OVERWRITE_CLOSED_SQL = f"""WITH {STAGED['customer']}, {_customer_dim_cte()}
SELECT customer_id,
  CASE WHEN end_date IS NULL THEN customer_name ELSE lead(customer_name) OVER w END AS customer_name,
  CASE WHEN end_date IS NULL THEN customer_email ELSE lead(customer_email) OVER w END AS customer_email,
  CASE WHEN end_date IS NULL THEN customer_phone ELSE lead(customer_phone) OVER w END AS customer_phone,
  start_date, end_date, end_date IS NULL AS current_flag
FROM cdim WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)"""

_LAST_CUSTOMER_BATCH = "(SELECT max(batch_date) FROM sc)"

SCD2_CLOSE_SQL = f"""WITH {STAGED['customer']}, {_customer_dim_cte('batch_date < ' + _LAST_CUSTOMER_BATCH)}
SELECT d.customer_id, d.customer_name, d.customer_email, d.customer_phone, d.start_date,
  CAST({_LAST_CUSTOMER_BATCH} AS TIMESTAMP) AS end_date, FALSE AS current_flag
FROM cdim d JOIN sc b ON b.customer_id = d.customer_id AND b.batch_date = {_LAST_CUSTOMER_BATCH}
WHERE d.end_date IS NULL AND NOT (d.customer_name IS NOT DISTINCT FROM b.customer_name
  AND d.customer_email IS NOT DISTINCT FROM b.customer_email
  AND d.customer_phone IS NOT DISTINCT FROM b.customer_phone)"""

SCD2_OPEN_SQL = f"""WITH {STAGED['customer']}, {_customer_dim_cte('batch_date < ' + _LAST_CUSTOMER_BATCH)}
SELECT b.customer_id, b.customer_name, b.customer_email, b.customer_phone,
  CAST(b.batch_date AS TIMESTAMP) AS start_date, CAST(NULL AS TIMESTAMP) AS end_date,
  TRUE AS current_flag, CASE WHEN d.customer_id IS NULL THEN 'new' ELSE 'changed' END AS reason
FROM sc b LEFT JOIN (SELECT * FROM cdim WHERE end_date IS NULL) d ON b.customer_id = d.customer_id
WHERE b.batch_date = {_LAST_CUSTOMER_BATCH} AND (d.customer_id IS NULL OR NOT (
  d.customer_name IS NOT DISTINCT FROM b.customer_name
  AND d.customer_email IS NOT DISTINCT FROM b.customer_email
  AND d.customer_phone IS NOT DISTINCT FROM b.customer_phone))"""


def _lookup_sql(source: str, value: str, id_col: str, sep: str) -> str:
    return f"""WITH {STAGED['order']}
SELECT sha256({source}) || '{sep}' || {source} AS {id_col}, {source} AS {value},
  CAST(min(batch_date) AS TIMESTAMP) AS start_date, CAST(NULL AS TIMESTAMP) AS end_date,
  TRUE AS current_flag
FROM so WHERE {source} IS NOT NULL GROUP BY {source}"""


PAYMENT_METHOD_DIM_SQL = _lookup_sql("order_payment_method", "payment_method", "payment_method_id", "-")
SHIPPING_METHOD_DIM_SQL = _lookup_sql("order_shipping_method", "shipping_method", "shipping_method_id", "_")
ORDER_STATUS_DIM_SQL = _lookup_sql("order_status", "status", "order_status_id", "_")
SHIPPING_STATUS_DIM_SQL = _lookup_sql("order_shipping_status", "status", "shipping_status_id", "_")

PRODUCT_DIM_LOAD_SQL = f"""WITH {STAGED['product']}
SELECT product_id, product_price FROM sp
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_date DESC) = 1"""

ORDER_ITEMS_LOAD_SQL = f"""WITH {STAGED['order_item']}
SELECT order_id, product_id, order_quantity, order_item_price FROM si
QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY batch_date DESC) = 1"""

INVENTORY_LOAD_SQL = f"""WITH {STAGED['inventory']}
SELECT inventory_id, product_id, inventory_quantity, inventory_location_id FROM sv
QUALIFY row_number() OVER (PARTITION BY inventory_id, product_id ORDER BY batch_date DESC) = 1"""

ANTI_JOIN_NEW_KEYS_SQL = f"""WITH {STAGED['order_item']}
SELECT order_id, product_id, min(batch_date) AS first_batch_date FROM si GROUP BY ALL"""

_CONFORMED_CTE = f"""{STAGED['customer']}, {STAGED['order']},
known AS (SELECT customer_id, min(batch_date) AS known_from FROM sc GROUP BY customer_id),
conf AS (
  SELECT o.order_id,
    CASE WHEN k.known_from <= o.batch_date THEN o.order_customer_id END AS customer_id,
    o.order_total_price AS total_price,
    {_parse_date('o.order_date')} AS order_date,
    {_parse_date('o.order_delivery_date')} AS delivery_date,
    sha256(o.order_payment_method) || '-' || o.order_payment_method AS payment_method_id,
    {_parse_date('o.order_payment_date')} AS payment_date,
    sha256(o.order_shipping_method) || '_' || o.order_shipping_method AS shipping_method_id,
    sha256(o.order_shipping_status) || '_' || o.order_shipping_status AS shipping_status_id,
    {_parse_date('o.order_shipping_date')} AS shipping_date,
    o.extracted_at, o.batch_date
  FROM so o LEFT JOIN known k ON k.customer_id = o.order_customer_id)"""

CONFORM_ORDERS_SQL = f"""WITH {_CONFORMED_CTE}
SELECT * EXCLUDE (batch_date) FROM conf"""

_FACT_CTE = f"""{_CONFORMED_CTE},
firsts AS (SELECT order_id, batch_date AS first_batch, order_date AS first_order_date FROM conf
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date) = 1),
latest AS (SELECT * FROM conf QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC) = 1),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY f.first_batch, f.first_order_date NULLS FIRST, f.order_id) AS VARCHAR) AS order_fact_id,
    l.order_id, l.customer_id, l.total_price, l.order_date, l.delivery_date, l.payment_method_id,
    l.payment_date, l.shipping_method_id, l.shipping_status_id, l.shipping_date,
    CAST(NULL AS VARCHAR) AS shipping_address, CAST(NULL AS VARCHAR) AS billing_address,
    CAST(NULL AS VARCHAR) AS payment_status
  FROM latest l JOIN firsts f USING (order_id))"""

ORDER_FACT_LOAD_SQL = f"""WITH {_FACT_CTE}
SELECT * FROM fact"""

ORDER_FACT_STRICT_DATES_SQL = f"""WITH {STAGED['order']}
SELECT batch_date,
  CASE WHEN bool_or((order_payment_date IS NOT NULL AND {_parse_date('order_payment_date')} IS NULL)
                 OR (order_shipping_date IS NOT NULL AND {_parse_date('order_shipping_date')} IS NULL))
       THEN 'failed' ELSE 'loaded' END AS status,
  count(DISTINCT order_id) AS orders
FROM so GROUP BY batch_date"""

_MONEY = "CAST(sum(CAST({c} AS DECIMAL(38,10))) AS DOUBLE)"

REVENUE_PER_CUSTOMER_SQL = f"""WITH {_FACT_CTE}
SELECT customer_id, {_MONEY.format(c='total_price')} AS total_revenue FROM fact GROUP BY customer_id"""

AVERAGE_ORDER_VALUE_SQL = f"""WITH {_FACT_CTE}
SELECT customer_id, {_MONEY.format(c='total_price')} / count(order_id) AS average_order_value
FROM fact GROUP BY customer_id"""

CUSTOMER_ORDER_TOTALS_SQL = f"""WITH {_FACT_CTE}, {_customer_dim_cte()},
tot AS (SELECT customer_id, {_MONEY.format(c='total_price')} AS total FROM fact
        WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT c.customer_id, c.customer_name, t.total AS average_order_value
FROM cdim c LEFT JOIN tot t USING (customer_id) WHERE c.end_date IS NULL"""

_POSITIONS_CTE = f"""{STAGED['inventory']}, {STAGED['product']},
inv AS (
  SELECT inventory_id, product_id, inventory_quantity, inventory_location_id FROM sv
  QUALIFY row_number() OVER (PARTITION BY inventory_id, product_id ORDER BY batch_date DESC) = 1),
prod AS (SELECT product_id, product_price FROM sp
         QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY batch_date DESC) = 1),
pos AS (SELECT i.inventory_location_id, i.product_id, p.product_price, i.inventory_quantity,
               i.inventory_quantity * p.product_price AS total_value
        FROM inv i JOIN prod p ON i.product_id = p.product_id)"""

INVENTORY_POSITION_VALUE_SQL = f"""WITH {_POSITIONS_CTE}
SELECT * FROM pos"""

INVENTORY_VALUE_BY_LOCATION_SQL = f"""WITH {_POSITIONS_CTE}
SELECT inventory_location_id, {_MONEY.format(c='total_value')} AS total_inventory_value
FROM pos GROUP BY inventory_location_id"""

# Every count and every price with the days it holds, joined to each batch date.
INVENTORY_VALUE_HISTORY_SQL = f"""WITH {STAGED['inventory']}, {STAGED['product']},
dates AS (SELECT CAST(extracted_at AS DATE) AS d FROM inventory_feed
          UNION SELECT CAST(extracted_at AS DATE) FROM product_feed),
stock AS (SELECT *, lead(batch_date) OVER (PARTITION BY inventory_id, product_id ORDER BY batch_date) AS until FROM sv),
price AS (SELECT *, lead(batch_date) OVER (PARTITION BY product_id ORDER BY batch_date) AS until FROM sp)
SELECT d AS batch_date, inventory_location_id,
       {_MONEY.format(c='inventory_quantity * product_price')} AS total_inventory_value
FROM dates JOIN stock s ON d >= s.batch_date AND (s.until IS NULL OR d < s.until)
JOIN price p ON p.product_id = s.product_id AND d >= p.batch_date AND (p.until IS NULL OR d < p.until)
GROUP BY d, inventory_location_id"""

CUSTOMER_RETENTION_SQL = f"""WITH {_FACT_CTE},
orders AS (SELECT customer_id, total_price, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
             CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
           FROM fact WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM orders GROUP BY cohort_month)
SELECT cohort_month, order_month, any_value(cohort_size) AS cohort_size, count(DISTINCT customer_id) AS customers,
       count(*) AS orders, {_MONEY.format(c='total_price')} AS revenue
FROM orders JOIN sizes USING (cohort_month) GROUP BY cohort_month, order_month"""

LATE_CUSTOMER_REPAIR_SQL = f"""WITH {_FACT_CTE},
named AS (SELECT order_id, order_customer_id FROM so
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC) = 1)
SELECT f.order_id, f.order_fact_id, k.customer_id, k.known_from AS known_since
FROM fact f JOIN named n ON n.order_id = f.order_id JOIN known k ON k.customer_id = n.order_customer_id
WHERE f.customer_id IS NULL"""

LOAD_TIMESTAMP_SQL = """SELECT file_id, strftime(extracted_at, '%Y-%m-%d %H:%M:%S') AS dw_created_date
FROM feed_files"""

PIPE_CSV_SINK_SQL = "SELECT * FROM customer_feed"

STAGING_REPLACE_SQL = f"""WITH {STAGED['order']}
SELECT * EXCLUDE (batch_date) FROM so WHERE batch_date = (SELECT max(CAST(extracted_at AS DATE)) FROM order_feed)"""

PARTITIONED_FACT_WRITE_SQL = f"""WITH {_FACT_CTE}
SELECT CAST(order_date AS DATE) AS order_day, count(*) AS rows FROM fact GROUP BY 1"""


def _count(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})"


WAREHOUSE_HISTORY_LOAD_SQL = "\nUNION ALL\n".join([
    _count("customer_dim", CUSTOMER_DIM_LOAD_SQL),
    _count("payment_method_dim", PAYMENT_METHOD_DIM_SQL),
    _count("shipping_method_dim", SHIPPING_METHOD_DIM_SQL),
    _count("order_status_dim", ORDER_STATUS_DIM_SQL),
    _count("shipping_status_dim", SHIPPING_STATUS_DIM_SQL),
    _count("product_dim", PRODUCT_DIM_LOAD_SQL),
    _count("order_fact", ORDER_FACT_LOAD_SQL),
    _count("order_items_fact", ORDER_ITEMS_LOAD_SQL),
    _count("inventory_fact", INVENTORY_LOAD_SQL),
])

_LAST_ORDER_BATCH = "(SELECT max(batch_date) FROM conf)"

ORDER_FACT_UPDATE_SQL = f"""WITH {_FACT_CTE}
SELECT * FROM fact
WHERE order_id IN (SELECT order_id FROM conf WHERE batch_date = {_LAST_ORDER_BATCH})
  AND order_id IN (SELECT order_id FROM conf WHERE batch_date < {_LAST_ORDER_BATCH})"""

ORDER_FACT_INSERT_SQL = f"""WITH {_FACT_CTE}
SELECT * FROM fact
WHERE order_id IN (SELECT order_id FROM conf WHERE batch_date = {_LAST_ORDER_BATCH})
  AND order_id NOT IN (SELECT order_id FROM conf WHERE batch_date < {_LAST_ORDER_BATCH})"""

AFFECTED_ORDER_DAYS_SQL = f"""WITH {_CONFORMED_CTE},
before AS (SELECT order_id, order_date FROM conf WHERE batch_date < {_LAST_ORDER_BATCH}
           QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC) = 1),
after AS (SELECT order_id, order_date FROM conf
          QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC) = 1),
ids AS (SELECT DISTINCT order_id FROM conf WHERE batch_date = {_LAST_ORDER_BATCH}),
touched AS (SELECT CAST(order_date AS DATE) AS order_day FROM before WHERE order_id IN (SELECT order_id FROM ids)
            UNION SELECT CAST(order_date AS DATE) FROM after WHERE order_id IN (SELECT order_id FROM ids)),
counts AS (SELECT CAST(order_date AS DATE) AS order_day, count(*) AS n FROM after GROUP BY 1)
SELECT t.order_day, coalesce(c.n, 0) AS rows_after
FROM touched t LEFT JOIN counts c ON t.order_day IS NOT DISTINCT FROM c.order_day"""

_STRICT_FAILED = f"""(SELECT batch_date FROM so GROUP BY batch_date
  HAVING bool_or((order_payment_date IS NOT NULL AND {_parse_date('order_payment_date')} IS NULL)
              OR (order_shipping_date IS NOT NULL AND {_parse_date('order_shipping_date')} IS NULL)))"""

ORDER_FACT_STRICT_SQL = "WITH " + _FACT_CTE.replace(
    "FROM so o LEFT JOIN known k",
    f"FROM (SELECT * FROM so WHERE batch_date NOT IN {_STRICT_FAILED}) o LEFT JOIN known k",
) + "\nSELECT * FROM fact"

MONTHLY_ORDER_REPORT_SQL = f"""WITH {_FACT_CTE}
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month, p.name AS payment_method,
  s.name AS shipping_method, count(*) AS orders, {_MONEY.format(c='f.total_price')} AS total_revenue,
  avg(date_diff('day', f.order_date, f.delivery_date)) AS average_delivery_days
FROM fact f
LEFT JOIN (SELECT DISTINCT order_payment_method AS name FROM so) p
  ON f.payment_method_id = sha256(p.name) || '-' || p.name
LEFT JOIN (SELECT DISTINCT order_shipping_method AS name FROM so) s
  ON f.shipping_method_id = sha256(s.name) || '_' || s.name
GROUP BY 1, 2, 3"""

_ORDER_LINES_CTE = f"""{STAGED['order_item']},
lines AS (SELECT order_id, product_id, order_quantity, order_item_price FROM si
          QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY batch_date DESC) = 1)"""

PRODUCT_SALES_BY_MONTH_SQL = f"""WITH {_FACT_CTE}, {_ORDER_LINES_CTE}
SELECT l.product_id, CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
  CAST(sum(l.order_quantity) AS BIGINT) AS units,
  {_MONEY.format(c='l.order_quantity * l.order_item_price')} AS revenue
FROM lines l LEFT JOIN fact f USING (order_id) GROUP BY 1, 2"""

ORDER_CUSTOMER_VERSION_SQL = f"""WITH {_FACT_CTE}, {_customer_dim_cte()}
SELECT f.order_id, f.customer_id, f.order_date, c.customer_name, c.customer_email,
  c.customer_phone, c.start_date AS version_start
FROM fact f LEFT JOIN cdim c ON c.customer_id = f.customer_id AND c.start_date <= f.order_date
  AND (c.end_date IS NULL OR c.end_date > f.order_date)"""

MISSING_REFERENCES_SQL = f"""WITH {_FACT_CTE}, {_ORDER_LINES_CTE}, {_POSITIONS_CTE}
SELECT 'order_items_fact' AS fact_table, 'order_id' AS column_name, order_id AS value, count(*) AS rows
FROM lines l WHERE NOT EXISTS (FROM fact f WHERE f.order_id = l.order_id) GROUP BY order_id
UNION ALL
SELECT 'order_items_fact', 'product_id', product_id, count(*)
FROM lines l WHERE NOT EXISTS (FROM prod p WHERE p.product_id = l.product_id) GROUP BY product_id
UNION ALL
SELECT 'inventory_fact', 'product_id', product_id, count(*)
FROM inv i WHERE NOT EXISTS (FROM prod p WHERE p.product_id = i.product_id) GROUP BY product_id
UNION ALL
SELECT 'order_fact', 'customer_id', o.order_customer_id, count(*)
FROM fact f JOIN (SELECT order_id, order_customer_id FROM so
                  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY batch_date DESC) = 1) o
  USING (order_id)
WHERE f.customer_id IS NULL AND o.order_customer_id IS NOT NULL GROUP BY o.order_customer_id"""

_FACT_VALUES = ("customer_id, total_price, order_date, delivery_date, payment_method_id, payment_date, "
                "shipping_method_id, shipping_status_id, shipping_date, order_status_id")

ORDER_FACT_HISTORY_SQL = f"""WITH {_FACT_CTE},
states AS (SELECT c.*, sha256(o.order_status) || '_' || o.order_status AS order_status_id
           FROM conf c JOIN so o USING (order_id, batch_date)),
marked AS (SELECT *, row({_FACT_VALUES}) AS now, lag(row({_FACT_VALUES})) OVER w AS past,
                  lag(batch_date) OVER w AS past_date
           FROM states WINDOW w AS (PARTITION BY order_id ORDER BY batch_date))
SELECT f.order_fact_id, m.order_id, m.customer_id, m.total_price, m.order_date, m.delivery_date,
  m.payment_method_id, m.payment_date, m.shipping_method_id, m.shipping_status_id, m.shipping_date,
  f.shipping_address, f.billing_address, f.payment_status, m.order_status_id,
  m.batch_date AS valid_from,
  lead(m.batch_date) OVER (PARTITION BY m.order_id ORDER BY m.batch_date) AS valid_to
FROM marked m JOIN fact f USING (order_id)
WHERE m.past_date IS NULL OR m.now IS DISTINCT FROM m.past"""

# Each state of an order counts for its customer from its batch until the next one; the sums
# before and after a batch are taken over the states in force then.
REVENUE_CHANGE_LOG_SQL = f"""WITH {_CONFORMED_CTE},
states AS (SELECT order_id, customer_id, total_price, batch_date AS since,
                  lead(batch_date) OVER w AS till, lag(batch_date) OVER w AS past,
                  row(customer_id, total_price) IS DISTINCT FROM lag(row(customer_id, total_price)) OVER w AS new,
                  row(customer_id, total_price) IS DISTINCT FROM lead(row(customer_id, total_price)) OVER w AS ends
           FROM conf WINDOW w AS (PARTITION BY order_id ORDER BY batch_date)),
touched AS (SELECT since AS batch_date, customer_id FROM states WHERE past IS NULL OR new
            UNION SELECT till, customer_id FROM states WHERE till IS NOT NULL AND ends)
SELECT t.batch_date, t.customer_id,
  count(*) FILTER (s.since < t.batch_date) AS orders_before,
  count(*) FILTER (s.since <= t.batch_date AND (s.till IS NULL OR s.till > t.batch_date)) AS orders_after,
  CAST(sum(CAST(s.total_price AS DECIMAL(38,10))) FILTER (s.since < t.batch_date) AS DOUBLE) AS revenue_before,
  CAST(sum(CAST(s.total_price AS DECIMAL(38,10))) FILTER (
    s.since <= t.batch_date AND (s.till IS NULL OR s.till > t.batch_date)) AS DOUBLE) AS revenue_after
FROM touched t JOIN states s ON t.customer_id IS NOT DISTINCT FROM s.customer_id
  AND s.since <= t.batch_date AND (s.till IS NULL OR s.till >= t.batch_date)
GROUP BY ALL"""



def _columns_of(table: str, sql: str) -> str:
    """Each column of a table with its type and how many rows and NULLs it has."""
    fields = WAREHOUSE[table].fields
    nulls = ", ".join(f"count(*) - count({f.name})" for f in fields)
    return f"""SELECT '{table}' AS table_name, unnest({[f.name for f in fields]}) AS column_name,
  unnest({list(range(1, len(fields) + 1))}) AS position, unnest({[f.dataType.simpleString() for f in fields]}) AS data_type,
  n AS row_count, unnest(nulls) AS null_count
FROM (SELECT count(*) AS n, [{nulls}] AS nulls FROM ({sql}))"""


WAREHOUSE_TABLES_SQL = "\nUNION ALL\n".join([
    _columns_of("customer_dim", CUSTOMER_DIM_LOAD_SQL), _columns_of("payment_method_dim", PAYMENT_METHOD_DIM_SQL),
    _columns_of("shipping_method_dim", SHIPPING_METHOD_DIM_SQL), _columns_of("order_status_dim", ORDER_STATUS_DIM_SQL),
    _columns_of("shipping_status_dim", SHIPPING_STATUS_DIM_SQL), _columns_of("product_dim", PRODUCT_DIM_LOAD_SQL),
    _columns_of("order_fact", ORDER_FACT_LOAD_SQL), _columns_of("order_items_fact", ORDER_ITEMS_LOAD_SQL),
    _columns_of("inventory_fact", INVENTORY_LOAD_SQL)])

# Query name -> SQL for the jobs above.
ORACLE_SQL = {
    "stage_customers": STAGE_CUSTOMERS_SQL,
    "stage_orders": STAGE_ORDERS_SQL,
    "stage_order_items": STAGE_ORDER_ITEMS_SQL,
    "stage_products": STAGE_PRODUCTS_SQL,
    "stage_inventory": STAGE_INVENTORY_SQL,
    "staging_quarantine": STAGING_QUARANTINE_SQL,
    "quarantine_trend": QUARANTINE_TREND_SQL,
    "batch_key_check": BATCH_KEY_CHECK_SQL,
    "feed_quality_profile": FEED_QUALITY_PROFILE_SQL,
    "flatten_newlines": FLATTEN_NEWLINES_SQL,
    "normalize_missing": NORMALIZE_MISSING_SQL,
    "typed_csv_load": TYPED_CSV_LOAD_SQL,
    "parse_date_safe": PARSE_DATE_SAFE_SQL,
    "parse_date_strict": PARSE_DATE_STRICT_SQL,
    "customer_dim_load": CUSTOMER_DIM_LOAD_SQL,
    "current_rows": CURRENT_ROWS_SQL,
    "customer_dim_every_batch": CUSTOMER_DIM_EVERY_BATCH_SQL,
    "customer_dim_overwrite_closed": CUSTOMER_DIM_OVERWRITE_CLOSED_SQL,
    "scd2_close": SCD2_CLOSE_SQL,
    "scd2_open": SCD2_OPEN_SQL,
    "payment_method_dim": PAYMENT_METHOD_DIM_SQL,
    "shipping_method_dim": SHIPPING_METHOD_DIM_SQL,
    "order_status_dim": ORDER_STATUS_DIM_SQL,
    "shipping_status_dim": SHIPPING_STATUS_DIM_SQL,
    "product_dim_load": PRODUCT_DIM_LOAD_SQL,
    "order_items_load": ORDER_ITEMS_LOAD_SQL,
    "inventory_load": INVENTORY_LOAD_SQL,
    "anti_join_new_keys": ANTI_JOIN_NEW_KEYS_SQL,
    "conform_orders": CONFORM_ORDERS_SQL,
    "order_fact_load": ORDER_FACT_LOAD_SQL,
    "order_fact_strict_dates": ORDER_FACT_STRICT_DATES_SQL,
    "order_fact_strict": ORDER_FACT_STRICT_SQL,
    "revenue_per_customer": REVENUE_PER_CUSTOMER_SQL,
    "average_order_value": AVERAGE_ORDER_VALUE_SQL,
    "customer_order_totals": CUSTOMER_ORDER_TOTALS_SQL,
    "inventory_position_value": INVENTORY_POSITION_VALUE_SQL,
    "inventory_value_by_location": INVENTORY_VALUE_BY_LOCATION_SQL,
    "inventory_value_history": INVENTORY_VALUE_HISTORY_SQL,
    "customer_retention": CUSTOMER_RETENTION_SQL,
    "late_customer_repair": LATE_CUSTOMER_REPAIR_SQL,
    "monthly_order_report": MONTHLY_ORDER_REPORT_SQL,
    "product_sales_by_month": PRODUCT_SALES_BY_MONTH_SQL,
    "order_customer_version": ORDER_CUSTOMER_VERSION_SQL,
    "missing_references": MISSING_REFERENCES_SQL,
    "order_fact_history": ORDER_FACT_HISTORY_SQL,
    "revenue_change_log": REVENUE_CHANGE_LOG_SQL,
    "warehouse_tables": WAREHOUSE_TABLES_SQL,
    "load_timestamp": LOAD_TIMESTAMP_SQL,
    "pipe_csv_sink": PIPE_CSV_SINK_SQL,
    "staging_replace": STAGING_REPLACE_SQL,
    "partitioned_fact_write": PARTITIONED_FACT_WRITE_SQL,
    "order_fact_update": ORDER_FACT_UPDATE_SQL,
    "order_fact_insert": ORDER_FACT_INSERT_SQL,
    "affected_order_days": AFFECTED_ORDER_DAYS_SQL,
    "warehouse_load": WAREHOUSE_HISTORY_LOAD_SQL,
    "warehouse_history_load": WAREHOUSE_HISTORY_LOAD_SQL,
    "order_fact_stream_upsert": ORDER_FACT_LOAD_SQL,
    "customer_dim_stream_scd2": CUSTOMER_DIM_LOAD_SQL,
    "inventory_stream_latest": INVENTORY_LOAD_SQL,
    "order_items_stream_upsert": ORDER_ITEMS_LOAD_SQL,
}
