"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each constant computes what the Spark query of the same name returns, over
the raw tables registered as views under their own names.  Tests run both and
compare.  Remaining ties of a version rule are broken by the same columns, in
the same order, as the Spark operator, so the chosen rows agree.
"""

from __future__ import annotations


def _date(c: str) -> str:
    """The order-date parse rule on text column ``c``."""
    return (
        f"COALESCE("
        f"CASE WHEN regexp_full_match({c}, '\\d{{2}}-\\d{{2}}-\\d{{4}}') THEN try_strptime({c}, '%d-%m-%Y')::DATE END, "
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN try_strptime({c}, '%Y-%m-%d')::DATE END, "
        f"CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}( ([01]?\\d|2[0-3]):[0-5]?\\d(:[0-5]?\\d(\\.\\d{{1,9}})?)?)?') "
        f"THEN try_strptime(regexp_extract({c}, '^(\\d{{4}}-\\d{{1,2}}-\\d{{1,2}})', 1), '%Y-%m-%d')::DATE END)")


PARSED_LINES = f"""parsed AS (
  SELECT * REPLACE ({_date('order_date')} AS order_date,
                    {_date('expected_delivery_date')} AS expected_delivery_date,
                    {_date('actual_delivery_date')} AS actual_delivery_date)
  FROM order_lines)"""

# Remaining ties of the first version rule, in the order the Spark operator uses.
CURRENT_TIES = """customerid ASC NULLS FIRST, expected_delivery_date ASC NULLS FIRST,
             actual_delivery_date ASC NULLS FIRST, sales_quantity ASC NULLS FIRST,
             accurate_order ASC NULLS FIRST, return_flag ASC NULLS FIRST, on_time_delivery ASC NULLS FIRST,
             mode_of_shipping ASC NULLS FIRST, shipping_cost ASC NULLS FIRST,
             customer_segment ASC NULLS FIRST"""

def _current(where: str = "TRUE", two_keys: bool = False) -> str:
    """Parsed order lines and their current versions (``cur``), optionally over a slice."""
    if two_keys:
        order = ("order_date DESC NULLS LAST, actual_delivery_date DESC NULLS LAST, loaded_at DESC NULLS LAST, "
                 "customerid ASC NULLS FIRST, expected_delivery_date ASC NULLS FIRST, sales_quantity ASC NULLS FIRST, "
                 "accurate_order ASC NULLS FIRST, return_flag ASC NULLS FIRST, on_time_delivery ASC NULLS FIRST, "
                 "mode_of_shipping ASC NULLS FIRST, shipping_cost ASC NULLS FIRST, final_price ASC NULLS FIRST, "
                 "customer_segment ASC NULLS FIRST")
    else:
        order = f"order_date DESC NULLS LAST, loaded_at DESC NULLS LAST, final_price DESC NULLS LAST, {CURRENT_TIES}"
    return f"""{PARSED_LINES},
cur AS (
  SELECT sales_order_no, productid, supplierid, customerid, order_date, expected_delivery_date,
         actual_delivery_date, sales_quantity, accurate_order, return_flag, on_time_delivery,
         mode_of_shipping, shipping_cost, final_price, customer_segment, loaded_at
  FROM parsed WHERE {where}
  QUALIFY row_number() OVER (PARTITION BY sales_order_no, productid, supplierid ORDER BY {order}) = 1)"""


CURRENT = f"""{PARSED_LINES},
cur AS (
  SELECT sales_order_no, productid, supplierid, customerid, order_date, expected_delivery_date,
         actual_delivery_date, sales_quantity, accurate_order, return_flag, on_time_delivery,
         mode_of_shipping, shipping_cost, final_price, customer_segment, loaded_at
  FROM parsed
  QUALIFY row_number() OVER (PARTITION BY sales_order_no, productid, supplierid
    ORDER BY order_date DESC NULLS LAST, loaded_at DESC NULLS LAST, final_price DESC NULLS LAST,
             {CURRENT_TIES}) = 1)"""

DIMENSIONS = f"""inv AS (
  SELECT product_id, supplier_id, inventory_units, in_out_stock, no_of_days_out_of_stock,
         inventory_service_costs, inventory_risk_costs, storage_cost, inventory_carrying_cost,
         {_date('inventory_update_date')} AS inventory_update_date
  FROM inventory_snapshots
  QUALIFY row_number() OVER (PARTITION BY product_id, supplier_id
    ORDER BY {_date('inventory_update_date')} DESC NULLS LAST, inventory_units DESC NULLS LAST,
             inventory_carrying_cost DESC NULLS LAST, in_out_stock ASC NULLS FIRST,
             no_of_days_out_of_stock ASC NULLS FIRST, inventory_service_costs ASC NULLS FIRST,
             inventory_risk_costs ASC NULLS FIRST, storage_cost ASC NULLS FIRST) = 1),
prod AS (
  SELECT product_id, product_name, product_component, category, unit_price,
         {_date('eol_date')} AS eol_date, supplier_id
  FROM product_master
  QUALIFY row_number() OVER (PARTITION BY product_id
    ORDER BY {_date('eol_date')} DESC NULLS LAST, unit_price DESC NULLS LAST,
             product_name ASC NULLS FIRST, product_component ASC NULLS FIRST,
             category ASC NULLS FIRST, supplier_id ASC NULLS FIRST) = 1),
sup AS (
  SELECT supplier_id, supplier_name, supplier_city, state, country, risk,
         road_transport_cost, sea_transport_cost, air_transport_cost
  FROM supplier_master
  QUALIFY row_number() OVER (PARTITION BY supplier_id
    ORDER BY supplier_name ASC NULLS LAST, supplier_city ASC NULLS FIRST, state ASC NULLS FIRST,
             country ASC NULLS FIRST, risk ASC NULLS FIRST, road_transport_cost ASC NULLS FIRST,
             sea_transport_cost ASC NULLS FIRST, air_transport_cost ASC NULLS FIRST) = 1),
cust AS (
  SELECT customerid, customer_name, customer_city, customer_state, customer_country, region, customer_type
  FROM customer_master
  QUALIFY row_number() OVER (PARTITION BY customerid
    ORDER BY customer_name ASC NULLS LAST, customer_city ASC NULLS FIRST, customer_state ASC NULLS FIRST,
             customer_country ASC NULLS FIRST, region ASC NULLS FIRST, customer_type ASC NULLS FIRST) = 1)"""

def _enriched(current: str) -> str:
    return ENRICHED_TEMPLATE.replace("@CURRENT@", current)


ENRICHED_TEMPLATE = """WITH @CURRENT@,
""" + DIMENSIONS + """,
enr AS (
  SELECT c.*, inv.inventory_units, inv.no_of_days_out_of_stock, inv.inventory_service_costs,
         inv.storage_cost, inv.in_out_stock, inv.inventory_update_date,
         prod.product_name, prod.category, prod.unit_price, sup.supplier_name, sup.country AS supplier_country,
         sup.road_transport_cost, sup.sea_transport_cost, sup.air_transport_cost,
         cust.customer_name, cust.region
  FROM cur c
  LEFT JOIN inv ON c.productid = inv.product_id AND c.supplierid = inv.supplier_id
  LEFT JOIN prod ON c.productid = prod.product_id
  LEFT JOIN sup ON c.supplierid = sup.supplier_id
  LEFT JOIN cust ON c.customerid = cust.customerid),
kpi AS (
  SELECT *,
    CASE WHEN upper(mode_of_shipping) = 'AIR' THEN COALESCE(air_transport_cost, 0)
         WHEN upper(mode_of_shipping) = 'SEA' THEN COALESCE(sea_transport_cost, 0)
         WHEN upper(mode_of_shipping) = 'ROAD' THEN COALESCE(road_transport_cost, 0)
         ELSE 0 END::DOUBLE AS sf_cost,
    CASE WHEN upper(mode_of_shipping) = 'AIR' THEN COALESCE(air_transport_cost, 0)
         WHEN upper(mode_of_shipping) = 'SEA' THEN COALESCE(sea_transport_cost, 0)
         WHEN upper(mode_of_shipping) = 'ROAD' THEN COALESCE(road_transport_cost, 0)
         ELSE COALESCE(road_transport_cost, sea_transport_cost, air_transport_cost, 0) END::DOUBLE AS sf_fallback,
    CASE WHEN mode_of_shipping IS NULL THEN 1.0
         WHEN upper(mode_of_shipping) IN ('AIR', 'AIR FREIGHT') THEN 5.0
         WHEN upper(mode_of_shipping) IN ('SEA', 'SEA FREIGHT', 'OCEAN') THEN 2.0
         WHEN upper(mode_of_shipping) IN ('ROAD', 'GROUND', 'TRUCK') THEN 1.5
         WHEN upper(mode_of_shipping) = 'RAIL' THEN 1.2 ELSE 1.0 END::DOUBLE AS sf_constant,
    CASE WHEN on_time_delivery IS TRUE AND accurate_order IS TRUE THEN 1 ELSE 0 END::INT AS otif_flag,
    (COALESCE(unit_price, 0) + COALESCE(shipping_cost, 0) + COALESCE(inventory_service_costs, 0)
      + COALESCE(storage_cost, 0))::DOUBLE AS landed_cost_per_unit,
    CASE WHEN sales_quantity <> 0 THEN COALESCE(inventory_units, 0)::DOUBLE / sales_quantity END AS dsi_estimate,
    CASE WHEN sales_quantity <> 0 THEN (CASE WHEN return_flag IS TRUE THEN 1 ELSE 0 END)::DOUBLE / sales_quantity END
      AS return_to_sales_ratio,
    CASE WHEN sales_quantity <> 0 THEN COALESCE(shipping_cost, 0)::DOUBLE / sales_quantity END AS last_mile_efficiency,
    CASE WHEN sales_quantity <> 0 THEN COALESCE(no_of_days_out_of_stock, 0)::DOUBLE / sales_quantity END
      AS stockout_risk_score,
    date_diff('day', order_date, actual_delivery_date)::INT AS order_to_cash_cycle_days,
    date_diff('day', expected_delivery_date, actual_delivery_date)::INT AS carrier_lead_time_variance,
    CASE WHEN unit_price IS NOT NULL AND inventory_units IS NOT NULL AND unit_price <> 0 AND inventory_units <> 0
         THEN ((COALESCE(final_price, 0) - COALESCE(unit_price, 0)) * COALESCE(sales_quantity, 0))
              / (unit_price * inventory_units::DOUBLE) END AS gmroi,
    CASE WHEN sales_quantity <> 0 THEN inventory_units::DOUBLE / sales_quantity END AS dsi_estimate_null,
    CASE WHEN sales_quantity <> 0 THEN no_of_days_out_of_stock::DOUBLE / sales_quantity END AS stockout_risk_null,
    (CASE WHEN return_flag IS TRUE THEN 1 ELSE 0 END)::INT AS return_indicator
  FROM enr),
kpis AS (
  SELECT *, sales_quantity * sf_cost AS carbon_footprint_est,
         COALESCE(sales_quantity, 0) * sf_fallback AS carbon_fallback_zero,
         COALESCE(sales_quantity, 0) * sf_constant AS carbon_constant_zero
  FROM kpi)"""

ENRICHED = _enriched(CURRENT)


GRAIN = "sales_order_no, productid, supplierid"

PARSE_ORDER_DATES = f"""WITH {PARSED_LINES}
SELECT {GRAIN}, loaded_at, order_date, expected_delivery_date, actual_delivery_date FROM parsed"""

ORDER_LATEST_VERSION = f"WITH {CURRENT}\nSELECT * FROM cur"

ORDER_LATEST_TWO_KEYS = f"""WITH {PARSED_LINES}
SELECT {GRAIN}, order_date, actual_delivery_date, sales_quantity, loaded_at FROM parsed
QUALIFY row_number() OVER (PARTITION BY {GRAIN}
  ORDER BY order_date DESC NULLS LAST, actual_delivery_date DESC NULLS LAST, loaded_at DESC NULLS LAST,
           customerid ASC NULLS FIRST, expected_delivery_date ASC NULLS FIRST, sales_quantity ASC NULLS FIRST,
           accurate_order ASC NULLS FIRST, return_flag ASC NULLS FIRST, on_time_delivery ASC NULLS FIRST,
           mode_of_shipping ASC NULLS FIRST, shipping_cost ASC NULLS FIRST, final_price ASC NULLS FIRST,
           customer_segment ASC NULLS FIRST) = 1"""

INVENTORY_LATEST = f"WITH {DIMENSIONS}\nSELECT * FROM inv"
PRODUCT_LATEST_BY_EOL = f"WITH {DIMENSIONS}\nSELECT * FROM prod"
SUPPLIER_DEDUP = f"WITH {DIMENSIONS}\nSELECT * FROM sup"
CUSTOMER_DEDUP = f"WITH {DIMENSIONS}\nSELECT * FROM cust"

ORDERS_ENRICHED = f"""{ENRICHED}
SELECT {GRAIN}, customerid, customer_name, product_name, unit_price, supplier_name, inventory_units,
       inventory_update_date, order_date FROM enr"""

SHIP_FACTOR_SUPPLIER_COST = f"{ENRICHED}\nSELECT {GRAIN}, mode_of_shipping, sf_cost AS shipping_factor FROM kpis"
SHIP_FACTOR_FALLBACK = f"{ENRICHED}\nSELECT {GRAIN}, mode_of_shipping, sf_fallback AS shipping_factor FROM kpis"
SHIP_FACTOR_CONSTANT = f"{ENRICHED}\nSELECT {GRAIN}, mode_of_shipping, sf_constant AS shipping_factor FROM kpis"

ORDER_KPIS = f"""{ENRICHED}
SELECT {GRAIN}, otif_flag, landed_cost_per_unit, dsi_estimate, return_to_sales_ratio, last_mile_efficiency,
       stockout_risk_score, carbon_footprint_est, order_to_cash_cycle_days, carrier_lead_time_variance
FROM kpis"""

ORDER_KPIS_NULL_VARIANTS = f"""{ENRICHED}
SELECT {GRAIN}, dsi_estimate_null, stockout_risk_null, carbon_fallback_zero, carbon_constant_zero,
       return_indicator FROM kpis"""

GMROI = f"{ENRICHED}\nSELECT {GRAIN}, gmroi FROM kpis"

MODE_KEY = "CASE WHEN upper(trim(mode_of_shipping)) IS NULL OR upper(trim(mode_of_shipping)) = '' THEN 'UNKNOWN' " \
           "ELSE upper(trim(mode_of_shipping)) END"

SUPPLIER_OTIF_MONTHLY = f"""WITH {CURRENT}
SELECT supplierid, date_trunc('month', order_date)::DATE AS month, count(*) AS lines,
       avg(CASE WHEN on_time_delivery IS TRUE AND accurate_order IS TRUE THEN 1.0 ELSE 0.0 END) AS otif_rate,
       avg(on_time_delivery::INT) AS on_time_rate, avg(return_flag::INT) AS return_rate
FROM cur WHERE supplierid IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL"""

LATE_DELIVERY_BY_MODE = f"""WITH {CURRENT}
SELECT {MODE_KEY} AS mode, count(*) AS lines,
       count(date_diff('day', expected_delivery_date, actual_delivery_date)) AS dated_lines,
       count_if(actual_delivery_date > expected_delivery_date) AS late_lines,
       avg(date_diff('day', expected_delivery_date, actual_delivery_date)) AS avg_delay_days
FROM cur GROUP BY ALL"""

CUSTOMER_SEGMENT_SALES = f"""WITH {CURRENT},
{DIMENSIONS}
SELECT c.customer_segment, cust.region, count(*) AS lines,
       COALESCE(sum(c.sales_quantity * c.final_price), 0)::DOUBLE AS sales
FROM cur c LEFT JOIN cust ON c.customerid = cust.customerid GROUP BY ALL"""

INVENTORY_STOCKOUT_EXPOSURE = f"""WITH {CURRENT},
{DIMENSIONS},
demand AS (SELECT productid, supplierid, count(*) AS n, sum(sales_quantity) AS q FROM cur GROUP BY ALL)
SELECT i.product_id, i.supplier_id, COALESCE(d.n, 0)::BIGINT AS order_lines, COALESCE(d.q, 0)::BIGINT AS demand,
       i.no_of_days_out_of_stock AS days_out
FROM inv i LEFT JOIN demand d ON i.product_id = d.productid AND i.supplier_id = d.supplierid
WHERE i.inventory_units = 0 OR upper(trim(i.in_out_stock)) = 'OUT OF STOCK'"""

EOL_ORDER_EXPOSURE = f"""WITH {CURRENT},
{DIMENSIONS}
SELECT c.sales_order_no, c.productid, c.supplierid, c.order_date, p.eol_date,
       date_diff('day', p.eol_date, c.order_date)::INT AS days_past_eol
FROM cur c JOIN prod p ON c.productid = p.product_id
WHERE c.order_date IS NOT NULL AND p.eol_date IS NOT NULL AND c.order_date > p.eol_date"""

LATE_ARRIVAL_REPORT = f"""WITH {PARSED_LINES},
late AS (SELECT * FROM parsed WHERE order_date IS NOT NULL
         AND loaded_at > order_date::TIMESTAMP + INTERVAL 30 DAY),
g AS (SELECT date_trunc('month', loaded_at)::DATE AS month, {GRAIN}, count(*) AS n FROM late GROUP BY ALL)
SELECT month, sum(n)::BIGINT AS late_rows, count(*) AS late_grains FROM g GROUP BY month"""

VERSION_CHURN = f"""WITH d AS (SELECT DISTINCT * FROM order_lines)
SELECT {GRAIN}, count(*) AS versions, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       (count(DISTINCT sales_quantity) + max(CASE WHEN sales_quantity IS NULL THEN 1 ELSE 0 END)) > 1
         AS quantity_changed
FROM d GROUP BY ALL HAVING count(*) >= 2"""

LANDED_COST_BY_SUPPLIER_COUNTRY = f"""{ENRICHED}
SELECT supplier_country AS country, count(*) AS lines, avg(landed_cost_per_unit) AS avg_landed_cost_per_unit
FROM kpis GROUP BY ALL"""

TOP_PRODUCTS_MONTHLY = f"""WITH {CURRENT},
s AS (SELECT date_trunc('month', order_date)::DATE AS month, productid, sum(sales_quantity * final_price) AS sales
      FROM cur WHERE productid IS NOT NULL AND order_date IS NOT NULL AND sales_quantity IS NOT NULL
        AND final_price IS NOT NULL GROUP BY ALL)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY sales DESC, productid ASC)::INT AS rank,
       productid, sales
FROM s QUALIFY rank <= 10"""

SUPPLIER_SCORECARD = f"""{ENRICHED}
SELECT supplierid, any_value(supplier_name) AS supplier_name, count(*) AS lines,
       avg(otif_flag) AS otif_rate, avg(order_to_cash_cycle_days) AS avg_cycle_days,
       avg(carrier_lead_time_variance) AS avg_lead_variance,
       CASE WHEN sum(sales_quantity) <> 0 THEN sum(return_indicator)::DOUBLE / sum(sales_quantity) END AS return_ratio,
       COALESCE(sum(carbon_footprint_est), 0)::DOUBLE AS total_carbon
FROM kpis WHERE supplierid IS NOT NULL GROUP BY supplierid"""

# ----------------------------------------------------------------- quality

_KEYS = {"order_lines": ["sales_order_no", "productid", "supplierid"],
         "inventory_snapshots": ["product_id", "supplier_id"], "product_master": ["product_id"],
         "supplier_master": ["supplier_id"], "customer_master": ["customerid"]}


def _key_text(keys):
    return "concat_ws('|', " + ", ".join(f"COALESCE({k}, '')" for k in keys) + ")"


DQ_DUPLICATE_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, {_key_text(k)} AS key_value, count(*) AS row_count FROM {t} "
    f"GROUP BY {', '.join(k)} HAVING count(*) > 1" for t, k in _KEYS.items())

DQ_NULL_KEYS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS total_rows, "
    f"count_if({' OR '.join(f'{c} IS NULL' for c in k)}) AS null_key_rows FROM {t}" for t, k in _KEYS.items())

DQ_EXACT_DUPLICATES = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows"
    for t in ["order_lines", "inventory_snapshots", "product_master", "supplier_master", "customer_master",
              "api_payloads"])


def _orphans(name, key, master, mkey):
    return (f"SELECT '{name}' AS dimension, "
            f"count_if(c.{key} IS NOT NULL AND m.id IS NULL) AS orphan_lines, "
            f"count(DISTINCT CASE WHEN c.{key} IS NOT NULL AND m.id IS NULL THEN c.{key} END) AS orphan_ids, "
            f"count_if(c.{key} IS NULL) AS null_ids "
            f"FROM cur c LEFT JOIN (SELECT DISTINCT {mkey} AS id FROM {master}) m ON c.{key} = m.id")


ORPHAN_COUNTS = f"""{_orphans('product', 'productid', 'product_master', 'product_id')}
UNION ALL {_orphans('supplier', 'supplierid', 'supplier_master', 'supplier_id')}
UNION ALL {_orphans('customer', 'customerid', 'customer_master', 'customerid')}"""

DQ_ORPHAN_KEYS = f"""WITH {CURRENT}
{ORPHAN_COUNTS}"""


def _loss(t, c):
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS non_null, "
            f"count_if({c} IS NOT NULL AND {_date(c)} IS NULL) AS lost FROM {t}")


DQ_DATE_CAST_LOSS = "\nUNION ALL\n".join([
    _loss("order_lines", "order_date"), _loss("order_lines", "expected_delivery_date"),
    _loss("order_lines", "actual_delivery_date"), _loss("inventory_snapshots", "inventory_update_date"),
    _loss("product_master", "eol_date")])


def _fanout(name, cond, dim, dim_keys):
    nn = " AND ".join(f"{k} IS NOT NULL" for k in dim_keys)
    return (f"SELECT '{name}' AS dimension, count(*) AS base_rows, sum(greatest(COALESCE(m.n, 0), 1))::BIGINT "
            f"AS joined_rows, COALESCE(max(COALESCE(m.n, 0)), 0)::BIGINT AS max_matches FROM cur c LEFT JOIN "
            f"(SELECT {', '.join(dim_keys)}, count(*) AS n FROM {dim} WHERE {nn} GROUP BY ALL) m ON {cond}")


DQ_JOIN_FANOUT = f"""WITH {CURRENT}
{_fanout('inventory', 'c.productid = m.product_id AND c.supplierid = m.supplier_id', 'inventory_snapshots',
         ['product_id', 'supplier_id'])}
UNION ALL {_fanout('product', 'c.productid = m.product_id', 'product_master', ['product_id'])}
UNION ALL {_fanout('supplier', 'c.supplierid = m.supplier_id', 'supplier_master', ['supplier_id'])}
UNION ALL {_fanout('customer', 'c.customerid = m.customerid', 'customer_master', ['customerid'])}"""

DQ_SCORECARD = f"""WITH {CURRENT},
g AS (SELECT count(*) AS n FROM order_lines GROUP BY {GRAIN}),
o AS ({ORPHAN_COUNTS}),
checks AS (
  SELECT 'grain_unique' AS check_name, sum(CASE WHEN n > 1 THEN n ELSE 0 END)::BIGINT AS offending_rows,
         sum(n)::BIGINT AS checked_rows FROM g
  UNION ALL SELECT 'null_keys', count_if(sales_order_no IS NULL OR productid IS NULL OR supplierid IS NULL),
         count(*) FROM order_lines
  UNION ALL SELECT 'orphan_' || dimension, orphan_lines, (SELECT count(*) FROM cur) FROM o
  UNION ALL SELECT 'order_date_loss', count_if(order_date IS NOT NULL AND {_date('order_date')} IS NULL),
         count(order_date) FROM order_lines),
st AS (SELECT *, CASE WHEN offending_rows = 0 THEN 'PASS' WHEN offending_rows <= checked_rows * 0.01 THEN 'PARTIAL'
                 ELSE 'FAIL' END AS status FROM checks)
SELECT check_name, offending_rows, checked_rows, status,
       100.0 * avg(CASE status WHEN 'PASS' THEN 1.0 WHEN 'PARTIAL' THEN 0.5 ELSE 0.0 END) OVER () AS score
FROM st"""

# ------------------------------------------------------------------ schema

NORMALIZED_LISTINGS = """norm AS (
  SELECT database_name, snapshot_id, taken_at, lower(trim(table_name)) AS table_key,
         lower(trim(column_name)) AS column_name, ordinal, upper(trim(data_type)) AS data_type
  FROM schema_snapshots WHERE lower(trim(column_name)) <> ''
  QUALIFY row_number() OVER (PARTITION BY database_name, snapshot_id, lower(trim(table_name)),
                             lower(trim(column_name)) ORDER BY ordinal DESC NULLS LAST) = 1),
listings AS (
  SELECT database_name, snapshot_id, taken_at,
         lag(snapshot_id) OVER (PARTITION BY database_name ORDER BY taken_at, snapshot_id) AS prev_id,
         row_number() OVER (PARTITION BY database_name ORDER BY taken_at, snapshot_id) AS seq,
         row_number() OVER (PARTITION BY database_name ORDER BY taken_at DESC, snapshot_id DESC) = 1 AS is_latest
  FROM (SELECT DISTINCT database_name, snapshot_id, taken_at FROM norm))"""

SCHEMA_LATEST_SNAPSHOT = f"""WITH {NORMALIZED_LISTINGS}
SELECT n.database_name, n.snapshot_id, upper(n.table_key) AS table_name, n.column_name, n.ordinal, n.data_type
FROM norm n JOIN listings l USING (database_name, snapshot_id) WHERE l.is_latest"""

SCHEMA_DRIFT = f"""WITH {NORMALIZED_LISTINGS},
new AS (SELECT n.* FROM norm n JOIN listings l USING (database_name, snapshot_id) WHERE l.prev_id IS NOT NULL),
old AS (SELECT n.database_name, l.snapshot_id, n.table_key, n.column_name, n.data_type
        FROM norm n JOIN listings l ON n.database_name = l.database_name AND n.snapshot_id = l.prev_id),
j AS (SELECT COALESCE(o.database_name, w.database_name) AS database_name,
             COALESCE(o.snapshot_id, w.snapshot_id) AS snapshot_id,
             COALESCE(o.table_key, w.table_key) AS table_key, COALESCE(o.column_name, w.column_name) AS column_name,
             o.data_type AS old_type, w.data_type AS new_type
      FROM old o FULL OUTER JOIN new w ON o.database_name = w.database_name AND o.snapshot_id = w.snapshot_id
        AND o.table_key = w.table_key AND o.column_name = w.column_name)
SELECT database_name, snapshot_id, upper(table_key) AS table_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed' ELSE 'modified' END AS change,
       column_name, old_type, new_type
FROM j WHERE old_type IS NULL OR new_type IS NULL OR old_type <> new_type"""

DRIFT_SUMMARY = f"""WITH d AS ({SCHEMA_DRIFT})
SELECT database_name, snapshot_id, table_name, count_if(change = 'added') AS added,
       count_if(change = 'removed') AS removed, count_if(change = 'modified') AS modified, true AS has_drift
FROM d GROUP BY ALL"""

MISSING_TABLES = f"""WITH latest AS ({SCHEMA_LATEST_SNAPSHOT}),
req AS (SELECT DISTINCT upper(trim(table_name)) AS table_name FROM load_control WHERE table_name IS NOT NULL),
dbs AS (SELECT DISTINCT database_name FROM latest)
SELECT d.database_name, r.table_name FROM dbs d, req r
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.database_name = d.database_name AND l.table_name = r.table_name)"""

COLUMN_LIFECYCLE = f"""WITH {NORMALIZED_LISTINGS},
r AS (SELECT n.*, l.seq, l.is_latest,
             lag(n.data_type) OVER (PARTITION BY n.database_name, n.table_key, n.column_name ORDER BY l.seq)
               AS prev_type
      FROM norm n JOIN listings l USING (database_name, snapshot_id))
SELECT database_name, upper(table_key) AS table_name, column_name, min(taken_at) AS first_seen,
       max(taken_at) AS last_seen, count(*) AS listings,
       count(*) FILTER (WHERE prev_type <> data_type) AS type_changes, bool_or(is_latest) AS current
FROM r GROUP BY database_name, table_key, column_name"""

# ------------------------------------------------------------------ merges

_VERSIONS = "sales_order_no, productid, supplierid, order_date, sales_quantity, loaded_at"


def _current_of(where: str) -> str:
    return (f"SELECT {_VERSIONS} FROM parsed WHERE {where} QUALIFY row_number() OVER (PARTITION BY {GRAIN} "
            f"ORDER BY order_date DESC NULLS LAST, loaded_at DESC NULLS LAST, final_price DESC NULLS LAST, "
            f"{CURRENT_TIES}) = 1")


MERGE_UPSERT_FACT = f"""WITH {PARSED_LINES},
t AS ({_current_of("loaded_at < TIMESTAMP '2025-01-01 00:00:00'")}),
s AS ({_current_of("loaded_at >= TIMESTAMP '2025-01-01 00:00:00'")})
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.sales_order_no = t.sales_order_no
  AND s.productid = t.productid AND s.supplierid = t.supplierid)
UNION ALL SELECT * FROM s"""

BATCH_REPLAY_MERGE = f"""WITH {PARSED_LINES},
b AS (SELECT *, loaded_at::DATE AS batch_day FROM parsed
      QUALIFY row_number() OVER (PARTITION BY {GRAIN}, loaded_at::DATE
        ORDER BY order_date DESC NULLS LAST, loaded_at DESC NULLS LAST, final_price DESC NULLS LAST,
                 {CURRENT_TIES}) = 1)
SELECT {_VERSIONS} FROM b WHERE sales_order_no IS NULL OR productid IS NULL OR supplierid IS NULL
UNION ALL
SELECT {_VERSIONS} FROM b WHERE sales_order_no IS NOT NULL AND productid IS NOT NULL AND supplierid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {GRAIN} ORDER BY batch_day DESC) = 1"""

# ----------------------------------------------------------------- staging

STAGING_FULL_REFRESH = """WITH src(table_name) AS (VALUES ('ORDERS'), ('INVENTORY'), ('PRODUCT'), ('SUPPLIER'),
                                                    ('CUSTOMER')),
ctl AS (SELECT table_name, last_load_date FROM load_control
        UNION ALL SELECT table_name, TIMESTAMP '1900-01-01' FROM src
        WHERE table_name NOT IN (SELECT table_name FROM load_control WHERE table_name IS NOT NULL))
SELECT table_name, CASE WHEN table_name IN (SELECT table_name FROM src) THEN TIMESTAMP '2026-01-01 00:00:00'
                        ELSE last_load_date END AS last_load_date FROM ctl"""

ORDERS_INCREMENTAL_STAGE = """SELECT sales_order_no, productid, supplierid, order_date, sales_quantity, loaded_at
FROM order_lines WHERE loaded_at > (SELECT COALESCE(max(last_load_date), TIMESTAMP '1900-01-01')
                                    FROM load_control WHERE table_name = 'ORDERS')"""

INCREMENTAL_MARK_REPLAY = """WITH d AS (SELECT loaded_at::DATE AS run_date, count(*) AS n, max(loaded_at) AS m
           FROM order_lines GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM d)
SELECT c.run_date, COALESCE(d.n, 0)::BIGINT AS staged_rows,
       COALESCE(max(d.m) OVER (ORDER BY c.run_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                TIMESTAMP '1900-01-01') AS mark_after
FROM cal c LEFT JOIN d USING (run_date)"""

RAW_TABLE_NAMING = """SELECT upload_id, file_name,
  'CSV_' || upper(COALESCE(NULLIF(regexp_replace(regexp_replace(regexp_replace(file_name, '\\.[^.]*$', ''),
      '[^A-Za-z0-9_]+', '_', 'g'), '^_+|_+$', '', 'g'), ''), 'CSV_TABLE')) AS raw_table
FROM csv_uploads WHERE lower(file_name) LIKE '%.csv'"""


# ---------------------------------------------------------------- business

SALES_ENRICHED_RECENT = f"""WITH {CURRENT},
{DIMENSIONS}
SELECT c.sales_order_no, c.productid, c.supplierid, c.customerid, cust.region, p.category, s.supplier_name,
       c.order_date, c.sales_quantity AS quantity, c.final_price AS price,
       c.sales_quantity * c.final_price AS sales_amount
FROM cur c JOIN cust ON c.customerid = cust.customerid JOIN prod p ON c.productid = p.product_id
JOIN sup s ON p.supplier_id = s.supplier_id
WHERE c.order_date >= DATE '2025-10-31'"""

KPI_SALES_BY_REGION = f"""WITH s AS ({SALES_ENRICHED_RECENT})
SELECT region, sum(sales_amount) AS total_sales,
       CASE WHEN sum(sales_amount) > 20000 THEN 1 ELSE 0 END AS sales_flag
FROM s GROUP BY region"""


def _mode_summary(enriched: str) -> str:
    return f"""{enriched}
SELECT supplierid, supplier_name, productid, product_name, mode_of_shipping,
       sum(COALESCE(sales_quantity, 0))::BIGINT AS total_sales_quantity,
       avg(landed_cost_per_unit) AS avg_landed_cost_per_unit, avg(last_mile_efficiency) AS avg_last_mile_efficiency,
       avg(stockout_risk_score) AS avg_stockout_risk_score,
       avg(order_to_cash_cycle_days) AS avg_order_to_cash_cycle_days,
       sum(COALESCE(carbon_footprint_est, 0))::DOUBLE AS total_carbon_footprint_est, avg(otif_flag) AS otif_rate
FROM kpis GROUP BY ALL"""


SUPPLIER_PRODUCT_MODE_SUMMARY = _mode_summary(ENRICHED)

MERGE_NULL_MODE_KEY = f"""WITH t AS (SELECT supplierid, productid, mode_of_shipping, total_sales_quantity, otif_rate
           FROM ({_mode_summary(_enriched(_current("loaded_at < TIMESTAMP '2025-01-01 00:00:00'")))})),
s AS (SELECT supplierid, productid, mode_of_shipping, total_sales_quantity, otif_rate
      FROM ({SUPPLIER_PRODUCT_MODE_SUMMARY}))
SELECT * FROM s
UNION ALL
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.supplierid IS NOT DISTINCT FROM t.supplierid
  AND s.productid IS NOT DISTINCT FROM t.productid AND s.mode_of_shipping IS NOT DISTINCT FROM t.mode_of_shipping)"""

SUPPLIER_PRODUCT_METRICS_AVG = f"""{ENRICHED}
SELECT supplierid, productid, sum(sales_quantity)::BIGINT AS total_sales_quantity,
       avg(inventory_units) AS avg_inventory_units, avg(landed_cost_per_unit) AS avg_landed_cost_per_unit,
       avg(otif_flag) AS avg_otif_rate, avg(last_mile_efficiency) AS avg_last_mile_efficiency,
       avg(carbon_fallback_zero) AS avg_carbon_footprint_est, avg(stockout_risk_score) AS avg_stockout_risk_score,
       avg(order_to_cash_cycle_days) AS avg_order_to_cash_cycle_days,
       avg(carrier_lead_time_variance) AS avg_carrier_lead_time_variance,
       CASE WHEN sum(sales_quantity) <> 0 THEN sum(return_indicator)::DOUBLE / sum(sales_quantity) END
         AS return_to_sales_ratio,
       avg(gmroi) AS avg_gmroi
FROM kpis GROUP BY ALL"""

SUPPLIER_PRODUCT_METRICS_TOTALS = f"""{_enriched(_current(two_keys=True))}
SELECT supplierid, productid, sum(sales_quantity)::BIGINT AS total_sales_quantity,
       avg(otif_flag) AS average_otif_rate, avg(landed_cost_per_unit) AS avg_landed_cost_per_unit,
       avg(order_to_cash_cycle_days) AS avg_order_to_cash_cycle_days,
       sum(carbon_constant_zero) AS total_carbon_footprint, sum(shipping_cost) AS total_shipping_cost,
       sum(stockout_risk_null) AS total_stockout_risk_score, avg(gmroi) AS avg_gmroi
FROM kpis GROUP BY ALL"""

CUSTOMER_DIM_UPSERT = f"""WITH {DIMENSIONS}
SELECT customerid AS customer_id, customer_name, region, customer_type FROM cust"""

FACT_FINAL_DEDUP = f"""WITH {PARSED_LINES},
{DIMENSIONS}
SELECT o.sales_order_no, o.productid, o.supplierid, o.order_date, o.final_price, o.loaded_at
FROM parsed o LEFT JOIN inv ON o.productid = inv.product_id AND o.supplierid = inv.supplier_id
QUALIFY row_number() OVER (PARTITION BY o.sales_order_no, o.productid, o.supplierid
  ORDER BY o.order_date DESC NULLS LAST, inv.inventory_update_date DESC NULLS LAST,
           o.final_price DESC NULLS LAST, o.loaded_at DESC NULLS LAST) = 1"""


def _timestamp(c: str, layouts) -> str:
    """A timestamp text by the first fitting layout (same layouts as the Spark parser)."""
    forms = {
        "dd-MM-yyyy HH:mm:ss": (r"\d{2}-\d{2}-\d{4} \d{2}:\d{2}:\d{2}", ["%d-%m-%Y %H:%M:%S"]),
        "yyyy-MM-dd HH:mm:ss": (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", ["%Y-%m-%d %H:%M:%S"]),
        "yyyy-MM-dd": (r"\d{4}-\d{2}-\d{2}", ["%Y-%m-%d"]),
        "dd-MM-yyyy": (r"\d{2}-\d{2}-\d{4}", ["%d-%m-%Y"]),
        "iso": (r"\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{1,2}(:\d{1,2}(\.\d{1,6})?)?)?",
                ["%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M", "%Y-%m-%d"]),
    }
    parts = []
    for name in layouts:
        pattern, fmts = forms[name]
        tries = ", ".join(f"try_strptime({c}, '{f}')" for f in fmts)
        parts.append(f"CASE WHEN regexp_full_match({c}, '{pattern}') THEN COALESCE({tries}) END")
    return "COALESCE(" + ", ".join(parts) + ")"


INVENTORY_TS_ISO_FIRST = f"""SELECT product_id, supplier_id, inventory_update_date,
  {_timestamp('inventory_update_date', ['yyyy-MM-dd HH:mm:ss', 'yyyy-MM-dd', 'dd-MM-yyyy', 'iso'])}
    AS inventory_update_ts
FROM inventory_snapshots"""

INVENTORY_TS_DMY_FIRST = f"""SELECT product_id, supplier_id, inventory_update_date,
  {_timestamp('inventory_update_date', ['dd-MM-yyyy HH:mm:ss', 'yyyy-MM-dd HH:mm:ss', 'yyyy-MM-dd', 'iso'])}
    AS inventory_update_ts
FROM inventory_snapshots"""


DQ_VERSION_TIES = f"""WITH {PARSED_LINES},
top AS (SELECT DISTINCT * EXCLUDE (r) FROM (
          SELECT *, rank() OVER (PARTITION BY {GRAIN} ORDER BY order_date DESC NULLS LAST,
                                 loaded_at DESC NULLS LAST, final_price DESC NULLS LAST) AS r FROM parsed)
        WHERE r = 1)
SELECT {GRAIN}, count(*) AS tied_versions FROM top GROUP BY ALL HAVING count(*) > 1"""

LOAD_FRESHNESS = f"""WITH latest AS ({SCHEMA_LATEST_SNAPSHOT}),
marks AS (SELECT upper(trim(table_name)) AS source, max(last_load_date) AS last_load_date
          FROM load_control GROUP BY 1),
listed AS (SELECT DISTINCT table_name AS source FROM latest)
SELECT m.source, m.last_load_date,
       date_diff('day', m.last_load_date::DATE, DATE '2026-01-01')::INT AS days_since_load,
       m.last_load_date IS NULL OR date_diff('day', m.last_load_date::DATE, DATE '2026-01-01') > 30 AS stale,
       l.source IS NOT NULL AS in_catalog
FROM marks m LEFT JOIN listed l ON m.source = l.source"""


SALES_AS_REPORTED = f"""WITH {PARSED_LINES},
reports AS (
  SELECT unnest(generate_series(date_trunc('month', min(loaded_at)) + INTERVAL 1 MONTH,
                                date_trunc('month', max(loaded_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS report_at
  FROM order_lines),
known AS (
  SELECT report_at, parsed.* FROM reports JOIN parsed ON loaded_at < report_at
  QUALIFY row_number() OVER (PARTITION BY report_at, {GRAIN}
    ORDER BY order_date DESC NULLS LAST, loaded_at DESC NULLS LAST, final_price DESC NULLS LAST, {CURRENT_TIES}) = 1)
SELECT report_at::DATE AS report_date, date_trunc('month', order_date)::DATE AS order_month, count(*) AS lines,
       coalesce(sum(sales_quantity * final_price), 0)::DOUBLE AS sales
FROM known WHERE order_date IS NOT NULL GROUP BY 1, 2"""

STOCK_AT_ORDER = f"""WITH {CURRENT},
snap AS (SELECT product_id, supplier_id, {_date('inventory_update_date')} AS stock_date, inventory_units,
                inventory_carrying_cost FROM inventory_snapshots)
SELECT sales_order_no, productid, supplierid, order_date, sales_quantity, stock_date, inventory_units,
       order_date - stock_date AS stock_age_days, inventory_units >= sales_quantity AS covered
FROM cur LEFT JOIN snap ON productid = product_id AND supplierid = supplier_id AND stock_date <= order_date
WHERE order_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {GRAIN} ORDER BY stock_date DESC NULLS LAST, inventory_units DESC NULLS LAST,
                           inventory_carrying_cost DESC NULLS LAST) = 1"""


def _unread(c: str) -> str:
    return f"CASE WHEN trim({c}) <> '' AND {_date(c)} IS NULL THEN '{c}' END"


ORDER_QUALITY_GATE = f"""SELECT * FROM (
  SELECT {GRAIN}, order_date, expected_delivery_date, actual_delivery_date, loaded_at,
         list_filter([{_unread('actual_delivery_date')}, {_unread('expected_delivery_date')},
                      CASE WHEN sales_order_no IS NULL OR productid IS NULL OR supplierid IS NULL THEN 'null_key' END,
                      {_unread('order_date')}], lambda r: r IS NOT NULL) AS reasons
  FROM order_lines) WHERE len(reasons) > 0"""


STOCK_ALLOCATION = f"""WITH {DIMENSIONS},
judged AS (SELECT * REPLACE ({_date("order_date")} AS order_date),
             NOT coalesce(lower(trim(actual_delivery_date, ' \t\n\r')) IN ('', 'n/a'), TRUE) AS delivered FROM order_lines),
lines AS (SELECT * FROM judged QUALIFY row_number() OVER (PARTITION BY {GRAIN} ORDER BY order_date DESC NULLS LAST,
            loaded_at DESC NULLS LAST, final_price DESC NULLS LAST, delivered DESC, sales_quantity DESC NULLS LAST) = 1),
needs AS (SELECT l.*, greatest(coalesce(l.sales_quantity, 0), 0) AS need, greatest(coalesce(i.inventory_units, 0), 0) AS stock
          FROM lines l LEFT JOIN inv i ON i.product_id = l.productid AND i.supplier_id = l.supplierid WHERE NOT delivered),
served AS (SELECT *, sum(need) OVER (PARTITION BY productid, supplierid ORDER BY order_date ASC NULLS LAST, sales_order_no
                                     ROWS UNBOUNDED PRECEDING) AS total FROM needs)
SELECT {GRAIN}, order_date, sales_quantity, least(need, greatest(stock - total + need, 0))::BIGINT AS allocated,
       (need - least(need, greatest(stock - total + need, 0)))::BIGINT AS short, greatest(stock - total, 0)::BIGINT AS stock_left FROM served"""

STOCK_RECONCILIATION = f"""WITH counts AS (
  SELECT product_id, supplier_id, day, max(inventory_units) AS units
  FROM (SELECT *, {_date("inventory_update_date")} AS day FROM inventory_snapshots) WHERE day IS NOT NULL GROUP BY ALL),
lines AS (SELECT * FROM (SELECT * REPLACE ({_date("order_date")} AS order_date) FROM order_lines)
          QUALIFY row_number() OVER (PARTITION BY {GRAIN} ORDER BY order_date DESC NULLS LAST, loaded_at DESC NULLS LAST,
                                     final_price DESC NULLS LAST, sales_quantity DESC NULLS LAST) = 1),
pairs AS (SELECT *, lag(day) OVER w AS previous_date, lag(units) OVER w AS previous_units FROM counts
          WINDOW w AS (PARTITION BY product_id, supplier_id ORDER BY day)),
sold AS (SELECT p.*, coalesce((SELECT sum(l.sales_quantity) FROM lines l WHERE l.productid = p.product_id AND l.supplierid = p.supplier_id
                               AND l.order_date >= p.previous_date AND l.order_date < p.day), 0)::BIGINT AS sold
         FROM pairs p WHERE previous_date IS NOT NULL)
SELECT product_id, supplier_id, day AS count_date, units, previous_date, previous_units, sold, units - (previous_units - sold) AS difference FROM sold"""


# Which metrics use each source column; a metric also needs the columns by which its tables' rows are found.
METRIC_COLUMNS = """uses(metric, tables, inputs) AS (VALUES
  ('otif_flag', [], ['ORDERS.ON_TIME_DELIVERY', 'ORDERS.ACCURATE_ORDER']),
  ('landed_cost_per_unit', ['PRODUCT', 'INVENTORY'], ['PRODUCT.UNIT_PRICE', 'ORDERS.SHIPPING_COST', 'INVENTORY.INVENTORY_SERVICE_COSTS', 'INVENTORY.STORAGE_COST']),
  ('dsi_estimate', ['INVENTORY'], ['INVENTORY.INVENTORY_UNITS', 'ORDERS.SALES_QUANTITY']),
  ('return_to_sales_ratio', [], ['ORDERS.RETURN', 'ORDERS.SALES_QUANTITY']),
  ('last_mile_efficiency', [], ['ORDERS.SHIPPING_COST', 'ORDERS.SALES_QUANTITY']),
  ('stockout_risk_score', ['INVENTORY'], ['INVENTORY.NO_OF_DAYS_OUT_OF_STOCK', 'ORDERS.SALES_QUANTITY']),
  ('carbon_footprint_est', ['SUPPLIER'], ['ORDERS.SALES_QUANTITY', 'ORDERS.MODE_OF_SHIPPING', 'SUPPLIER.ROAD_TRANSPORT_COST', 'SUPPLIER.SEA_TRANSPORT_COST', 'SUPPLIER.AIR_TRANSPORT_COST']),
  ('order_to_cash_cycle_days', [], ['ORDERS.ACTUAL_DELIVERY_DATE']),
  ('carrier_lead_time_variance', [], ['ORDERS.EXPECTED_DELIVERY_DATE', 'ORDERS.ACTUAL_DELIVERY_DATE']),
  ('gmroi', ['PRODUCT', 'INVENTORY'], ['ORDERS.FINAL_PRICE', 'ORDERS.SALES_QUANTITY', 'PRODUCT.UNIT_PRICE', 'INVENTORY.INVENTORY_UNITS'])),
finds(source, input) AS (VALUES ('ORDERS', 'SALES_ORDER_NO'), ('ORDERS', 'PRODUCTID'), ('ORDERS', 'SUPPLIERID'), ('ORDERS', 'DATE'),
  ('INVENTORY', 'PRODUCT_ID'), ('INVENTORY', 'SUPPLIER_ID'), ('INVENTORY', 'INVENTORY_UPDATE_DATE'), ('PRODUCT', 'PRODUCT_ID'),
  ('PRODUCT', 'EOL_DATE'), ('SUPPLIER', 'SUPPLIER_ID'), ('SUPPLIER', 'SUPPLIER_NAME')),
depends AS (SELECT metric, unnest(inputs) AS input FROM uses
            UNION SELECT metric, source || '.' || input FROM uses, finds WHERE source = 'ORDERS' OR list_contains(tables, source))"""

DRIFT_IMPACT = f"""WITH d AS ({SCHEMA_DRIFT}), {METRIC_COLUMNS}
SELECT database_name, snapshot_id, metric, list_sort(list_distinct(list(input))) AS changed_columns
FROM d JOIN depends ON input = upper(table_name || '.' || column_name) GROUP BY ALL"""


def oracle_queries() -> dict[str, str]:
    return {
        "drift_impact": DRIFT_IMPACT,
        "stock_allocation": STOCK_ALLOCATION,
        "stock_reconciliation": STOCK_RECONCILIATION,
        "parse_order_dates": PARSE_ORDER_DATES,
        "order_latest_version": ORDER_LATEST_VERSION,
        "order_latest_two_keys": ORDER_LATEST_TWO_KEYS,
        "inventory_latest": INVENTORY_LATEST,
        "product_latest_by_eol": PRODUCT_LATEST_BY_EOL,
        "supplier_dedup": SUPPLIER_DEDUP,
        "customer_dedup": CUSTOMER_DEDUP,
        "orders_enriched": ORDERS_ENRICHED,
        "ship_factor_supplier_cost": SHIP_FACTOR_SUPPLIER_COST,
        "ship_factor_fallback": SHIP_FACTOR_FALLBACK,
        "ship_factor_constant": SHIP_FACTOR_CONSTANT,
        "order_kpis": ORDER_KPIS,
        "order_kpis_null_variants": ORDER_KPIS_NULL_VARIANTS,
        "gmroi": GMROI,
        "supplier_otif_monthly": SUPPLIER_OTIF_MONTHLY,
        "late_delivery_by_mode": LATE_DELIVERY_BY_MODE,
        "customer_segment_sales": CUSTOMER_SEGMENT_SALES,
        "inventory_stockout_exposure": INVENTORY_STOCKOUT_EXPOSURE,
        "eol_order_exposure": EOL_ORDER_EXPOSURE,
        "late_arrival_report": LATE_ARRIVAL_REPORT,
        "version_churn": VERSION_CHURN,
        "landed_cost_by_supplier_country": LANDED_COST_BY_SUPPLIER_COUNTRY,
        "top_products_monthly": TOP_PRODUCTS_MONTHLY,
        "supplier_scorecard": SUPPLIER_SCORECARD,
        "dq_duplicate_keys": DQ_DUPLICATE_KEYS,
        "dq_null_keys": DQ_NULL_KEYS,
        "dq_exact_duplicates": DQ_EXACT_DUPLICATES,
        "dq_orphan_keys": DQ_ORPHAN_KEYS,
        "dq_date_cast_loss": DQ_DATE_CAST_LOSS,
        "dq_join_fanout": DQ_JOIN_FANOUT,
        "dq_scorecard": DQ_SCORECARD,
        "schema_latest_snapshot": SCHEMA_LATEST_SNAPSHOT,
        "schema_drift": SCHEMA_DRIFT,
        "drift_summary": DRIFT_SUMMARY,
        "missing_tables": MISSING_TABLES,
        "column_lifecycle": COLUMN_LIFECYCLE,
        "staging_full_refresh": STAGING_FULL_REFRESH,
        "orders_incremental_stage": ORDERS_INCREMENTAL_STAGE,
        "incremental_mark_replay": INCREMENTAL_MARK_REPLAY,
        "raw_table_naming": RAW_TABLE_NAMING,
        "sales_enriched_recent": SALES_ENRICHED_RECENT,
        "kpi_sales_by_region": KPI_SALES_BY_REGION,
        "supplier_product_mode_summary": SUPPLIER_PRODUCT_MODE_SUMMARY,
        "merge_null_mode_key": MERGE_NULL_MODE_KEY,
        "supplier_product_metrics_avg": SUPPLIER_PRODUCT_METRICS_AVG,
        "supplier_product_metrics_totals": SUPPLIER_PRODUCT_METRICS_TOTALS,
        "customer_dim_upsert": CUSTOMER_DIM_UPSERT,
        "fact_final_dedup": FACT_FINAL_DEDUP,
        "inventory_ts_iso_first": INVENTORY_TS_ISO_FIRST,
        "inventory_ts_dmy_first": INVENTORY_TS_DMY_FIRST,
        "dq_version_ties": DQ_VERSION_TIES,
        "load_freshness": LOAD_FRESHNESS,
        "sales_as_reported": SALES_AS_REPORTED,
        "stock_at_order": STOCK_AT_ORDER,
        "order_quality_gate": ORDER_QUALITY_GATE,
        "incremental_layer_refresh": SUPPLIER_PRODUCT_METRICS_AVG,
    }
