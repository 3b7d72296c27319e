"""Reading the raw landing zone.

Each raw table is one Parquet dataset ``<base>/<name>.parquet``.  Reads are
lazy; column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER_LINES = "order_lines"
INVENTORY = "inventory_snapshots"
PRODUCTS = "product_master"
SUPPLIERS = "supplier_master"
CUSTOMERS = "customer_master"
LOAD_CONTROL = "load_control"
SCHEMA_SNAPSHOTS = "schema_snapshots"
CSV_UPLOADS = "csv_uploads"
CSV_REUPLOADS = "csv_reuploads"
API_PAYLOADS = "api_payloads"

# Grain of the order fact: one order line per order, product and supplier.
ORDER_GRAIN = ["sales_order_no", "productid", "supplierid"]

# Declared schemas of the raw tables.  Reading with a declared schema skips
# schema inference (a job that reads file footers) and pins the types the
# operators expect; columns are matched by name.
SCHEMAS = {
    ORDER_LINES: (
        "sales_order_no string, productid string, supplierid string, customerid string, order_date string, "
        "expected_delivery_date string, actual_delivery_date string, sales_quantity bigint, "
        "accurate_order boolean, return_flag boolean, defective_unit string, defect_count int, "
        "mode_of_order string, mode_of_shipping string, shipping_cost double, on_time_shipping_flag boolean, "
        "on_time_delivery boolean, selling_price double, sales_quantity__by_selling_price double, "
        "discount_per double, final_price double, customer_segment string, loaded_at timestamp_ntz"),
    INVENTORY: (
        "product_id string, supplier_id string, inventory_units bigint, in_out_stock string, "
        "no_of_days_out_of_stock int, inventory_service_costs double, inventory_risk_costs double, "
        "storage_cost double, inventory_carrying_cost double, inventory_update_date string"),
    PRODUCTS: (
        "product_id string, product_name string, product_component string, category string, "
        "unit_price double, eol_date string, supplier_id string"),
    SUPPLIERS: (
        "supplier_id string, supplier_name string, supplier_city string, state string, country string, "
        "phone string, email string, risk string, road_transport_cost double, sea_transport_cost double, "
        "air_transport_cost double, contact string"),
    CUSTOMERS: (
        "customerid string, customer_name string, customer_city string, customer_state string, "
        "customer_country string, customer_country_code string, customerstate_code string, phone string, "
        "email string, region string, customer_type string"),
    LOAD_CONTROL: "table_name string, last_load_date timestamp_ntz",
    SCHEMA_SNAPSHOTS: (
        "snapshot_id bigint, taken_at timestamp_ntz, database_name string, schema_name string, "
        "table_name string, ordinal int, column_name string, data_type string"),
    CSV_UPLOADS: "upload_id bigint, file_name string, uploaded_at timestamp_ntz, content string",
    CSV_REUPLOADS: "upload_id bigint, file_name string, uploaded_at timestamp_ntz, content string",
    API_PAYLOADS: (
        "payload_id bigint, endpoint string, fetched_at timestamp_ntz, http_status int, body string"),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))


class RawZone:
    """The raw tables of one landing folder.

    ``catalog`` maps a table to the catalog table (``database.schema.table``) to read in its place.
    """

    def __init__(self, spark: SparkSession, base: str, catalog: dict[str, str] | None = None):
        self.spark = spark
        self.base = base
        self.catalog = catalog or {}

    def table(self, name: str) -> DataFrame:
        if name in self.catalog:
            return self.spark.table(self.catalog[name])
        return read_table(self.spark, self.base, name)

    @property
    def order_lines(self) -> DataFrame:
        return self.table(ORDER_LINES)

    @property
    def inventory(self) -> DataFrame:
        return self.table(INVENTORY)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def suppliers(self) -> DataFrame:
        return self.table(SUPPLIERS)

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def load_control(self) -> DataFrame:
        return self.table(LOAD_CONTROL)

    @property
    def schema_snapshots(self) -> DataFrame:
        return self.table(SCHEMA_SNAPSHOTS)

    @property
    def csv_uploads(self) -> DataFrame:
        return self.table(CSV_UPLOADS)

    @property
    def api_payloads(self) -> DataFrame:
        return self.table(API_PAYLOADS)
