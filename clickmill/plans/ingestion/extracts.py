"""Load and audit CSV extracts of the store database from ``<root>/tables/<name>/<files>``."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from clickmill.functions.values import quoted
from clickmill.operators.frames import explode_records, union_labelled
from clickmill.parallel import run_in_parallel
from clickmill.plans.quality.dimensions import audit_report, filter_missing_brand
from clickmill.schemas import ORDER_ITEM_SCHEMA
from clickmill.sources.csv_files import INFERRED_TYPES, read_declared, read_inferred
from clickmill.sources.tables import save_table, write_table

DIMENSIONS = ("users", "orders", "products")


def get_extract_path(root: str, name: str) -> str:
    """Return the input directory for the named extract."""
    return f"{root}/tables/{name}"


def read_order_items(spark: SparkSession, root: str) -> DataFrame:
    """Read the order items extract with an explicit schema."""
    return read_declared(
        spark, get_extract_path(root, "order_items"), ORDER_ITEM_SCHEMA
    )


def load_extracts(
    spark: SparkSession, root: str, data_dir: str, names: Sequence[str] = DIMENSIONS
) -> dict[str, DataFrame]:
    """Infer each extract's schema and save it to ``data_dir`` as the table ``store_<name>``."""

    def load_extract(name: str) -> DataFrame:
        df = read_inferred(spark, get_extract_path(root, name))
        return save_table(df, f"{data_dir}/store_{name}.parquet")

    return dict(
        zip(
            names,
            run_in_parallel(spark, *(partial(load_extract, name) for name in names)),
        )
    )


def audit_extracts(
    spark: SparkSession,
    users_path: str,
    orders_path: str,
    products_path: str,
    output_root: str,
) -> DataFrame:
    """Audit the users, orders and products extracts, skipping blank lines, and return the report.

    Writes the report to ``dimension_audit`` and unmodified products with a null brand to
    ``products_missing_brand``.
    """
    read_tasks = (
        partial(read_inferred, spark, path, skip_blank=True)
        for path in (users_path, orders_path, products_path)
    )
    tables = run_in_parallel(spark, *read_tasks)
    write_table(
        filter_missing_brand(tables[-1]), f"{output_root}/products_missing_brand"
    )
    return save_table(audit_report(*tables), f"{output_root}/dimension_audit")


def describe_extracts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, inferred type and null count of each column in the loaded extracts."""
    type_names = {data_type: name for name, data_type in INFERRED_TYPES.items()}

    def profile_columns(df: DataFrame) -> DataFrame:
        column_stats = explode_records(
            {
                "position": position,
                "column_name": field.name,
                "inferred_type": type_names[field.dataType],
                "row_count": count("*"),
                "null_count": count_if(quoted(field.name).isNull()),
            }
            for position, field in enumerate(df.schema, start=1)
        )
        return df.select(column_stats)

    return union_labelled(
        "table_name", {name: profile_columns(df) for name, df in tables.items()}
    )
