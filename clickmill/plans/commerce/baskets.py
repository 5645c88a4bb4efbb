"""Cart abandonment and market basket analysis."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from clickmill.functions.conditions import null_as_false, all_not_null
from clickmill.functions.values import (
    first_non_null_by,
    is_cancelled,
    is_event,
    viewed_product_id,
)
from clickmill.operators.frames import explode_records
from clickmill.operators.skew import KeyDistribution, lookup_join
from clickmill.workspace import materialize


def find_abandoned_carts(
    events: DataFrame,
    products: DataFrame,
    items: DataFrame,
    recovery_window: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Find sessions with no purchase after their last cart event, by sequence number.

    Each row has the session's last known user, the last catalogue product viewed before the cart
    event, and whether the user ordered that product within ``recovery_window`` of the cart event.
    Events with a null session id, sequence number or timestamp are ignored.
    """
    seq_num = col("sequence_number").cast("long")
    valid_events = events.filter(
        all_not_null("session_id", "sequence_number", "created_at")
    )
    last_cart = F.max(when(is_event("cart"), struct("sequence_number", "created_at")))
    carts = materialize(
        valid_events.groupBy("session_id")
        .agg(
            first_non_null_by("user_id", -seq_num).alias("user_id"),
            last_cart["created_at"].alias("carted_at"),
            last_cart["sequence_number"].alias("cart_number"),
            F.max(when(is_event("purchase"), seq_num)).alias("last_purchase"),
        )
        .filter(
            all_not_null("carted_at")
            & ~null_as_false(col("last_purchase") > col("cart_number"))
        )
    )

    views = valid_events.select(
        "session_id", "sequence_number", viewed_product_id().alias("product_id")
    )
    views_before_cart = materialize(
        lookup_join(
            views.filter(all_not_null("product_id")), carts, ["session_id"], "inner"
        )
        .filter(seq_num < col("cart_number"))
        .select(*views.columns)
    )
    prices = products.select(col("id").alias("product_id"), "retail_price")
    last_view = F.min(struct(-seq_num, "product_id", "retail_price"))
    last_viewed_products = (
        lookup_join(views_before_cart, prices, ["product_id"], "inner")
        .groupBy("session_id")
        .agg(*(last_view[name].alias(name) for name in prices.columns))
    )
    abandoned = carts.select("session_id", "user_id", "carted_at").join(
        last_viewed_products, "session_id", "left"
    )
    return _flag_recovered_carts(materialize(abandoned), items, recovery_window)


def _flag_recovered_carts(
    carts: DataFrame, items: DataFrame, recovery_window: timedelta
) -> DataFrame:
    """Flag carts whose user ordered the product within ``recovery_window``.

    Timestamps are bucketed by the window length, so each cart's window overlaps two buckets. Only
    the last order in the first bucket and the first order in the second need checking. Each cart
    therefore joins to at most one row, however often its user ordered the product.
    """
    window_us = recovery_window // timedelta(microseconds=1)
    order_us = unix_micros("created_at")
    cart_us = unix_micros("carted_at")
    bucket_start = order_us - pmod(order_us, window_us)
    bucket_records = [
        {"period": bucket_start, "within": order_us, "after": None},
        {"period": bucket_start - window_us, "within": None, "after": order_us},
    ]
    join_keys = ["user_id", "product_id", "period"]
    orders = (
        items.filter(all_not_null("user_id", "product_id", "created_at"))
        .select(
            col("user_id").cast("string"), "product_id", explode_records(bucket_records)
        )
        .groupBy(*join_keys)
        .agg(F.max("within").alias("last_within"), F.min("after").alias("first_after"))
    )
    is_recovered = (col("last_within") >= cart_us) | (
        col("first_after") <= cart_us + window_us
    )
    joined = lookup_join(
        carts.withColumn("period", cart_us - pmod(cart_us, window_us)),
        orders,
        join_keys,
    )
    return joined.select(*carts.columns, null_as_false(is_recovered).alias("recovered"))


def compute_product_associations(items: DataFrame) -> DataFrame:
    """Compute confidence and lift, in both directions, for product pairs in at least two baskets.

    A basket is the set of distinct products among an order's non-cancelled items.

    If two products share two baskets, the smaller basket cannot be either product's largest. Each
    product is therefore excluded from pair generation in its largest basket, and a later lookup
    checks whether the pair also shares that basket. This way, an order containing the whole
    catalogue generates no pairs.
    """
    sold_items = items.filter(all_not_null("order_id", "product_id") & ~is_cancelled())
    basket_items = materialize(sold_items.select("order_id", "product_id").distinct())
    basket_sizes = materialize(
        basket_items.groupBy("order_id").agg(count("*").alias("size"))
    )
    order_dist = KeyDistribution(basket_sizes, ["order_id"], "size")
    basket_sort_key = struct("size", "order_id")
    items_with_size = order_dist.join(basket_items, basket_sizes, "inner")
    product_stats = materialize(
        items_with_size.groupBy("product_id").agg(
            count("*").alias("orders"), F.max(basket_sort_key).alias("largest")
        )
    )
    product_dist = KeyDistribution(product_stats, ["product_id"], "orders")
    candidate_items = materialize(
        product_dist.join(items_with_size.filter("size > 1"), product_stats, "inner")
        .filter(basket_sort_key < col("largest"))
        .select("order_id", struct("product_id", "orders", "largest").alias("one"))
    )

    # The self-join is quadratic in basket size, so use the squared size to detect skewed keys.
    join_costs = candidate_items.groupBy("order_id").agg(
        (count("*") * count("*")).alias("cost")
    )
    left, right = col("one"), col("other")
    left_sorts_first = left["largest"] <= right["largest"]
    pairs = materialize(
        KeyDistribution(join_costs, ["order_id"], "cost")
        .join(
            candidate_items, candidate_items.withColumnRenamed("one", "other"), "inner"
        )
        .filter(left["product_id"] < right["product_id"])
        .groupBy(left, right)
        .agg(
            count("*").alias("paired"),
            least(left["largest"], right["largest"])["order_id"].alias("order_id"),
            when(left_sorts_first, right)
            .otherwise(left)["product_id"]
            .alias("product_id"),
        )
    )
    pair_counts = lookup_join(
        pairs, basket_items.withColumn("also", lit(1)), basket_items.columns
    )
    shared_orders = col("paired") + zeroifnull("also")
    basket_count = basket_sizes.count()
    association_rules = explode_records(
        {
            "product_id": antecedent["product_id"],
            "other_product_id": consequent["product_id"],
            "shared_orders": shared_orders,
            "confidence": shared_orders / antecedent["orders"],
            "lift": shared_orders
            / antecedent["orders"]
            * basket_count
            / consequent["orders"],
        }
        for antecedent, consequent in ((left, right), (right, left))
    )
    return pair_counts.filter(shared_orders >= 2).select(association_rules)
