"""Cleaning jobs for the five raw extracts.

Each job is a DataFrame -> DataFrame function built from the column
functions in ``feira.functions``; exact duplicates are removed before any
value is normalized, so rows that differ only in spelling both survive and
are then reported by the key checks.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feira.functions.parse import (
    parse_number,
    parse_price,
    timestamp_fields,
    timestamp_from_fields,
    to_nullable_int,
)
from feira.functions.text import clean_category, standardize_city, standardize_state, strip_ws
from feira.operators.dedupe import data_columns, dedupe_exact, first_by_position
from feira.operators.quantiles import fill_with_median
from feira.schemas import TIME_COLUMNS, VALID_STATUSES
from feira.sources.raw import RawTables

ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"]
ITEM_FLAGS = ["invalid_price", "unknown_product", "unknown_order"]


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customer accounts: exact duplicates dropped, city and state standardized, zip as a number."""
    return dedupe_exact(raw).withColumns(
        {
            "customer_city": standardize_city("customer_city"),
            "customer_state": standardize_state("customer_state"),
            "customer_zip_code_prefix": to_nullable_int("customer_zip_code_prefix"),
        }
    )


def clean_sellers(raw: DataFrame) -> DataFrame:
    """Sellers: exact duplicates dropped, city and state standardized."""
    return dedupe_exact(raw).withColumns(
        {"seller_city": standardize_city("seller_city"), "seller_state": standardize_state("seller_state")}
    )


def product_listings(raw: DataFrame) -> DataFrame:
    """One row per product id (first in file order), canonical category, weight parsed (gaps kept).

    ``raw`` must carry the source-position columns (see ``read_raw``).
    """
    return first_by_position(raw, ["product_id"]).select(
        "product_id",
        clean_category("product_category_name").alias("product_category_name"),
        parse_number("product_weight_g").alias("product_weight_g"),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """One row per product id (first in file order), canonical category, weight filled with the median."""
    return fill_with_median(product_listings(raw), "product_weight_g")


def parse_order_times(df: DataFrame) -> DataFrame:
    """Parse the five order time columns into ``timestamp_ntz``.

    Trimming and splitting are separate projections, so each runs once per
    value and the final expressions stay small.
    """
    trimmed = df.withColumns({f"_t_{c}": strip_ws(c) for c in TIME_COLUMNS})
    split = trimmed.withColumns({f"_d_{c}": timestamp_fields(f"_t_{c}") for c in TIME_COLUMNS})
    parsed = split.withColumns({c: timestamp_from_fields(f"_t_{c}", f"_d_{c}") for c in TIME_COLUMNS})
    return parsed.drop(*[f"_t_{c}" for c in TIME_COLUMNS], *[f"_d_{c}" for c in TIME_COLUMNS])


def clean_orders(raw: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """Orders: exact duplicates dropped, times parsed, valid statuses, known accounts.

    Rows whose times could not be read are kept with null times.  The account
    check is a left-semi join, which never multiplies rows.
    """
    accounts = customers_raw.select("customer_id")
    orders = parse_order_times(dedupe_exact(raw)).where(F.col("order_status").isin(*VALID_STATUSES))
    return orders.join(accounts, "customer_id", "left_semi").select(
        "order_id", "customer_id", "order_status", *TIME_COLUMNS
    )


def known_order_ids(raw: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """The ``order_id`` of every clean order, for lookups: ids may repeat, and only the columns checked are read."""
    valid = raw.where(F.col("order_status").isin(*VALID_STATUSES)).select("order_id", "customer_id")
    return valid.join(customers_raw.select("customer_id"), "customer_id", "left_semi").select("order_id")


def parse_items(deduped: DataFrame) -> DataFrame:
    """Parse price (decimal) and freight (double) of deduplicated raw lines; freight not yet filled."""
    return deduped.withColumns({"price": parse_price("price"), "freight_value": parse_number("freight_value")})


def flag_items(
    raw_items: DataFrame, products: DataFrame, orders: DataFrame, keep_raw: bool = False
) -> DataFrame:
    """Deduplicated raw lines with parsed price and freight and three rejection flags.

    ``invalid_price``: parsed price null or at most 0.  ``unknown_product`` and
    ``unknown_order``: no row with that key in the clean products or orders.
    Keys are made distinct before the lookups, so the joins never multiply
    lines.  With ``keep_raw`` the raw price and freight texts are kept as
    ``raw_price`` and ``raw_freight_value``.
    """
    deduped = dedupe_exact(raw_items)
    if keep_raw:
        deduped = deduped.withColumns({"raw_price": F.col("price"), "raw_freight_value": F.col("freight_value")})
    parsed = parse_items(deduped)
    known_products = products.select("product_id").distinct().withColumn("_known_product", F.lit(True))
    known_orders = orders.select("order_id").distinct().withColumn("_known_order", F.lit(True))
    flagged = (
        parsed.join(known_products, "product_id", "left")
        .join(known_orders, "order_id", "left")
        .withColumns(
            {
                "invalid_price": F.coalesce(F.col("price") <= 0, F.lit(True)),
                "unknown_product": F.col("_known_product").isNull(),
                "unknown_order": F.col("_known_order").isNull(),
            }
        )
        .drop("_known_product", "_known_order")
    )
    return flagged


def kept_lines(raw_items: DataFrame, products: DataFrame | None = None, orders: DataFrame | None = None) -> DataFrame:
    """The lines cleaning keeps, freight parsed but gaps not yet filled.

    Lines with a null or non-positive price, an unknown product or an unknown
    order are dropped; sellers are not checked.  Leave out ``products`` or
    ``orders`` where the result is joined with that table anyway: the join drops
    the same lines, and the table is cleaned once instead of twice.

    Copies are dropped after the lookups, which treat them alike: a join that has
    brought the lines together by order leaves nothing to shuffle for that.
    """
    known = raw_items
    if products is not None:
        known = known.join(products.select("product_id"), "product_id", "left_semi")
    if orders is not None:
        known = known.join(orders.select("order_id"), "order_id", "left_semi")
    return parse_items(dedupe_exact(known)).where(F.col("price") > 0).select(*ITEM_COLUMNS)


def freight_of_lines(raw_items: DataFrame) -> DataFrame:
    """The parsed freight of every distinct raw line, one row each.

    Lines are told apart by a 128-bit digest of all their columns, so whole lines
    are not shuffled for one number.
    """
    line = F.unhex(F.md5(F.to_json(F.struct(*data_columns(raw_items)))))
    return raw_items.select(parse_number("freight_value").alias("freight_value"), line.alias("line")).distinct().select("freight_value")


def clean_order_items(raw_items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines: deduplicated, parsed, freight gaps filled, bad lines dropped.

    Freight gaps take the exact median of freight over all deduplicated lines,
    before any line is dropped.
    """
    return fill_with_median(kept_lines(raw_items, products, orders), "freight_value", over=freight_of_lines(raw_items))


class CleanTables:
    """The five clean tables of one set of raw extracts, built on first use.

    Each table is defined lazily: a query that needs only orders and
    customers never plans (or computes the medians of) products and lines.
    """

    def __init__(self, raw: RawTables):
        self.raw = raw

    @cached_property
    def customers(self) -> DataFrame:
        return clean_customers(self.raw.customers)

    @cached_property
    def sellers(self) -> DataFrame:
        return clean_sellers(self.raw.sellers)

    @cached_property
    def products(self) -> DataFrame:
        return clean_products(self.raw.products)

    @cached_property
    def product_categories(self) -> DataFrame:
        """Clean products without the weight fill: same rows and categories, no median pass."""
        return product_listings(self.raw.products)

    @cached_property
    def orders(self) -> DataFrame:
        return clean_orders(self.raw.orders, self.raw.customers)

    @cached_property
    def order_ids(self) -> DataFrame:
        """Ids of the clean orders, without deduplicating whole orders."""
        return known_order_ids(self.raw.orders, self.raw.customers)

    @cached_property
    def order_items(self) -> DataFrame:
        return clean_order_items(self.raw.order_items, self.product_categories, self.order_ids)

    @cached_property
    def lines(self) -> DataFrame:
        """Clean lines without the freight fill: same rows and prices, no median pass."""
        return kept_lines(self.raw.order_items, self.product_categories, self.order_ids)

    @cached_property
    def product_lines(self) -> DataFrame:
        """``lines`` for results that join the orders: lines of unknown orders are still there."""
        return kept_lines(self.raw.order_items, self.product_categories)

    @cached_property
    def priced_lines(self) -> DataFrame:
        """``lines`` for results that join both orders and products."""
        return kept_lines(self.raw.order_items)

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "sellers": self.sellers,
            "products": self.products,
            "orders": self.orders,
            "order_items": self.order_items,
        }


def clean_all(raw: RawTables) -> CleanTables:
    """The five cleaning jobs over the raw extracts (each runs when first used)."""
    return CleanTables(raw)
