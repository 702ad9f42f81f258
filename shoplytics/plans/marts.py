"""The most viewed and most bought products of every category.

The marts share one shape: join facts to the catalogue, drop rows equal in every
column, aggregate per product and category (NULL being a value of its own), rank
within each category, keep the top ``n`` and sort by the number in the category
name. Ranks break ties on the product id, ascending, NULL last, so the tenth
place is stable.

Plan shape: the catalogue join is a broadcast when the catalogue is small; the
distinct step shuffles on all columns with map-side pre-aggregation; the count
shuffles on ``(productid, categoryid)`` after a partial count, so a hot product
collapses before it moves; the top-``n`` runs a partial window limit before its
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.functions.categories import category_digits, category_number
from shoplytics.operators.enrich import category_list, with_category, with_every_category
from shoplytics.operators.ranking import number_large_groups, sort_by_category_number, top_within
from shoplytics.schemas import ORDER_DATA_COLUMNS, VIEW_DATA_COLUMNS

ENRICHED_VIEW_COLUMNS = ["event", "messageid", "userid", "productid", "source", "categoryid", "timestamp"]
ENRICHED_ORDER_COLUMNS = ["event", "messageid", "userid", "orderid", "productid", "quantity", "categoryid", "timestamp"]



def _by_views():
    return [F.col("view_count").desc(), F.col("productid").asc_nulls_last()]


def _by_lines():
    return [F.col("_lines").desc(), F.col("productid").asc_nulls_last()]


def _by_units():
    return [F.col("total_bought").desc_nulls_last(), F.col("productid").asc_nulls_last()]


# -- source relations -------------------------------------------------------
def enriched_views(view_data: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct view rows with their categories: the source of the view marts."""
    return with_category(view_data.select(*VIEW_DATA_COLUMNS), catalogue).select(*ENRICHED_VIEW_COLUMNS).distinct()


def enriched_orders(order_data: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct order lines with their categories: the source of the purchase marts."""
    return with_category(order_data.select(*ORDER_DATA_COLUMNS), catalogue).select(*ENRICHED_ORDER_COLUMNS).distinct()


def enriched_orders_as_written(order_data: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct order lines, each line with a product paired with every category."""
    lines = order_data.select(*ORDER_DATA_COLUMNS).distinct()
    return with_every_category(lines, catalogue).select(*ENRICHED_ORDER_COLUMNS)


# -- views ------------------------------------------------------------------
def view_counts(view_data: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``view_count, productid, category`` per product and category; NULL product counts 0."""
    counts = view_data.select(*VIEW_DATA_COLUMNS).distinct().groupBy("productid").agg(F.count("productid").alias("view_count"))
    return with_category(counts, catalogue).select("view_count", "productid", F.col("categoryid").alias("category"))


def ranked_views(view_data: DataFrame, catalogue: DataFrame, number=number_large_groups) -> DataFrame:
    """Every product of every category with its view count and rank, uncut; ``number`` numbers the rows of a category."""
    return number(view_counts(view_data, catalogue), ["category"], _by_views())


def most_viewed_products(view_data: DataFrame, catalogue: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed products of each category, sorted by category number."""
    top = top_within(view_counts(view_data, catalogue), ["category"], _by_views(), n)
    return sort_by_category_number(top).select("view_count", "productid", "category")


def most_viewed_products_by_source(view_data: DataFrame, catalogue: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed products of each category within each traffic source."""
    counts = (
        enriched_views(view_data, catalogue)
        .groupBy("source", "productid", "categoryid")
        .agg(F.count("productid").alias("view_count"))
        .withColumnRenamed("categoryid", "category")
    )
    top = top_within(counts, ["source", "category"], _by_views(), n)
    return top.select("source", "view_count", "productid", "category")


# -- purchases --------------------------------------------------------------
def _purchase_totals(order_data: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per product and category; lines are summed by product before they meet the catalogue."""
    return with_category(_product_totals(order_data), catalogue).withColumnRenamed("categoryid", "category")


def _ranking(by: str):
    if by == "lines":
        return _by_lines()
    if by == "units":
        return _by_units()
    raise ValueError(f"rank purchases by 'lines' or 'units', not {by!r}")


def ranked_purchases(order_data: DataFrame, catalogue: DataFrame, by: str = "lines", number=number_large_groups) -> DataFrame:
    """Units of every product in every category with their rank, uncut; ``number`` numbers the rows of a category."""
    totals = _purchase_totals(order_data, catalogue)
    return number(totals, ["category"], _ranking(by)).select("total_bought", "productid", "category", "rn")


def most_bought_products(order_data: DataFrame, catalogue: DataFrame, n: int = 10, by: str = "lines") -> DataFrame:
    """The ``n`` most bought products of each category, ranked by lines (or units)."""
    totals = _purchase_totals(order_data, catalogue)
    top = top_within(totals, ["category"], _ranking(by), n)
    return sort_by_category_number(top).select("total_bought", "productid", "category")


def _product_totals(order_data: DataFrame) -> DataFrame:
    lines = order_data.select(*ORDER_DATA_COLUMNS).distinct()
    return lines.groupBy("productid").agg(F.sum("quantity").alias("total_bought"), F.count("quantity").alias("_lines"))


def _spread_over_categories(products: DataFrame, catalogue: DataFrame) -> DataFrame:
    # A product meets every category; the NULL product only the NULL category.
    cats = F.when(F.col("productid").isNotNull(), category_list(catalogue))
    return products.withColumn("_c", F.explode_outer(cats)).select(
        "total_bought", "productid", F.col("_c.categoryid").alias("category"), "_lines"
    )


def ranked_purchases_as_written(order_data: DataFrame, catalogue: DataFrame) -> DataFrame:
    """The ranked purchases view when every order line meets every category."""
    spread = _spread_over_categories(_product_totals(order_data), catalogue)
    return number_large_groups(spread, ["category"], _by_lines()).select("total_bought", "productid", "category", "rn")


def most_bought_products_as_written(order_data: DataFrame, catalogue: DataFrame, n: int = 10) -> DataFrame:
    """The most bought mart when every order line meets every category.

    Every category then ranks the same products the same way, so the products
    are ranked once: only the global top ``n`` of known products (and the NULL
    product, which only the NULL category holds) can appear in any category.
    Those few rows are then spread over the categories and ranked there.
    """
    totals = _product_totals(order_data).withColumn("_known", F.col("productid").isNotNull())
    # One pass: the best n known products, and the NULL product's own group.
    candidates = top_within(totals, ["_known"], _by_lines(), n, name="_pick").drop("_known", "_pick")
    spread = _spread_over_categories(candidates, catalogue)
    top = top_within(spread, ["category"], _by_lines(), n)
    return sort_by_category_number(top).select("total_bought", "productid", "category")


# -- categories -------------------------------------------------------------
def category_numbers(catalogue: DataFrame) -> DataFrame:
    """Each distinct category name with its first run of digits and their value."""
    return (
        catalogue.select(F.col("categoryid").alias("category")).where(F.col("category").isNotNull()).distinct()
        .select("category", category_digits("category").alias("digits"), category_number("category").alias("number"))
    )


def multi_category_products(catalogue: DataFrame) -> DataFrame:
    """Products the catalogue places in two or more categories, with the sorted list."""
    return (
        catalogue.where(F.col("productid").isNotNull() & F.col("categoryid").isNotNull())
        .groupBy("productid")
        .agg(F.array_sort(F.collect_set("categoryid")).alias("category_list"))
        .select("productid", F.size("category_list").cast("bigint").alias("categories"), "category_list")
        .where(F.col("categories") >= 2)
    )


# -- reference SQL (DuckDB) over the raw tables, for tests ------------------
_CATALOGUE_SQL = "SELECT DISTINCT productid, categoryid FROM product_category WHERE productid IS NOT NULL"
_MART_ORDER_SQL = (
    "TRY_CAST(NULLIF(regexp_extract(category, '[0-9]+'), '') AS BIGINT) ASC NULLS LAST, category ASC NULLS LAST, rn"
)

def enriched_views_sql(views: str = "view_data") -> str:
    """SQL of the distinct enriched view rows over the relation ``views``."""
    return f"""
SELECT DISTINCT v.event, v.messageid, v.userid, v.productid, v.source, c.categoryid, v.timestamp
FROM {views} v LEFT JOIN ({_CATALOGUE_SQL}) c ON v.productid = c.productid
"""


def most_viewed_products_sql(views: str = "view_data") -> str:
    """SQL of the most viewed mart over the relation ``views``."""
    return f"""
SELECT view_count, productid, category FROM (
  SELECT view_count, productid, category,
         row_number() OVER (PARTITION BY category ORDER BY view_count DESC, productid ASC NULLS LAST) AS rn
  FROM (SELECT count(productid) AS view_count, productid, categoryid AS category
        FROM ({enriched_views_sql(views)}) GROUP BY productid, categoryid))
WHERE rn <= 10 ORDER BY {_MART_ORDER_SQL}
"""


ENRICHED_VIEWS_SQL = enriched_views_sql()

def enriched_orders_sql(orders: str = "order_data") -> str:
    """SQL of the distinct enriched order lines over the relation ``orders``."""
    return f"""
SELECT DISTINCT o.event, o.messageid, o.userid, o.orderid, o.productid, o.quantity, c.categoryid, o.timestamp
FROM {orders} o LEFT JOIN ({_CATALOGUE_SQL}) c ON o.productid = c.productid
"""


ENRICHED_ORDERS_SQL = enriched_orders_sql()

ENRICHED_ORDERS_AS_WRITTEN_SQL = """
SELECT DISTINCT o.event, o.messageid, o.userid, o.orderid, o.productid, o.quantity, c.categoryid, o.timestamp
FROM order_data o LEFT JOIN product_category c ON o.productid = o.productid
"""

RANKED_VIEWS_SQL = f"""
SELECT view_count, productid, category,
       CAST(row_number() OVER (PARTITION BY category ORDER BY view_count DESC, productid ASC NULLS LAST) AS INTEGER) AS rn
FROM (SELECT count(productid) AS view_count, productid, categoryid AS category
      FROM ({ENRICHED_VIEWS_SQL}) GROUP BY productid, categoryid)
"""

MOST_VIEWED_PRODUCTS_SQL = f"""
SELECT view_count, productid, category FROM ({RANKED_VIEWS_SQL}) WHERE rn <= 10 ORDER BY {_MART_ORDER_SQL}
"""

MOST_VIEWED_PRODUCTS_BY_SOURCE_SQL = f"""
SELECT source, view_count, productid, category FROM (
  SELECT *, row_number() OVER (PARTITION BY source, category ORDER BY view_count DESC, productid ASC NULLS LAST) AS rn
  FROM (SELECT source, count(productid) AS view_count, productid, categoryid AS category
        FROM ({ENRICHED_VIEWS_SQL}) GROUP BY source, productid, categoryid))
WHERE rn <= 10
"""


def _ranked_purchases_sql(enriched_sql: str, order: str) -> str:
    return f"""
SELECT CAST(sum(quantity) AS BIGINT) AS total_bought, productid, categoryid AS category,
       CAST(row_number() OVER (PARTITION BY categoryid ORDER BY {order}, productid ASC NULLS LAST) AS INTEGER) AS rn
FROM ({enriched_sql}) GROUP BY productid, categoryid
"""


RANKED_PURCHASES_SQL = _ranked_purchases_sql(ENRICHED_ORDERS_SQL, "count(quantity) DESC")
RANKED_PURCHASES_AS_WRITTEN_SQL = _ranked_purchases_sql(ENRICHED_ORDERS_AS_WRITTEN_SQL, "count(quantity) DESC")
def most_bought_products_sql(orders: str = "order_data") -> str:
    """SQL of the most bought mart over the relation ``orders``."""
    ranked = _ranked_purchases_sql(enriched_orders_sql(orders), "count(quantity) DESC")
    return f"""
SELECT total_bought, productid, category FROM ({ranked}) WHERE rn <= 10 ORDER BY {_MART_ORDER_SQL}
"""


MOST_BOUGHT_PRODUCTS_SQL = most_bought_products_sql()
MOST_BOUGHT_PRODUCTS_AS_WRITTEN_SQL = f"""
SELECT total_bought, productid, category FROM ({RANKED_PURCHASES_AS_WRITTEN_SQL}) WHERE rn <= 10 ORDER BY {_MART_ORDER_SQL}
"""
MOST_BOUGHT_PRODUCTS_BY_UNITS_SQL = f"""
SELECT total_bought, productid, category
FROM ({_ranked_purchases_sql(ENRICHED_ORDERS_SQL, "sum(quantity) DESC NULLS LAST")}) WHERE rn <= 10
ORDER BY {_MART_ORDER_SQL}
"""

CATEGORY_NUMBERS_SQL = """
SELECT category, NULLIF(regexp_extract(category, '[0-9]+'), '') AS digits,
       TRY_CAST(NULLIF(regexp_extract(category, '[0-9]+'), '') AS BIGINT) AS number
FROM (SELECT DISTINCT categoryid AS category FROM product_category WHERE categoryid IS NOT NULL)
"""

MULTI_CATEGORY_PRODUCTS_SQL = """
SELECT productid, count(DISTINCT categoryid) AS categories, list_sort(list(DISTINCT categoryid)) AS category_list
FROM product_category WHERE productid IS NOT NULL AND categoryid IS NOT NULL
GROUP BY productid HAVING count(DISTINCT categoryid) >= 2
"""
