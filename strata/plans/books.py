"""Book catalogue change feed: current books, history, authors and sales.

The feed's sequence is ``row_time`` read as an instant (its offset honoured),
a delete is ``row_status = 'DELETE'``, and rows without a ``book_id`` are
dropped by rule ``valid_book_number``.  Payload columns stay text exactly as
given.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import fs
from strata.functions import change_instant, epoch_to_instant, instant_utc_midnight
from strata.operators import ChangeFeed, Rule, asof_join, cdc, expect_or_drop
from strata.plans import inputs
from strata.plans.orders import customer_lookup, validated_orders, write_mart
from strata.plans.reference_sql import BOOK_CHANGES, BOOK_PAYLOAD_DESC, CURRENT_BOOKS, VALIDATED_SILVER, ts_of_instant

BOOK_PAYLOAD = ["title", "author", "category", "price"]
def book_feed() -> ChangeFeed:
    """Key book_id, sequence row_time as an instant, delete on row_status DELETE."""
    return ChangeFeed(
        keys=["book_id"],
        sequence=change_instant("row_time"),
        delete_when=F.col("row_status") == F.lit("DELETE"),
        payload=BOOK_PAYLOAD,
    )


def book_log(changes: DataFrame) -> DataFrame:
    """A target's stored changes with plain names: the book, its payload, ``sequence`` and ``deleted``."""
    return changes.select("book_id", *BOOK_PAYLOAD, F.col(cdc.SEQ).alias("sequence"), F.col(cdc.DELETED).alias("deleted"))


def valid_book_number() -> Rule:
    """Rule: a change must name a book."""
    return Rule("valid_book_number", F.col("book_id").isNotNull())


def valid_changes(changes: DataFrame, observation=None) -> DataFrame:
    return expect_or_drop(changes, [valid_book_number()], observation)[0]


def current_books_of(changes: DataFrame) -> DataFrame:
    """SCD type 1 of the book feed: one row per live book."""
    return cdc.scd1(valid_changes(changes), book_feed())


def book_history_of(changes: DataFrame) -> DataFrame:
    """SCD type 2 of the book feed: every version with ``[__START_AT, __END_AT)``."""
    return cdc.scd2(valid_changes(changes), book_feed())


def author_counts(current: DataFrame) -> DataFrame:
    """Live books per author (exact text; null is its own group), stamped now."""
    return current.groupBy("author").agg(
        F.count(F.lit(1)).alias("books_count"), F.current_timestamp().alias("updated_time")
    )


#: The sales of books still in the catalogue; ``silver`` and ``catalogue`` name the tables.
SALES_QUERY = """
    WITH ordered AS (SELECT explode(books.book_id) AS book_id, quantity FROM {silver})
    SELECT title, quantity FROM {catalogue} JOIN ordered USING (book_id)
"""


def sales(silver: DataFrame, current: DataFrame) -> DataFrame:
    """One row per ordered book element still in the catalogue.

    ``quantity`` is the order's quantity repeated on each matching element, not
    the element's own quantity, so summing it overcounts multi-book orders.
    Sales of deleted books vanish and retitled books show the new title.
    """
    return silver.sparkSession.sql(SALES_QUERY, silver=silver, catalogue=current)


def sales_totals(orders: DataFrame, profiles: DataFrame, current: DataFrame, by: str) -> DataFrame:
    """Sales summed per current ``by`` (title or author) of the ordered books.

    Same rows as summing ``sales`` per ``by``, but reduced to one row per book
    before the catalogue is joined.  An order counts once for each profile row
    of its customer, as in the validated silver's left join.
    """
    times = profiles.groupBy("customer_id").agg(F.count(F.lit(1)).alias("times"))
    ordered = orders.where("order_id is not null").select("customer_id", "quantity", F.col("books.book_id").alias("ids"))
    lines = ordered.join(times, "customer_id", "left").select(
        F.explode("ids").alias("book_id"), "quantity", F.coalesce("times", F.lit(1)).alias("times")
    )
    per_book = lines.groupBy("book_id").agg(F.sum("times").alias("n"), F.sum(F.col("quantity") * F.col("times")).alias("q"))
    matched = per_book.join(current.select("book_id", by), "book_id", "inner")
    return matched.groupBy(by).agg(
        F.sum("n").cast("long").alias("sale_rows"), F.sum("q").cast("long").alias("quantity_total")
    )


def category_sales_by_day(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Order lines per category and UTC day, by the category current at order time.

    Each book element of an order with an order number is matched (as-of join)
    to the catalogue version of its book current at the order time; a line
    whose book had no live version then keeps a null category.
    """
    lines = orders.filter(F.col("order_id").isNotNull()).select(
        epoch_to_instant("order_timestamp").alias("order_time"), F.explode("books").alias("b")
    )
    lines = lines.select(
        F.col("b.book_id").alias("book_id"),
        "order_time",
        F.col("b.quantity").alias("quantity"),
        F.col("b.subtotal").alias("subtotal"),
    )
    matched = asof_join(lines, history, ["book_id"], "order_time", "__START_AT", "__END_AT", ["category"])
    return matched.groupBy("category", instant_utc_midnight("order_time").alias("order_date")).agg(
        F.count(F.lit(1)).alias("sale_lines"),
        F.sum("quantity").cast("long").alias("books_sold"),
        F.sum("subtotal").cast("long").alias("revenue"),
    )


# --- jobs over a source folder ------------------------------------------------


def current_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the current catalogue (SCD1 target) and return it."""
    path = f"{fs.new_run_folder(spark, 'current_books')}/target"
    fs.store(current_books_of(inputs.book_changes(spark, source_dir)), path, "overwrite")
    return spark.read.parquet(path)


def book_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the catalogue history (SCD2 table) and return it."""
    path = f"{fs.new_run_folder(spark, 'book_history')}/history"
    fs.store(book_history_of(inputs.book_changes(spark, source_dir)), path, "overwrite")
    return spark.read.parquet(path)


def deleted_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """Books whose latest change is a delete, with the delete instant."""
    return cdc.deleted_keys(valid_changes(inputs.book_changes(spark, source_dir)), book_feed(), "deleted_at")


DEFAULT_AS_OF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def books_as_of(spark: SparkSession, source_dir: str, at: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The catalogue as it stood at instant ``at`` (inclusive)."""
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    cutoff = F.timestamp_micros(F.lit((at.astimezone(timezone.utc) - epoch) // timedelta(microseconds=1)))
    return cdc.as_of(valid_changes(inputs.book_changes(spark, source_dir)), book_feed(), cutoff)


def author_book_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold: live books per author, stored and replaced on each refresh."""
    counts = author_counts(current_books_of(inputs.book_changes(spark, source_dir)))
    return write_mart(spark, source_dir, counts, "author_book_counts")


def _silver(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = inputs.book_orders(spark, source_dir)
    return validated_orders(orders, customer_lookup(inputs.customer_profiles(spark, source_dir)))[0]


def book_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales view: evaluated from current inputs at each read."""
    return sales(_silver(spark, source_dir), current_books_of(inputs.book_changes(spark, source_dir)))


def title_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per current title: sale_rows and quantity_total."""
    return sales_totals(
        inputs.book_orders(spark, source_dir),
        inputs.customer_profiles(spark, source_dir),
        current_books_of(inputs.book_changes(spark, source_dir)),
        "title",
    )


def daily_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Books sold per category per UTC day, by the category at order time."""
    return category_sales_by_day(
        inputs.book_orders(spark, source_dir), book_history_of(inputs.book_changes(spark, source_dir))
    )


def book_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every catalogue version with its price as a number.

    Prices arrive as text: padded values are trimmed, ``12.00`` reads as 12,
    and text that is not a number (``N/A``, empty) gives a null amount.
    """
    history = book_history_of(inputs.book_changes(spark, source_dir))
    amount = F.trim(F.col("price")).try_cast("decimal(18,2)")
    return history.select(
        "book_id", "title", "category", "price", amount.alias("price_amount"), "__START_AT", "__END_AT"
    )


def author_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, books and order lines per current author per UTC month.

    Book elements of orders with an order number and a time are reduced per
    (book, month) before the single join to the current catalogue, so a
    bestseller costs one row per month; sales of deleted books drop out and
    a retitled or re-authored book counts for its current author.
    """
    orders = inputs.book_orders(spark, source_dir).filter(
        F.col("order_id").isNotNull() & F.col("order_timestamp").isNotNull()
    )
    utc_day = F.date_from_unix_date(F.floor(F.col("order_timestamp") / 86400).cast("int"))
    month = F.make_date(F.year(utc_day), F.month(utc_day), F.lit(1)).alias("month")
    per_book = (
        orders.select(month, F.explode("books").alias("b"))
        .groupBy(F.col("b.book_id").alias("book_id"), "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("b.quantity").alias("books"),
            F.sum("b.subtotal").alias("revenue"),
        )
    )
    current = current_books_of(inputs.book_changes(spark, source_dir)).select("book_id", "author")
    matched = per_book.join(current, "book_id", "inner")
    return matched.groupBy("author", "month").agg(
        F.sum("revenue").cast("long").alias("revenue"),
        F.sum("books").cast("long").alias("books_sold"),
        F.sum("lines").cast("long").alias("sale_lines"),
    )


def category_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price changes per category and UTC month, from consecutive catalogue versions.

    A change is a version directly followed by another version of the same
    book (no delete in between) whose numeric price differs; both prices must
    read as numbers.  Category and month come from the newer version.
    ``mean_relative_change`` averages (new - old) / old over changes with a
    non-zero old price.  Versions are paired with their successors by an
    equi-join on (book, start), never all with all.
    """
    history = book_price_history(spark, source_dir)
    newer = history.select(
        "book_id",
        F.col("__START_AT").alias("__END_AT"),
        F.col("price_amount").alias("new_price"),
        "category",
    )
    pairs = history.select("book_id", "__END_AT", F.col("price_amount").alias("old_price")).join(
        newer, ["book_id", "__END_AT"], "inner"
    )
    changed = pairs.filter(
        F.col("old_price").isNotNull() & F.col("new_price").isNotNull() & (F.col("old_price") != F.col("new_price"))
    )
    secs = F.unix_seconds(F.col("__END_AT"))
    utc_day = F.date_from_unix_date(F.floor(secs / 86400).cast("int"))
    month = F.make_date(F.year(utc_day), F.month(utc_day), F.lit(1)).alias("month")
    ratio = F.when(
        F.col("old_price") != 0,
        (F.col("new_price").cast("double") - F.col("old_price").cast("double")) / F.col("old_price").cast("double"),
    )
    return changed.groupBy("category", month).agg(
        F.count(F.lit(1)).alias("price_changes"), F.round(F.avg(ratio), 6).alias("mean_relative_change")
    )


def author_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per current author of the ordered books."""
    return sales_totals(
        inputs.book_orders(spark, source_dir),
        inputs.customer_profiles(spark, source_dir),
        current_books_of(inputs.book_changes(spark, source_dir)),
        "author",
    )


# --- reference SQL (DuckDB) ---------------------------------------------------

# The change log after it was compacted: every book's latest change, deletes too.
COMPACTED_BOOK_LOG_SQL = f"""
    SELECT book_id, title, author, category, price, {ts_of_instant('seq')} AS sequence, del AS deleted FROM (
        SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY seq DESC, del DESC, {BOOK_PAYLOAD_DESC}) AS rn
        FROM ({BOOK_CHANGES}))
    WHERE rn = 1
"""


CURRENT_BOOKS_SQL = CURRENT_BOOKS

BOOK_HISTORY_SQL = f"""
    WITH v AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY book_id, seq ORDER BY del DESC, {BOOK_PAYLOAD_DESC}) AS rn
            FROM ({BOOK_CHANGES})) WHERE rn = 1),
    h AS (SELECT *, lead(seq) OVER (PARTITION BY book_id ORDER BY seq) AS nxt FROM v)
    SELECT book_id, title, author, category, price,
           {ts_of_instant('seq')} AS __START_AT, {ts_of_instant('nxt')} AS __END_AT
    FROM h WHERE NOT del
"""

DELETED_BOOKS_SQL = f"""
    SELECT book_id, {ts_of_instant('seq')} AS deleted_at FROM (
        SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY seq DESC, del DESC) AS rn
        FROM ({BOOK_CHANGES}))
    WHERE rn = 1 AND del
"""

BOOKS_AS_OF_SQL = f"""
    SELECT book_id, title, author, category, price FROM (
        SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY seq DESC, del DESC, {BOOK_PAYLOAD_DESC}) AS rn
        FROM ({BOOK_CHANGES}) WHERE seq <= TIMESTAMPTZ '2026-04-01 00:00:00+00')
    WHERE rn = 1 AND NOT del
"""

BOOK_SALES_SQL = f"""
    WITH e AS (SELECT quantity, unnest(books) AS book FROM ({VALIDATED_SILVER}))
    SELECT b.title, e.quantity FROM e JOIN ({CURRENT_BOOKS}) b ON e.book.book_id = b.book_id
"""


def _sales_totals_sql(by: str) -> str:
    return f"""
    WITH e AS (SELECT quantity, unnest(books) AS book FROM ({VALIDATED_SILVER}))
    SELECT b.{by}, count(*) AS sale_rows, CAST(sum(e.quantity) AS BIGINT) AS quantity_total
    FROM e JOIN ({CURRENT_BOOKS}) b ON e.book.book_id = b.book_id
    GROUP BY b.{by}
"""


TITLE_SALES_TOTALS_SQL = _sales_totals_sql("title")
AUTHOR_SALES_TOTALS_SQL = _sales_totals_sql("author")

DAILY_CATEGORY_SALES_SQL = f"""
    WITH lines AS (
        SELECT b.book_id, make_timestamp(order_timestamp * 1000000) AS t, order_timestamp AS e,
               b.quantity AS q, b.subtotal AS s
        FROM (SELECT order_timestamp, unnest(books) AS b FROM book_orders WHERE order_id IS NOT NULL)),
    h AS ({BOOK_HISTORY_SQL})
    SELECT h.category, make_timestamp((l.e - ((l.e % 86400) + 86400) % 86400) * 1000000) AS order_date,
           count(*) AS sale_lines, CAST(sum(l.q) AS BIGINT) AS books_sold, CAST(sum(l.s) AS BIGINT) AS revenue
    FROM lines l LEFT JOIN h
      ON l.book_id = h.book_id AND l.t >= h.__START_AT AND (h.__END_AT IS NULL OR l.t < h.__END_AT)
    GROUP BY ALL
"""

BOOK_PRICE_HISTORY_SQL = f"""
    SELECT book_id, title, category, price, TRY_CAST(trim(price) AS DECIMAL(18, 2)) AS price_amount,
           __START_AT, __END_AT
    FROM ({BOOK_HISTORY_SQL})
"""

CATEGORY_PRICE_CHANGES_SQL = f"""
    WITH h AS ({BOOK_PRICE_HISTORY_SQL}),
    c AS (
        SELECT n.category, n.__START_AT AS changed_at, o.price_amount AS old_price, n.price_amount AS new_price
        FROM h o JOIN h n ON o.book_id = n.book_id AND o.__END_AT = n.__START_AT
        WHERE o.price_amount IS NOT NULL AND n.price_amount IS NOT NULL AND o.price_amount <> n.price_amount)
    SELECT category, make_date(year(changed_at), month(changed_at), 1) AS month, count(*) AS price_changes,
           round(avg(CASE WHEN old_price <> 0
                          THEN (CAST(new_price AS DOUBLE) - CAST(old_price AS DOUBLE)) / CAST(old_price AS DOUBLE) END), 6)
               AS mean_relative_change
    FROM c GROUP BY ALL
"""

AUTHOR_REVENUE_BY_MONTH_SQL = f"""
    WITH e AS (
        SELECT DATE '1970-01-01' + CAST(floor(order_timestamp / 86400) AS INTEGER) AS d, unnest(books) AS b
        FROM book_orders WHERE order_id IS NOT NULL AND order_timestamp IS NOT NULL)
    SELECT c.author, make_date(year(e.d), month(e.d), 1) AS month,
           CAST(sum(e.b.subtotal) AS BIGINT) AS revenue, CAST(sum(e.b.quantity) AS BIGINT) AS books_sold,
           count(*) AS sale_lines
    FROM e JOIN ({CURRENT_BOOKS}) c ON e.b.book_id = c.book_id
    GROUP BY ALL
"""
