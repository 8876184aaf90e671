"""The declarative orders flow and the books CDC flow, refreshed together.

Orders flow: JSON order files → bronze streaming table (typed, schema stored)
→ customer lookup (materialized view, replaced wholly from the JSON export)
→ validated silver (stream, left join, rule valid_order_number) → China and
France marts (materialized views).

Books flow: JSON change files → bronze change log (all text) → current books
(CDC target, SCD1, rule valid_book_number) → books per author (materialized
view, stamped) → book sales (view over the orders silver and current books,
evaluated at read).

``refresh`` folds newly landed files into every table in dependency order.
Streamed tables go on from their checkpoints.  Every other table is stored with a
note of the bronze commits that it holds, and rebuilt only when those are behind.
So a refresh that was cut off between any two steps is made good by the next one,
new files or not.  ``running`` keeps both flows loading until it is left.

``full_refresh`` rebuilds everything from all landing files.  It writes a new
storage generation (tables, checkpoints and stored schemas together) and switches
a pointer to it when done, so nothing from an earlier run can leak in and readers
see the old generation until the new one is complete.  The old one is then
removed if the same run made it; others are left for the operator.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import fs
from strata.plans.books import SALES_QUERY, author_counts, book_feed, sales, valid_book_number
from strata.plans.medallion_stream import last_commit, table_stream
from strata.operators.quality import rule_totals
from strata.plans.orders import (
    ORDER_COLUMNS,
    VALIDATED_COLUMNS,
    country_mart,
    country_mart_sql,
    customer_lookup,
    valid_order_number,
    validated_orders,
)
from strata.plans.reference_sql import CUSTOMER_LOOKUP, CURRENT_BOOKS, VALIDATED_SILVER
from strata.sources import TableSet, ensure_database, read_files, register_table, register_view, stream_files
from strata.streaming import (
    AVAILABLE_NOW,
    PROCESSING_TIME,
    CdcTarget,
    StreamGroup,
    checked_append,
    run_append,
    run_foreach_batch,
    start_append,
    start_foreach_batch,
)

DATASETS = [
    "orders_json_bronze_stream",
    "customer_lookup_refresh",
    "validated_orders_silver",
    "china_daily_customer_books",
    "france_daily_customer_books",
    "book_changes_bronze_stream",
    "current_books",
    "author_book_counts",
    "book_sales",
]

#: Tables that are replaced as a whole; the other stored ones grow.
REPLACED = ["customer_lookup_refresh", "china_daily_customer_books", "france_daily_customer_books", "author_book_counts"]

BOOK_CHANGE_COLUMNS = ["book_id", "title", "author", "category", "price", "row_status", "row_time", "landing_file"]
#: The same columns with their types, which a first file of deletes or of empty lists does not show.
ORDER_FIELDS = (
    "order_id string, order_timestamp bigint, customer_id string, quantity bigint, "
    "books array<struct<book_id: string, quantity: bigint, subtotal: bigint>>, landing_file string"
)
BOOK_CHANGE_FIELDS = ", ".join(f"{c} string" for c in BOOK_CHANGE_COLUMNS)
PROFILE_FIELDS = "customer_id string, email string, profile string, updated bigint"

COMMENTS = {
    "orders_json_bronze_stream": "Raw book orders loaded incrementally from the JSON order files",
    "customer_lookup_refresh": "Customer lookup, replaced wholly from the customer JSON export",
    "validated_orders_silver": "Orders with an order number, enriched with customer name and country",
    "china_daily_customer_books": "Books ordered per customer per day, customers in China",
    "france_daily_customer_books": "Books ordered per customer per day, customers in France",
    "book_changes_bronze_stream": "Raw book catalogue changes loaded incrementally from the change files",
    "author_book_counts": "Live books per author in the current catalogue",
}


@dataclass(frozen=True)
class Landing:
    """Landing folders of the three inputs."""

    orders: str
    books: str
    customers: str


class BookstoreFlows:
    """Both flows over one storage root."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        landing: Landing,
        cdc_buckets: int = 16,
        database: str | None = None,
    ):
        self.spark, self.root, self.landing, self.cdc_buckets = spark, root.rstrip("/"), landing, cdc_buckets
        self.database = database
        self._registered: dict[str, str] = {}

    def _register(self, gen: str, name: str) -> None:
        """Name a stored table in the catalog (with its comment), if a database is set.

        A table already registered at the same location only has its cached
        metadata refreshed; a new generation re-points it.
        """
        if self.database is None:
            return
        qualified = f"`{self.database}`.`{name}`"
        path = self.path(name, gen)
        if self._registered.get(qualified) == path:
            self.spark.catalog.refreshTable(qualified)
            return
        ensure_database(self.spark, self.database, f"{self.root}/catalog")
        if name in REPLACED:
            register_view(self.spark, qualified, path, COMMENTS[name])
        elif name == "validated_orders_silver":
            register_view(self.spark, qualified, path, COMMENTS[name], ", ".join(VALIDATED_COLUMNS))
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified}")
            register_table(self.spark, qualified, path, COMMENTS.get(name))
        self._registered[qualified] = path

    # --- storage generations ---------------------------------------------------

    @property
    def _pointer(self) -> str:
        return f"{self.root}/CURRENT"

    def generation(self) -> str | None:
        if fs.exists(self.spark, self._pointer):
            return fs.read_text(self.spark, self._pointer).strip()
        return None

    def _gen_root(self, gen: str) -> str:
        return f"{self.root}/{gen}"

    def path(self, name: str, gen: str | None = None) -> str:
        """Where a table lies now."""
        root = f"{self._gen_root(gen or self.generation())}/tables/{name}"
        return TableSet(self.spark, root).path(name) if name in REPLACED else root

    def _checkpoint(self, gen: str, name: str) -> str:
        return f"{self._gen_root(gen)}/checkpoints/{name}"

    def _schema(self, gen: str, name: str) -> str:
        return f"{self._gen_root(gen)}/schemas/{name}"

    def _quality(self, gen: str) -> str:
        return f"{self._gen_root(gen)}/quality"

    def quality_report(self) -> DataFrame:
        """Rows passed and dropped per quality rule, summed over every batch loaded."""
        return rule_totals(self.spark, self._quality(self.generation()))

    def _register_all(self, gen: str) -> None:
        """Register stored tables, then the views over them (if a database is set)."""
        for name in COMMENTS:
            if fs.exists(self.spark, f"{self._gen_root(gen)}/tables/{name}"):
                self._register(gen, name)
        if self.database is None or not fs.exists(self.spark, self._books_target(gen).target_path):
            return
        if self._registered.get("views") == gen:
            return
        db = f"`{self.database}`"
        target = self._books_target(gen).target_path
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {db}.`current_books` AS "
            f"SELECT book_id, title, author, category, price FROM parquet.`{target}` WHERE NOT _deleted"
        )
        if fs.exists(self.spark, self.path("validated_orders_silver", gen)):
            # The sales view: evaluated from the current tables at each read.
            query = SALES_QUERY.format(silver=f"{db}.`validated_orders_silver`", catalogue=f"{db}.`current_books`")
            self.spark.sql(f"CREATE OR REPLACE VIEW {db}.`book_sales` AS {query}")
            self._registered["views"] = gen

    # --- what each table holds --------------------------------------------------

    def _loaded(self, gen: str, bronze: str) -> dict:
        """The newest commit of a bronze table and the last landing file in it."""
        path, noted = self.path(bronze, gen), f"{self._gen_root(gen)}/marks/{bronze}"
        commit = last_commit(self.spark, path)
        if fs.exists(self.spark, noted) and (mark := json.loads(fs.read_text(self.spark, noted)))["commit"] == commit:
            return mark
        mark = {"commit": commit, "through": self.spark.read.parquet(path).agg(F.max("landing_file")).first()[0]}
        fs.switch_text(self.spark, noted, json.dumps(mark))
        return mark

    def _note(self, gen: str, name: str, **held: dict) -> None:
        fs.switch_text(self.spark, f"{self._gen_root(gen)}/marks/{name}", json.dumps(held))

    def held(self, name: str) -> dict[str, str]:
        """The last landing file of ``orders`` and of ``books`` that a dataset takes into account."""
        gen = self.generation()
        if name == "book_sales":  # evaluated at read
            return self.held("validated_orders_silver") | self.held("current_books")
        if name in REPLACED:
            marks = TableSet(self.spark, f"{self._gen_root(gen)}/tables/{name}").note()
        elif name == "orders_json_bronze_stream":
            marks = {"orders": self._loaded(gen, name)}
        elif name == "book_changes_bronze_stream":
            marks = {"books": self._loaded(gen, name)}
        else:
            marks = json.loads(fs.read_text(self.spark, f"{self._gen_root(gen)}/marks/{name}"))
        return {feed: mark["through"] for feed, mark in marks.items()}

    # --- refresh ---------------------------------------------------------------

    def refresh(self, mode: str = AVAILABLE_NOW, flows: tuple[str, ...] = ("orders", "books")) -> None:
        """Load only new files, then update every downstream table in order."""
        for _ in self.refresh_steps(mode, flows):
            pass

    def refresh_steps(self, mode: str = AVAILABLE_NOW, flows: tuple[str, ...] = ("orders", "books")) -> Iterator[str]:
        """The same, naming each dataset as soon as it is written.

        A caller may leave off after any of them; the next refresh does the rest.
        """
        gen = self.generation()
        if gen is None:
            self.full_refresh(mode, flows)
            yield from DATASETS
            return
        yield from self._steps(gen, mode, flows)
        self._register_all(gen)

    def full_refresh(self, mode: str = AVAILABLE_NOW, flows: tuple[str, ...] = ("orders", "books")) -> None:
        """Rebuild every table from all landing files in a new generation.

        ``flows`` limits the first load only: a new generation replaces the old
        one as a whole, so it has to hold the other flow's tables too.
        """
        old = self.generation()
        if old is not None:
            flows = ("orders", "books")
        gen = f"gen-{uuid.uuid4().hex[:12]}"
        fs.made(self._gen_root(gen))
        try:
            for _ in self._steps(gen, mode, flows):
                pass
        except BaseException:
            fs.delete_made(self.spark, self._gen_root(gen))
            raise
        fs.switch_text(self.spark, self._pointer, gen)
        self._register_all(gen)
        if old is not None:
            fs.delete_made(self.spark, self._gen_root(old))

    def _steps(self, gen: str, mode: str, flows: tuple[str, ...]) -> Iterator[str]:
        unknown = set(flows) - {"orders", "books"}
        if unknown:
            raise ValueError(f"unknown flows {sorted(unknown)}")
        if "orders" in flows:
            yield from self._orders_flow(gen, mode)
        if "books" in flows:
            yield from self._books_flow(gen, mode)

    def _replace(self, gen: str, name: str, rows: DataFrame, **held: dict) -> bool:
        """Store a table anew unless it already holds what ``held`` names."""
        stored = TableSet(self.spark, f"{self._gen_root(gen)}/tables/{name}")
        if stored.note() is not None and held and stored.note() == held:
            return False
        stored.replace({name: rows}, held)
        return True

    def _raw_orders(self, gen: str) -> DataFrame:
        return stream_files(
            self.spark, self.landing.orders, "json", self._schema(gen, "orders_json"), needed=ORDER_FIELDS
        ).select(*ORDER_COLUMNS)

    def _raw_books(self, gen: str) -> DataFrame:
        return stream_files(
            self.spark, self.landing.books, "json", self._schema(gen, "books_json"), infer_types=False, needed=BOOK_CHANGE_FIELDS
        ).select(*BOOK_CHANGE_COLUMNS)

    def _lookup(self, gen: str) -> DataFrame:
        """The customer lookup, parsed once: a stream reads it in every micro-batch."""
        return TableSet(self.spark, f"{self._gen_root(gen)}/work/customer_lookup_parsed").read("lookup")

    def _store_silver(self, gen: str):
        """Validates, stores and counts a micro-batch of bronze orders in one pass."""
        check = lambda orders, seen: validated_orders(orders, self._lookup(gen), seen)[0]
        path, name = self.path("validated_orders_silver", gen), "validated_orders_silver"
        return checked_append(check, [valid_order_number()], path, self._quality(gen), name)

    def _orders_flow(self, gen: str, mode: str) -> Iterator[str]:
        spark = self.spark
        bronze_path, silver_path = self.path("orders_json_bronze_stream", gen), self.path("validated_orders_silver", gen)
        run_append(self._raw_orders(gen), bronze_path, self._checkpoint(gen, "orders_bronze"), mode)
        yield "orders_json_bronze_stream"
        self._replace(gen, "customer_lookup_refresh", read_files(spark, self.landing.customers, "json", PROFILE_FIELDS))
        yield "customer_lookup_refresh"
        parsed = customer_lookup(spark.read.parquet(self.path("customer_lookup_refresh", gen)))
        TableSet(spark, f"{self._gen_root(gen)}/work/customer_lookup_parsed").replace({"lookup": parsed})
        orders = self._loaded(gen, "orders_json_bronze_stream")
        run_foreach_batch(table_stream(spark, bronze_path), self._store_silver(gen), self._checkpoint(gen, "orders_silver"), mode)
        yield "validated_orders_silver"
        self._note(gen, "validated_orders_silver", orders=orders)
        silver_table = spark.read.parquet(silver_path)
        for name, country in (("china_daily_customer_books", "China"), ("france_daily_customer_books", "France")):
            if self._replace(gen, name, country_mart(silver_table, country), orders=orders):
                yield name

    def _books_target(self, gen: str) -> CdcTarget:
        return CdcTarget(
            self.spark,
            f"{self._gen_root(gen)}/cdc/current_books",
            book_feed(),
            scd_type=1,
            buckets=self.cdc_buckets,
            rules=[valid_book_number()],
            quality_path=self._quality(gen),
            dataset="current_books",
        )

    def _books_flow(self, gen: str, mode: str) -> Iterator[str]:
        bronze_path, target = self.path("book_changes_bronze_stream", gen), self._books_target(gen)
        run_append(self._raw_books(gen), bronze_path, self._checkpoint(gen, "books_bronze"), mode)
        yield "book_changes_bronze_stream"
        books = self._loaded(gen, "book_changes_bronze_stream")
        target.run(table_stream(self.spark, bronze_path), self._checkpoint(gen, "books_cdc"), mode)
        yield "current_books"
        self._note(gen, "current_books", books=books)
        if self._replace(gen, "author_book_counts", author_counts(target.read()), books=books):
            yield "author_book_counts"

    @contextmanager
    def running(self, interval: str = "500 milliseconds") -> Iterator[StreamGroup]:
        """Both flows load side by side while the ``with`` block runs.

        It begins with a refresh.  The bronze tables, the orders silver and the
        current books then take in files as they land.  At the end all of them
        catch up and stop, and the tables made from them are brought up to date.
        If one stream fails, all stop and the error is raised; the next start goes
        on from the checkpoints.
        """
        self.refresh()
        spark, gen = self.spark, self.generation()
        orders, books = self.path("orders_json_bronze_stream", gen), self.path("book_changes_bronze_stream", gen)
        append = lambda rows, path, name: start_append(rows, path, self._checkpoint(gen, name), PROCESSING_TIME, interval)
        with StreamGroup() as group:
            group.add(append(self._raw_orders(gen), orders, "orders_bronze"))
            group.add(append(self._raw_books(gen), books, "books_bronze"))
            for bronze, store, name in (
                (orders, self._store_silver(gen), "orders_silver"),
                (books, self._books_target(gen).apply_batch, "books_cdc"),
            ):
                rows, checkpoint = table_stream(spark, bronze), self._checkpoint(gen, name)
                group.add(start_foreach_batch(rows, store, checkpoint, PROCESSING_TIME, interval=interval))
            yield group
            group.catch_up()
        self.refresh()

    # --- reading ---------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        """A dataset of the current generation (``book_sales`` is a view)."""
        gen = self.generation()
        if name == "current_books":
            return self._books_target(gen).read()
        if name == "book_sales":
            return sales(self.table("validated_orders_silver"), self.table("current_books"))
        if name == "validated_orders_silver":
            return self.spark.read.parquet(self.path(name, gen)).select(*VALIDATED_COLUMNS)
        return self.spark.read.parquet(self.path(name, gen))

    def table_inputs(self) -> DataFrame:
        """``table_counts`` with the last landing file of each feed that a dataset takes into account."""
        held = [(name, h.get("orders"), h.get("books")) for name in DATASETS for h in [self.held(name)]]
        named = self.spark.createDataFrame(held, "table_name string, orders_through string, books_through string")
        return self.table_counts().join(named, "table_name").select("table_name", "rows", "orders_through", "books_through")

    def table_counts(self) -> DataFrame:
        """One row per dataset with its row count, in one distributed job."""
        parts = [self.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in DATASETS]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


# --- reference SQL (DuckDB) ---------------------------------------------------


# Row counts of every dataset after loading all landing files.
REFRESH_COUNTS_SQL = f"""
    SELECT 'orders_json_bronze_stream' AS table_name, count(*) AS rows FROM book_orders
    UNION ALL SELECT 'customer_lookup_refresh', count(*) FROM customer_profiles
    UNION ALL SELECT 'validated_orders_silver', count(*) FROM ({VALIDATED_SILVER})
    UNION ALL SELECT 'china_daily_customer_books', count(*) FROM ({country_mart_sql('China')})
    UNION ALL SELECT 'france_daily_customer_books', count(*) FROM ({country_mart_sql('France')})
    UNION ALL SELECT 'book_changes_bronze_stream', count(*) FROM book_changes
    UNION ALL SELECT 'current_books', count(*) FROM ({CURRENT_BOOKS})
    UNION ALL SELECT 'author_book_counts', count(*) FROM (SELECT author FROM ({CURRENT_BOOKS}) GROUP BY author)
    UNION ALL SELECT 'book_sales', count(*) FROM (
        SELECT e.quantity FROM (SELECT quantity, unnest(books) AS book FROM ({VALIDATED_SILVER})) e
        JOIN ({CURRENT_BOOKS}) b ON e.book.book_id = b.book_id)
"""

# The same with the last landing file of each feed that a dataset depends on.
REFRESH_INPUTS_SQL = f"""
    SELECT table_name, rows,
           CASE WHEN table_name IN ('orders_json_bronze_stream', 'validated_orders_silver', 'china_daily_customer_books',
                                    'france_daily_customer_books', 'book_sales')
                THEN (SELECT max(landing_file) FROM book_orders) END AS orders_through,
           CASE WHEN table_name IN ('book_changes_bronze_stream', 'current_books', 'author_book_counts', 'book_sales')
                THEN (SELECT max(landing_file) FROM book_changes) END AS books_through
    FROM ({REFRESH_COUNTS_SQL})
"""

# Row counts of the tables that keep loading side by side, and of those made from them.
RUNNING_COUNTS_SQL = f"SELECT * FROM ({REFRESH_COUNTS_SQL}) WHERE table_name <> 'customer_lookup_refresh'"

ENRICHED_ORDERS_SILVER_SQL = f"""
    SELECT o.order_id, o.quantity, o.customer_id, c.f_name, c.l_name,
           make_timestamp(o.order_timestamp * 1000000) AS order_timestamp, o.books
    FROM book_orders o JOIN ({CUSTOMER_LOOKUP}) c ON o.customer_id = c.customer_id
    WHERE o.quantity > 0
"""

BRONZE_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM book_orders"
ORDERS_BRONZE_SQL = "SELECT order_id, order_timestamp, customer_id, quantity, books, landing_file FROM book_orders"
BOOK_CHANGES_BRONZE_SQL = (
    "SELECT book_id, title, author, category, price, row_status, row_time, landing_file FROM book_changes"
)
CUSTOMER_EXPORT_SQL = "SELECT customer_id, email, profile, updated FROM customer_profiles"
CHANGE_FEED_TIME_ORDER_SQL = f"{BOOK_CHANGES_BRONZE_SQL} ORDER BY row_time"
PRODUCT_MASTER_SQL = "SELECT jan, product_name, contents_name, release_date FROM snack_products"
