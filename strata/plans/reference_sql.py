"""Shared fragments of the reference SQL (DuckDB dialect) for the jobs.

Each job module keeps a top-level ``*_SQL`` constant stating, in plain SQL over
the input tables, what the job returns; the tests run it in DuckDB and compare
results.  These fragments are the common parts: the profile fields, the
validated silver, and the normalised book feed.
"""

# customer_id with names and country from the profile JSON (null when invalid).
CUSTOMER_LOOKUP = """
    SELECT customer_id,
           CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.first_name') END AS f_name,
           CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.last_name') END AS l_name,
           CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.address.country') END AS country
    FROM customer_profiles
"""

# Epoch seconds to a UTC timestamp, and to UTC midnight.
def epoch_ts(expr: str) -> str:
    return f"make_timestamp(({expr}) * 1000000)"


def epoch_day(expr: str) -> str:
    return f"make_timestamp((({expr}) - ((({expr}) % 86400) + 86400) % 86400) * 1000000)"


VALIDATED_SILVER = f"""
    SELECT o.order_id, o.quantity, o.customer_id, c.f_name, c.l_name,
           {epoch_ts('o.order_timestamp')} AS order_timestamp, o.books, c.country
    FROM book_orders o LEFT JOIN ({CUSTOMER_LOOKUP}) c ON o.customer_id = c.customer_id
    WHERE o.order_id IS NOT NULL
"""

# Book feed: valid keys, sequence as an instant, delete flag.
BOOK_CHANGES = """
    SELECT book_id, title, author, category, price, landing_file, row_status,
           coalesce(row_status = 'DELETE', false) AS del,
           try_cast(row_time AS TIMESTAMPTZ) AS seq
    FROM book_changes
    WHERE book_id IS NOT NULL AND try_cast(row_time AS TIMESTAMPTZ) IS NOT NULL
"""

BOOK_PAYLOAD_DESC = "title DESC NULLS LAST, author DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST"

CURRENT_BOOKS = f"""
    SELECT book_id, title, author, category, price FROM (
        SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY seq DESC, del DESC, {BOOK_PAYLOAD_DESC}) AS rn
        FROM ({BOOK_CHANGES}))
    WHERE rn = 1 AND NOT del
"""


def ts_of_instant(expr: str) -> str:
    return f"make_timestamp(epoch_us({expr}))"
