"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""


def is_present(column: str) -> str:
    """Build a predicate checking that a column is not null, empty or the literal ``'null'``."""
    return f"coalesce({column} NOT IN ('', 'null'), false)"


def parse_double(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double, yielding null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast(trim({expr}, ' ') AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END)"


def parse_integer(expr: str, sql_type: str = "BIGNUM") -> str:
    """Build SQL that parses an integer (arbitrary precision by default), yielding null if malformed."""
    digits = f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN trim({expr}, ' ') END"
    return f"CAST({digits} AS {sql_type})"


def parse_date(expr: str) -> str:
    """Build SQL that parses a ``yyyyMMdd`` date, yielding null if invalid."""
    format_check = f"regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001'"
    return f"(CASE WHEN {format_check} THEN CAST(try_strptime({expr}, '%Y%m%d') AS DATE) END)"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for the ratio of two counts, rounded half away from zero to four decimal places."""
    return f"(sign({numerator}) * ((20000 * abs({numerator}) + {denominator}) // nullif(2 * {denominator}, 0)) / 1e4)"


HAS_COUPON = "coalesce(coupon_id NOT IN ('', 'null', 'fixed'), false)"
HAS_PURCHASE = is_present("date_used")
IS_REDEMPTION = f"({HAS_COUPON} AND {HAS_PURCHASE})"
IS_CONSUMPTION = f"({HAS_COUPON} OR {HAS_PURCHASE})"
ACTIVITY_DATE = parse_date(f"if({HAS_PURCHASE}, date_used, date_received)")

CLASS_COUNTS = f"""
    count(*) FILTER ({HAS_COUPON} AND NOT {HAS_PURCHASE}) AS negative_count,
    count(*) FILTER ({HAS_PURCHASE} AND NOT {HAS_COUPON}) AS normal_count,
    count(*) FILTER ({IS_REDEMPTION}) AS positive_count"""

LAG_DAYS = f"({parse_date('date_used')} - {parse_date('date_received')})"
IN_WINDOW_BY_DATE_DIFF = f"coalesce({LAG_DAYS} BETWEEN 0 AND 15, false)"
IN_WINDOW_BY_INT_DIFF = f"coalesce({parse_integer('date_used')} - {parse_integer('date_received')} BETWEEN 0 AND 15, false)"

RECEIPTS = f"""(
    SELECT *, {parse_date("date_received")} AS received_on, {parse_date("date_used")} AS used_on,
           {IN_WINDOW_BY_DATE_DIFF} AS redeemed
    FROM offline_train
    WHERE {is_present("coupon_id")} AND {parse_date("date_received")} IS NOT NULL)"""

FEED_FIELDS = """(
    SELECT file_id, line_no, raw_line,
           [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT DISTINCT * FROM online_feed)
    WHERE line_no <> 1 AND trim(raw_line, ' ') <> '')"""
IS_VALID_FEED_ROW = "(len(fields) = 7 AND fields[1] IS DISTINCT FROM 'User_id')"
FEED_COLUMNS = """
    fields[1] AS user_id, fields[2] AS merchant_id, fields[3] AS action_code,
    fields[4] AS coupon_id, fields[5] AS discount_rate, fields[6] AS date_received,
    fields[7] AS date_used"""
