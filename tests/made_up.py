"""Test data generators and I/O helpers. All values, including malformed ones, are synthetic."""

import csv
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from couponworks.sources import schemas

SCHEMAS = {
    "online_log": schemas.ONLINE_LOG,
    "offline_train": schemas.OFFLINE_TRAIN,
    "offline_test": schemas.OFFLINE_TEST,
    "online_feed": schemas.ONLINE_FEED,
    "merchant_history": schemas.MERCHANT_TABLE,
}

HEADER = "User_id,Merchant_id,Action,Coupon_id,Discount_rate,Date_received,Date"

MISSING = [None, "", "null"]
IDS = (
    MISSING
    + '7|07|7 | 7|9|10|100|NULL| |a,b|a"b|"q"|#1|x\\|券1|𝒜|ｚ|99999999999'.split("|")
)
COUPONS = IDS + ["fixed", "Fixed", " null"]
OFFERS = MISSING + (
    "0.9| 0.9|.5|5.|1e2|1e999|-0|NaN|Infinity|1d|0x10|1_0|0,85|１|fixed|150:20|30:5|x:20|20:|:|"
    "20: 5 |100:10:00|100:10:x|0:5:00|-2:5:00|x:5:00|1:2:3:4|60：6|000:5|007:02|1234567890:1|"
    "999999999:999999999|5:1:|0.9\t|-900000"
).split("|")
DISTANCES = MISSING + "0|1|2|5|10|11|010|2.5|-1| 3|far|10+|NaN|1e1|+4|٣|5000".split("|")
DAYS = (
    "20231230|20231231|20240101|20240105|20240115|20240116|20240120|20240121|20240131|20240201|"
    "20240229|20240301|20240510|20240511|20241111|20241112"
).split("|")
DATES = MISSING + (
    "20230229|19000229|20000229|20240230|20240431|20241399|20240100|00000101|00010101|15821010|"
    "99991201|202403|202404|202403xx|2024-03-05|20240105 | 20240110|+2024010|202401 5|202401-5|"
    "2024011.|２０２４０１０５|2024010é|NULL|N/A|020240106|99999999999999999999|100000000000000000003"
).split("|")

MALFORMED_LINES = [
    None,
    "",
    "   ",
    "\t",
    HEADER,
    ",".join(f'"{name}"' for name in HEADER.split(",")),
    f"\N{BYTE ORDER MARK}{HEADER}",
    "uid,shop,act,voucher,offer,taken,paid",
    "1,2,1",
    '"1"',
    "1,2,1,7,0.9,20240101",
    "1,2,1,7,0.9,20240101,20240102,",
    "1,2,1,7,0.9,20240101,20240102,app,2",
    ",,,,,,",
    '"","","","","","",""',
    ",2,1,7,0.9,20240101,20240102",
    "x," * 25_000,
    "u,m,1,7,0.9\uffff,20240101,20240102",
    "\0u,m,1,\0,0.9,20240101,20240102",
]


def generate_dirty_tables(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate all five tables from small pools of mostly dirty values, with duplicate rows."""
    rng = random.Random(seed)
    ids = IDS + ["7", "9"] * 10
    coupons = COUPONS + ["7", "9", "null"] * 6
    dates = DATES + DAYS * 4 + ["null"] * 12

    def sample_rows(count, *pools):
        sampled = [tuple(rng.choice(pool) for pool in pools) for _ in range(count)]
        return sampled + sampled[:40] + sampled[:1] * 30 + [(None,) * len(pools)]

    online = (
        ids,
        ids,
        MISSING + ["0", "0", "1", "2", "buy"],
        coupons,
        OFFERS,
        dates,
        dates,
    )
    offline = (ids, ids, coupons, OFFERS, DISTANCES, dates, dates)
    counts = [None, 0, 0, 1, 1, 2, 30, 57, 743, -1, 2_147_483_647]

    lines = [
        _to_csv_line(row, quote_all=rng.random() < 0.3)
        for row in sample_rows(400, *online)
    ]
    lines += MALFORMED_LINES * 2
    rng.shuffle(lines)
    feed = [(2**40 + i % 3, i // 3 + 1, line) for i, line in enumerate(lines)]
    return {
        "online_log": sample_rows(1500, *online),
        "offline_train": sample_rows(1500, *offline),
        "offline_test": sample_rows(500, *offline[:-1]),
        "online_feed": feed + rng.sample(feed, 80),
        "merchant_history": sample_rows(
            120, IDS[:-3] + ["closed"], counts, counts, counts
        ),
    }


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table to ``data_dir`` as two Parquet files; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        for part in range(2):
            write_parquet(
                data_dir / f"{name}.parquet" / f"{part}.parquet", rows[part::2], schema
            )
    return str(data_dir)


def write_parquet(path: Path, rows: list[tuple], schema: StructType) -> None:
    """Write rows to one Parquet file atomically, so a running stream never sees a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    staging_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(rows, schema), staging_path)
    staging_path.rename(path)


def write_csv_log(path: Path, rows: list[tuple], schema: StructType) -> str:
    """Write rows to one CSV file with the standard header, without Spark."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        header = [schemas.CSV_HEADERS.get(name, name) for name in schema.names]
        csv.writer(file, lineterminator="\n").writerows([header, *rows])
    return str(path)


def read_rows(data_dir: str, name: str) -> list[tuple]:
    """Read a Parquet table in ``data_dir`` as tuples, without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def table(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from rows and a StructType or DDL schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def _to_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _to_csv_line(row: tuple, quote_all: bool) -> str:
    def format_field(text: str) -> str:
        needs_quotes = quote_all or "," in text or '"' in text
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    return ",".join(format_field(value or "") for value in row)
