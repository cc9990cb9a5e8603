"""Builders for small input tables and response bodies. All names, URLs and bodies are synthetic."""

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.sources import responses
from shelfwatch.sources.responses import ResponseFormat
from shelfwatch.sources.schemas import INPUT_TABLES, MONEY
from shelfwatch.sources.tables import Table

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY: pa.decimal128(18, 2),
    INPUT_TABLES["listing_history"]["shop"]: pa.struct(
        {"name": pa.string(), "city": pa.string(), "is_official": pa.bool_()}
    ),
}


def at(day: int, hour: float = 1) -> datetime:
    """Return a UTC timestamp in January 2024. Days 0 and below fall in December 2023."""
    return datetime(2023, 12, 31, tzinfo=UTC) + timedelta(days=day, hours=hour)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Iterable]) -> DataFrame:
    """Create a DataFrame from rows, using Arrow to avoid starting a Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def get_file_mtimes(folder: str) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under `folder`."""
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
    assert mtimes
    return mtimes


def get_table_path(table: Table) -> Path:
    return Path(table.path.removeprefix("file:"))


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files so that reading them fails. File sizes are preserved."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file, content in contents.items():
        file.write_bytes(b"?" * len(content))
    yield
    for file, content in contents.items():
        assert file.exists(), f"{file} was moved"
        file.write_bytes(content)


def write_table(path: Path, table: str, rows: Iterable[tuple | dict]) -> None:
    column_types = INPUT_TABLES[table]
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables to `folder`. Omitted tables are written empty."""
    assert tables.keys() <= INPUT_TABLES.keys()
    for table in INPUT_TABLES:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def sighting(
    name: str | None = "Mirasa Goreng 85g", city: str | None = "Depok", **overrides
) -> dict:
    """Build a listing history row, with optional field overrides."""
    return {
        "listing_id": "1",
        "product_id": 1,
        "keyword": "mirasa goreng 85g",
        "search_type": "found",
        "scraped_at": at(15),
        "listing_name": name,
        "price": "Rp2.400",
        "url": "https://example.com/toko/mie?src=s",
        "shop_id": "s1",
        "shop": {"name": "Toko", "city": city, "is_official": False},
    } | overrides


def body(response_format: ResponseFormat, payload: object, **json_options) -> str:
    """Build a JSON response body with `payload` nested under the format's root path."""
    for name in reversed(response_format.root.split(".")):
        payload = {name: payload}
    return json.dumps(payload, **json_options)


def search_body(
    products: list | None, *suggestions: tuple[str | None, list | None]
) -> str:
    groups = [
        {"keyword": keyword, "product": results} for keyword, results in suggestions
    ]
    return body(
        responses.SEARCH, {"products": products, "related": {"otherRelated": groups}}
    )


def detail_body(base: tuple, *variants: tuple) -> str:
    """Build a detail page response body from (name, price, stock) offer tuples."""
    name, price, stock = base
    content = {"name": name, "price": {"value": price}, "stock": {"value": stock}}
    children = [
        {"productName": n, "price": p, "stock": {"stock": s}} for n, p, s in variants
    ]
    components = [
        {"name": "product_content", "data": [content]},
        {"name": "new_variant_options", "data": [{"children": children}]},
    ]
    return body(responses.DETAIL, {"components": components})


def showcase_body(*showcases: tuple) -> str:
    """Build a shop's showcase response body from (id, title, type) tuples."""
    result = [dict(zip(("id", "title", "type"), showcase)) for showcase in showcases]
    return body(responses.SHOWCASES, {"result": result})


def shop_item(listing_id: str, price: str | None = "Rp1.000", **fields) -> dict:
    return {
        "product_id": listing_id,
        "name": "Teh",
        "price": {"text_idr": price},
    } | fields


def page_body(*items: dict, last: bool = False) -> str:
    return body(
        responses.SHOP_PAGE, {"links": {"next": "" if last else "/more"}, "data": items}
    )
