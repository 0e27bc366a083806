"""Small input tables for tests. All platforms, companies and adverts are fictional."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from jobweave.sources.schemas import DATA_TABLES, RULE_TABLES

SCHEMAS = DATA_TABLES | RULE_TABLES


def _rows_to_dicts(table, *rows):
    return [dict(zip(SCHEMAS[table].names, row, strict=True)) for row in rows]


_ALPHA_FIELD_MAPPING = [
    ("id", "source_posting_id"),
    ("company", "company_name"),
    ("title", "raw_title"),
    ("headline", "raw_title"),
    ("pay.text", "salary_text"),
    ("body", "description_raw"),
]
_BETA_FIELD_MAPPING = [
    ("求人番号", "source_posting_id"),
    ("title", "company_name"),
    ("職種", "raw_title"),
]

RULES = {
    "platforms": _rows_to_dicts(
        "platforms",
        ("alpha", 0.4, 0.5, 0.0, ["alpha", "アルファ"], None, _ALPHA_FIELD_MAPPING),
        ("beta", 0.1, 0.8, 0.9, ["beta", "beta agent"], "no-", _BETA_FIELD_MAPPING),
        ("quiet", 0.5, 0.1, 0.0, ["quiet"], None, [("id", "source_posting_id")]),
    ),
    "title_rules": _rows_to_dicts(
        "title_rules",
        ("データエンジニア", "data"),
        ("データ基盤エンジニア", "data"),
        ("基盤エンジニア", "platform"),
        ("SRE", "platform"),
        ("QAエンジニア", "quality"),
        ("AIエンジニア", "data"),
    ),
    "tier_rules": _rows_to_dicts(
        "tier_rules",
        ("junior", 1, 310, 500, "mid", ["経験1年以上", "実務1年以上"]),
        ("mid", 3, 500, 700, "senior", ["経験3年以上", "実務3年以上"]),
        ("senior", 5, 700, 900, "mid", ["経験5年以上", "実務5年以上"]),
    ),
    "skill_aliases": _rows_to_dicts(
        "skill_aliases",
        ("python", "Python"),
        ("パイソン", "Python"),
        ("java", "Java"),
        ("javascript", "JavaScript"),
        ("sql", "SQL"),
        ("sql server", "SQL Server"),
        ("server", "Server"),
        ("c", "C"),
        ("c++", "C++"),
        ("snowflake", "Snowflake"),
    ),
    "places": _rows_to_dicts(
        "places",
        ("東京都", 60, ["東京都", "東京", "tokyo"]),
        ("京都府", 10, ["京都府", "京都"]),
        ("フルリモート", 30, ["フルリモート", "full remote"]),
    ),
    "blocked_companies": _rows_to_dicts(
        "blocked_companies", ("株式会社キンシ",), ("Unseen合同会社",)
    ),
}


def day(offset):
    """Return the UTC timestamp `offset` days after 2026-01-01. Day 181 is July 1."""
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=offset)


def make_description(sentences):
    """Build a description with one sentence per character or item in `sentences`."""
    return "".join(f"文{sentence}です。" for sentence in sentences)


def make_record(record_id, **columns):
    """Build a valid raw record with its own posting ID and `loaded_at` equal to `fetched_at`; override via `columns`."""
    defaults = {
        "record_id": record_id,
        "source_platform": "alpha",
        "source_posting_id": str(record_id),
        "company_name": "株式会社テスト",
        "raw_title": "データエンジニア",
        "fetched_at": day(0),
        "loaded_at": columns.get("fetched_at", day(0)),
    }
    return defaults | columns


def add_file(folder, table, rows):
    """Append rows to a table as a new Parquet file."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), part_file
    )


def write_tables(folder, **tables):
    for name in SCHEMAS:
        add_file(folder, name, (RULES | tables).get(name, []))
    return str(folder)


def read_arrow(folder, table):
    return pq.read_table(Path(folder, f"{table}.parquet"))


def read_table(folder, table):
    return read_arrow(folder, table).to_pylist()


def frame(spark, table, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table]))
    )
