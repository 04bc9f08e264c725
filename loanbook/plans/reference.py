"""Reference SQL for DuckDB that states, independently of the Spark code, what
many jobs return. Each ``sql/<job>.sql`` file is either standalone over the raw
feed views or a final SELECT appended to ``sql/warehouse_from_feeds.sql``, which
rebuilds the whole warehouse as common table expressions. Tests run both and
compare."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
WAREHOUSE_PREFIX = "warehouse_from_feeds"


def reference_sql(job: str) -> str:
    body = (SQL_DIR / f"{job}.sql").read_text()
    if body.startswith(f"-- {job}: standalone"):
        return body
    return (SQL_DIR / f"{WAREHOUSE_PREFIX}.sql").read_text() + body


def reference_jobs() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != WAREHOUSE_PREFIX)


def all_reference_sql() -> dict[str, str]:
    return {job: reference_sql(job) for job in reference_jobs()}
