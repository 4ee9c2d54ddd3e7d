"""Each model against its DuckDB statement of what it returns."""

from pathlib import Path

import pytest

from granary import warehouse
from tests.compare import diff

SQL_DIR = Path(warehouse.__file__).parent / "plans" / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
JSON_COLUMNS = {"resolve_organizations": ("response",)}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name):
    sf001 = f"{data_root}/{folder}"
    df = getattr(warehouse, name)(spark, sf001)
    sql = (SQL_DIR / f"{name}.sql").read_text()
    assert diff(df, sf001, sql, JSON_COLUMNS.get(name, ())) == ""
