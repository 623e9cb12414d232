import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from landed_lines import DAY1, DAY2, TOPIC

TABLES = ["watch_list_export", "topic_records", "landing_lines", "daily_scores",
          "stored_ratings", "profile_exports", "profile_lists"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("reelrank-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def normalise(rows) -> list[tuple]:
    """Rows as sorted tuples, doubles rounded to 12 significant digits."""
    def cell(v):
        if isinstance(v, float):
            return float(f"{v:.12g}")
        if isinstance(v, (bytes, bytearray, memoryview)):
            return bytes(v)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


def _land(root, day, name, lines):
    folder = os.path.join(root, TOPIC, day)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write("".join(line + "\n" for line in lines))


@pytest.fixture()
def landing():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _land(root, "26-04-15", f"{TOPIC}.100", DAY1[:3])
    _land(root, "26-04-15", f"{TOPIC}.200", DAY1[3:])
    _land(root, "26-04-15", "other.300", ['{"user_name": "zed", "anime_id": 9, "score": 1, "status": 2}'])
    _land(root, "26-04-16", f"{TOPIC}.300.tmp", DAY2)
    _land(root, "bad-folder", f"{TOPIC}.400", DAY2)
    return root
