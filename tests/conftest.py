import datetime as dt
import os

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

PROJECT_TABLES = ["ping_envelopes", "campaign_snapshots", "routes", "route_archive", "push_log", "traced_pushes"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("geopush-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        first = df[c].dropna().iloc[0] if df[c].notna().any() else None
        if df[c].dtype.kind == "M" or isinstance(first, dt.date):
            df[c] = pd.to_datetime(df[c], utc=True).astype("datetime64[us, UTC]")
    return df


def assert_same_rows(spark_df, expected: pd.DataFrame, keys: list[str], float_tol: float = 1e-9):
    """Spark result equals the expected rows, matched on ``keys``, column by column."""
    got = _normalise(spark_df.toPandas())
    expected = _normalise(expected)
    assert len(got) == len(expected), (len(got), len(expected))
    m = got.merge(expected, on=keys, how="outer", indicator=True, suffixes=("_got", "_exp"))
    unmatched = m[m["_merge"] != "both"]
    assert unmatched.empty, unmatched.head().to_dict("records")
    for c in got.columns:
        if c in keys:
            continue
        a, b = m[c + "_got"], m[c + "_exp"]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            same = ((a - b).abs() <= float_tol * (1 + b.abs())) | (a.isna() & b.isna())
        else:
            same = (a == b) | (a.isna() & b.isna())
        assert same.all(), (c, m[~same][keys + [c + "_got", c + "_exp"]].head().to_dict("records"))
