import math
import os
import tempfile

import pytest

from adlens.session import build_session

PROJECT_TABLES = ["ad_events", "log_lines", "app_dict_lines", "app_names", "stop_word_lines",
                  "geo_replies", "area_cells", "province_buckets"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR; tests skip if it is absent."""
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4,
                            extra={"spark.ui.showConsoleProgress": "false",
                                   "spark.checkpoint.dir": tempfile.mkdtemp(prefix="adlens-test-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return Approx(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


class Approx:
    """A float that equals another within 1e-9 (relative or absolute); NaN equals NaN."""

    def __init__(self, value: float):
        self.value = value

    def __eq__(self, other):
        if not isinstance(other, Approx):
            return NotImplemented
        a, b = self.value, other.value
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)

    def __repr__(self):
        return "~" + ("NaN" if math.isnan(self.value) else f"{self.value:.3f}")


def _sort_key(row):
    return repr(tuple(x for x in row if not isinstance(x, Approx))) + repr(row)


def normalize(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_sort_key)
