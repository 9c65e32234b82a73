import os
import tempfile

import pytest

from coview.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="coview-tests-")
    session = build_session("local[4]", "coview-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": scratch,
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(spark):
    """A fresh folder inside the session's checkpoint folder."""
    from coview.session import run_folder
    return run_folder(spark, "test")


def make_log(spark, rows):
    """A page-view log from (event_ts, uri, user_id) tuples; year_month and logged_ts are filled in."""
    import datetime as dt

    from coview import schemas
    out = []
    for ts, uri, user in rows:
        local = ts.astimezone(dt.timezone(dt.timedelta(hours=7)))
        out.append((local.year * 100 + local.month, ts, uri, user, ts))
    return spark.createDataFrame(out, schemas.PAGE_VIEWS)


def interactions(spark, pairs):
    from coview import schemas
    return spark.createDataFrame(pairs, schemas.INTERACTIONS)
