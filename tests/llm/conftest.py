import tempfile

import pytest


@pytest.fixture(scope="session")
def spark():
    from strata.session import build_session
    session = build_session("strata-corpus-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="strata-corpus-", dir="/tmp")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
