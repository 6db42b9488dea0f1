import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from recordmill.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=4, extra={"spark.driver.memory": "6g"})
    ensure_checkpoint_dir(s, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def landing_tables(spark, files):
    """Landing tables from {file_id: (path, [line bytes])}."""
    from datetime import datetime
    frows, lrows = [], []
    for fid, (path, lines) in files.items():
        frows.append((fid, path, sum(len(x) + 1 for x in lines), datetime(2026, 9, 1, 0, 0, fid)))
        for i, raw in enumerate(lines, start=1):
            lrows.append((fid, i, bytearray(raw)))
    lf = spark.createDataFrame(frows, "file_id bigint, path string, byte_len bigint, modified_at timestamp")
    ll = spark.createDataFrame(lrows, "file_id bigint, line_no int, raw binary")
    return lf, ll
