import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest

from tests.helpers import d, ts
from tripledger import schemas as S


@pytest.fixture(scope="session")
def spark():
    from tripledger.session import local_session

    session = local_session(cores=8)
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-row tables in TEST_DATA_DIR")
    return path


@pytest.fixture(scope="session")
def seed(spark):
    """Small tables of a travel agency, made up for the tests."""
    bk = spark.createDataFrame(
        [
            (11, "mara@example.org", 7, "African Safari", d("2024-03-04"), d("2024-03-18"), "confirmed", ts("2024-01-09 08:15:00")),
            (12, "oskar@example.org", 3, "Thailand Explorer", d("2024-05-01"), d("2024-05-04"), "confirmed", ts("2024-02-20 17:40:00")),
            (13, "ines@example.org", 4, "Japan Cultural Journey", d("2024-06-10"), d("2024-06-24"), "cancelled", ts("2024-04-02 11:05:00")),
            (14, "tilda@example.org", 8, "USA West Coast", d("2025-10-01"), d("2025-10-22"), "confirmed", ts("2025-06-30 21:00:00")),
            (15, "pia@example.org", 6, "Caribbean Cruise", d("2025-12-01"), d("2025-12-08"), "pending", ts("2025-11-14 07:30:00")),
        ],
        S.BOOKING,
    )
    inv = spark.createDataFrame(
        [
            (
                5, "TL-0007", 11, d("2025-11-02"), "Mara", "mara@example.org", "African Safari",
                Decimal("6000.00"), Decimal("10.00"), Decimal("100.00"), Decimal("6500.00"), "paid", ts("2025-11-02 10:00:00"),
            ),
            (
                6, "TL-0012", None, d("2025-11-12"), "Walk-in", "desk@example.org", "Caribbean Cruise",
                Decimal("1500.00"), None, None, Decimal("1500.00"), "pending", ts("2025-11-12 16:20:00"),
            ),
        ],
        S.INVOICE,
    )
    settings = spark.createDataFrame(
        [
            (3, "tax_rate", None, ts("2025-01-05 09:00:00")),
            (8, "invoice_prefix", "TL-", ts("2025-01-05 09:00:00")),
        ],
        S.SETTINGS,
    )
    actions = ["login", "booking_delete", "booking_create", "invoice_update", "booking_update", "logout"]
    log = spark.createDataFrame(
        [(20 + i, 4, a, None, "lena", ts("2025-11-15 12:00:00") + dt.timedelta(hours=i)) for i, a in enumerate(actions)],
        S.SYSTEM_LOG,
    )
    users = spark.createDataFrame([(4, "lena", "lena@example.org", "staff", ts("2024-12-01 00:00:00"))], S.USERS)
    return dict(bk=bk, inv=inv, settings=settings, log=log, users=users)
