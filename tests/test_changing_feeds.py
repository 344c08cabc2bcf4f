"""Files with changing columns, made up for the tests."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from strata.plans.changing_feeds import take_changing_files
from strata.plans.snapshots import TableStore

FEED = "erp_loc_a101"


def land(root, name, text):
    os.makedirs(f"{root}/erp", exist_ok=True)
    with open(f"{root}/erp/LOC_A101_{name}.csv", "w") as out:
        out.write(text)


def rows(store, *columns):
    return sorted((tuple(r) for r in store.read(f"bronze.{FEED}").select(*columns, "_source_file").collect()), key=repr)


@pytest.mark.parametrize("header", ["what,ever", "cid,cntry,CID"])
def test_files_without_a_usable_header_fail(spark, scratch, header):
    store = TableStore(spark, f"{scratch}/tables", buckets=4)
    land(scratch, "1", f"{header}\n1,2,3\n")
    with pytest.raises(StreamingQueryException, match="LOC_A101_1.csv"):
        take_changing_files(store, scratch, FEED)
    store.reload()
    assert not store.parts(f"bronze.{FEED}")
